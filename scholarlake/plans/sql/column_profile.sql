SELECT 'batch_id' AS column_name, 'completeness' AS metric, count(batch_id) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'ingestion_date' AS column_name, 'completeness' AS metric, count(ingestion_date) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'arxiv_id' AS column_name, 'completeness' AS metric, count(arxiv_id) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'title' AS column_name, 'completeness' AS metric, count(title) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'abstract' AS column_name, 'completeness' AS metric, count(abstract) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'authors' AS column_name, 'completeness' AS metric, count(authors) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'categories' AS column_name, 'completeness' AS metric, count(categories) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'primary_category' AS column_name, 'completeness' AS metric, count(primary_category) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'published_date' AS column_name, 'completeness' AS metric, count(published_date) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'updated_date' AS column_name, 'completeness' AS metric, count(updated_date) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'pdf_url' AS column_name, 'completeness' AS metric, count(pdf_url) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'raw_json' AS column_name, 'completeness' AS metric, count(raw_json) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'ingested_at' AS column_name, 'completeness' AS metric, count(ingested_at) / count(*) AS value FROM papers_raw
UNION ALL SELECT 'title', 'min_length', CAST(min(length(title)) AS DOUBLE) FROM papers_raw
UNION ALL SELECT 'title', 'max_length', CAST(max(length(title)) AS DOUBLE) FROM papers_raw
UNION ALL SELECT 'title', 'mean_length', avg(length(title)) FROM papers_raw
UNION ALL SELECT 'abstract', 'min_length', CAST(min(length(abstract)) AS DOUBLE) FROM papers_raw
UNION ALL SELECT 'abstract', 'max_length', CAST(max(length(abstract)) AS DOUBLE) FROM papers_raw
UNION ALL SELECT 'abstract', 'mean_length', avg(length(abstract)) FROM papers_raw
UNION ALL SELECT 'authors', 'min_size', CAST(min(len(authors)) AS DOUBLE) FROM papers_raw
UNION ALL SELECT 'authors', 'max_size', CAST(max(len(authors)) AS DOUBLE) FROM papers_raw
UNION ALL SELECT 'authors', 'mean_size', avg(len(authors)) FROM papers_raw
UNION ALL SELECT 'categories', 'min_size', CAST(min(len(categories)) AS DOUBLE) FROM papers_raw
UNION ALL SELECT 'categories', 'max_size', CAST(max(len(categories)) AS DOUBLE) FROM papers_raw
UNION ALL SELECT 'categories', 'mean_size', avg(len(categories)) FROM papers_raw
UNION ALL SELECT 'published_date', 'min', min(epoch_us(published_date)) / 1e6 FROM papers_raw
UNION ALL SELECT 'published_date', 'max', max(epoch_us(published_date)) / 1e6 FROM papers_raw
UNION ALL SELECT 'updated_date', 'min', min(epoch_us(updated_date)) / 1e6 FROM papers_raw
UNION ALL SELECT 'updated_date', 'max', max(epoch_us(updated_date)) / 1e6 FROM papers_raw
UNION ALL SELECT 'ingested_at', 'min', min(epoch_us(ingested_at)) / 1e6 FROM papers_raw
UNION ALL SELECT 'ingested_at', 'max', max(epoch_us(ingested_at)) / 1e6 FROM papers_raw
