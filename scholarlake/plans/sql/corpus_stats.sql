SELECT count(*) AS total_papers,
       list_sort(list(DISTINCT primary_category) FILTER (WHERE primary_category IS NOT NULL)) AS unique_categories,
       strftime(max(ingestion_date), '%Y-%m-%d') AS latest_ingestion_date,
       count(DISTINCT batch_id) AS ingestion_count
FROM papers_raw
