WITH clean AS (
    SELECT arxiv_id, batch_id, ingestion_date, ingested_at,
           trim(title, ' ') AS title, trim(abstract, ' ') AS abstract,
           authors, categories, primary_category, published_date, updated_date, pdf_url,
           CAST(year(published_date AT TIME ZONE 'UTC') AS INTEGER) AS publication_year,
           CAST(coalesce(length(trim(title, ' ')), 0) AS INTEGER) AS title_length,
           CAST(coalesce(length(trim(abstract, ' ')), 0) AS INTEGER) AS abstract_length,
           CAST(coalesce(len(authors), 0) AS INTEGER) AS authors_count,
           CAST(coalesce(len(categories), 0) AS INTEGER) AS categories_count
    FROM (SELECT *, row_number() OVER (PARTITION BY arxiv_id
                                      ORDER BY ingested_at ASC NULLS LAST, batch_id ASC) AS rn
          FROM papers_raw)
    WHERE rn = 1
), author_rows AS (
    SELECT arxiv_id, publication_year, abstract_length,
           unnest(CASE WHEN authors_count > 0 THEN authors ELSE [NULL] END) AS author
    FROM clean
)
SELECT 'min' AS metric, CAST(min(abstract_length) AS DOUBLE) AS value FROM author_rows
UNION ALL SELECT 'max', CAST(max(abstract_length) AS DOUBLE) FROM author_rows
UNION ALL SELECT 'mean', avg(abstract_length) FROM author_rows
UNION ALL SELECT 'median', CAST(median(abstract_length) AS DOUBLE) FROM author_rows
