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
), paper_cats AS (
    SELECT DISTINCT arxiv_id, publication_year, authors_count, category
    FROM (SELECT arxiv_id, publication_year, authors_count, unnest(categories) AS category FROM clean)
    WHERE category IS NOT NULL
), trends AS (
    SELECT category, publication_year, count(*) AS num_papers
    FROM paper_cats WHERE authors_count > 0 GROUP BY category, publication_year
)
SELECT 'bronze' AS layer, strftime(ingestion_date, '%Y-%m-%d') AS partition_value, count(*) AS row_count
FROM papers_raw GROUP BY ALL
UNION ALL
SELECT 'silver', primary_category, CAST(sum(authors_count) AS BIGINT) FROM clean WHERE authors_count > 0 GROUP BY ALL
UNION ALL
SELECT 'research_trends', category, count(*) FROM trends GROUP BY ALL
