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
), author_papers AS (
    SELECT DISTINCT arxiv_id, primary_category, publication_year, author
    FROM (SELECT arxiv_id, primary_category, publication_year, unnest(authors) AS author FROM clean)
    WHERE author IS NOT NULL
),
counts AS (SELECT primary_category, author, count(*) AS papers FROM author_papers
           WHERE primary_category IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT primary_category, author, papers,
                      CAST(dense_rank() OVER (PARTITION BY primary_category ORDER BY papers DESC) AS INTEGER)
                        AS expert_rank FROM counts)
WHERE expert_rank <= 3 ORDER BY primary_category, expert_rank, author
