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
), pairs AS (
    SELECT a.arxiv_id, a.author AS author1, b.author AS author2
    FROM author_papers a JOIN author_papers b ON a.arxiv_id = b.arxiv_id AND a.author < b.author
),
edges AS (
    SELECT author1, author2, count(*) AS shared_papers FROM pairs GROUP BY author1, author2
),
adjacency AS (
    SELECT author1 AS author, author2 AS neighbor, shared_papers FROM edges
    UNION ALL
    SELECT author2 AS author, author1 AS neighbor, shared_papers FROM edges
)
SELECT * FROM adjacency ORDER BY author, neighbor
