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
),
counts AS (
    SELECT arxiv_id, term, count(*) AS n
    FROM (SELECT arxiv_id, unnest(regexp_extract_all(lower(abstract), '[\p{L}\p{M}\p{Nd}]{2,}')) AS term FROM clean)
    GROUP BY ALL
),
weights AS (
    SELECT arxiv_id, term, n * ln(((SELECT count(abstract) FROM clean) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS weight
    FROM counts
),
lists AS (
    SELECT arxiv_id, list(term ORDER BY term) AS terms, list(weight ORDER BY term) AS tfidf FROM weights GROUP BY arxiv_id
),
vectors AS (
    SELECT arxiv_id, embedding FROM paper_vectors
    WHERE len(embedding) = 768 AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)
SELECT arxiv_id, embedding, coalesce(terms, []::VARCHAR[]) AS terms, coalesce(tfidf, []::DOUBLE[]) AS tfidf, primary_category,
       publication_year, title_length, abstract_length, authors_count, categories_count
FROM clean LEFT JOIN vectors USING (arxiv_id) LEFT JOIN lists USING (arxiv_id)
