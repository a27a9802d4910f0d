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
changes AS (
    SELECT arxiv_id, w.t AS title, w.a AS abstract, w.u AS _updated_at
    FROM (SELECT arxiv_id,
                 arg_max({'t': title, 'a': abstract, 'u': _updated_at},
                         (_updated_at, received_at, title IS NOT NULL, title, abstract IS NOT NULL, abstract)) AS w
          FROM paper_updates GROUP BY arxiv_id))
SELECT coalesce(c.arxiv_id, t.arxiv_id) AS arxiv_id,
       CASE WHEN c.arxiv_id IS NOT NULL THEN c.title ELSE t.title END AS title,
       CASE WHEN c.arxiv_id IS NOT NULL THEN c.abstract ELSE t.abstract END AS abstract,
       c._updated_at,
       CASE WHEN c.arxiv_id IS NOT NULL AND t.arxiv_id IS NOT NULL THEN 'updated'
            WHEN c.arxiv_id IS NOT NULL THEN 'inserted' ELSE 'unchanged' END AS change
FROM clean t FULL OUTER JOIN changes c ON t.arxiv_id = c.arxiv_id ORDER BY arxiv_id
