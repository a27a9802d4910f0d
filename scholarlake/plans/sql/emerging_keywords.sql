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
), yt AS (
    SELECT publication_year, token, count(*) AS paper_count
    FROM (SELECT DISTINCT arxiv_id, publication_year, unnest(list_filter(regexp_split_to_array(lower(coalesce(abstract, '')), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: length(t) > 0)) AS token FROM clean
          WHERE publication_year IS NOT NULL)
    GROUP BY ALL),
y AS (SELECT max(publication_year) AS y FROM clean),
per AS (
    SELECT token,
           CAST(coalesce(sum(paper_count) FILTER (WHERE publication_year = (SELECT y FROM y)), 0) AS BIGINT) AS n_year,
           CAST(coalesce(sum(paper_count) FILTER (WHERE publication_year = (SELECT y FROM y) - 1), 0) AS BIGINT) AS n_prev
    FROM yt GROUP BY token)
SELECT token, n_year, n_prev, (n_year + 1) / (n_prev + 1) AS growth FROM per
WHERE n_year >= 5 ORDER BY growth DESC, n_year DESC, token LIMIT 20
