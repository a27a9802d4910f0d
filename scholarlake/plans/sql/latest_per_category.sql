WITH fp AS (
    SELECT regexp_extract(entry_id, '[^/]*$') AS arxiv_id, list_transform(categories, lambda c: c.term) AS cats,
           CASE WHEN regexp_full_match(published, '\d{1,12}') THEN to_timestamp(CAST(published AS BIGINT)) WHEN regexp_matches(published, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') AND regexp_matches(published, '[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(published AS TIMESTAMPTZ) WHEN regexp_matches(published, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN TRY_CAST(published AS TIMESTAMP) AT TIME ZONE 'UTC' END AS published_date
    FROM feed_entries),
hits AS (
    SELECT category, arxiv_id, max(published_date) AS published_date
    FROM (SELECT arxiv_id, published_date, unnest(list_distinct(cats)) AS category FROM fp)
    WHERE category IN ('cs.AI', 'cs.LG', 'cs.CV', 'cs.CL', 'stat.ML') GROUP BY ALL)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY published_date DESC NULLS LAST, arxiv_id)
                      AS INTEGER) AS rank, arxiv_id, published_date
FROM hits QUALIFY rank <= 100 ORDER BY category, rank
