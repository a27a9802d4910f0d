WITH verdicts AS (
    SELECT record_seq, batch_id, arxiv_id,
        CASE WHEN arxiv_id IS NULL THEN 'Missing required field: arxiv_id'
             WHEN (length(regexp_replace(arxiv_id, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) THEN 'Empty field: arxiv_id'
             WHEN title IS NULL THEN 'Missing required field: title'
             WHEN (length(regexp_replace(title, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) THEN 'Empty field: title'
             WHEN abstract IS NULL THEN 'Missing required field: abstract'
             WHEN (length(regexp_replace(abstract, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) THEN 'Empty field: abstract'
             WHEN authors IS NULL THEN 'Missing required field: authors'
             WHEN len(authors) = 0 THEN 'Authors must be non-empty list' END AS error
    FROM harvested_papers
),
verdicts2 AS (
    SELECT record_seq, batch_id, arxiv_id, error IS NULL AS valid, error,
        CASE WHEN error IS NULL THEN NULL WHEN error LIKE 'Authors%' THEN 'invalid_fields' ELSE 'null_fields' END AS kind,
        CASE WHEN error IS NULL THEN NULL WHEN error LIKE 'Authors%' THEN 'authors'
             ELSE regexp_extract(error, ': (.*)$', 1) END AS field
    FROM verdicts
)
SELECT batch_id, error, count(*) AS error_count FROM verdicts2 WHERE NOT valid GROUP BY ALL ORDER BY batch_id, error
