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
),
dups AS (
    SELECT batch_id, arxiv_id, record_seq,
           row_number() OVER (PARTITION BY batch_id, arxiv_id ORDER BY record_seq) > 1 AS is_dup
    FROM harvested_papers
),
metrics AS (
    SELECT v.batch_id, count(*) AS total_records, count(*) FILTER (WHERE valid) AS valid_records,
           count(*) - count(*) FILTER (WHERE valid) AS rejected_records,
           (SELECT count(*) FILTER (WHERE is_dup) FROM dups d WHERE d.batch_id = v.batch_id) AS duplicate_records,
           CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE valid) / count(*) * 100 END AS validation_rate
    FROM verdicts2 v GROUP BY v.batch_id
),
metrics2 AS (
    SELECT *, CASE WHEN validation_rate < 80 THEN 'CRITICAL' WHEN validation_rate < 95 THEN 'WARNING'
                   ELSE 'GOOD' END AS quality_level FROM metrics
)
SELECT * FROM (
    SELECT batch_id,
        CASE WHEN validation_rate < 80 THEN 'CRITICAL' WHEN validation_rate < 95 THEN 'WARNING'
             WHEN duplicate_records > 5 THEN 'WARNING' END AS severity,
        CASE WHEN validation_rate < 80 THEN printf('Validation rate %.2f%% below critical threshold 80%%', validation_rate)
             WHEN validation_rate < 95 THEN printf('Validation rate %.2f%% below warning threshold 95%%', validation_rate)
             WHEN duplicate_records > 5 THEN printf('Found %d duplicates (threshold: 5)', duplicate_records) END
          AS alert_message,
        validation_rate, duplicate_records
    FROM metrics2)
WHERE severity IS NOT NULL ORDER BY batch_id
