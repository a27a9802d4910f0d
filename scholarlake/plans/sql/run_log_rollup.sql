WITH lines AS (
    SELECT DISTINCT ON (log_file, line_no) line FROM run_logs),
parsed AS (
    SELECT line::JSON AS j FROM lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT')
SELECT j->>'$.event' AS event, j->>'$.error_type' AS error_type, count(*) AS line_count,
       avg(CASE WHEN json_type(j, '$.duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(j->'$.duration_seconds' AS DOUBLE) END) AS mean_duration_seconds
FROM parsed GROUP BY ALL ORDER BY event, error_type
