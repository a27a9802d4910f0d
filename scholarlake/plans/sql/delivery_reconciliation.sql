WITH msgs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_time) AS rn
        FROM paper_messages) WHERE rn = 1),
parsed AS (
    SELECT msg_partition, msg_offset, msg_time, value,
           CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT' THEN CAST(value AS JSON) END AS j
    FROM msgs),
labelled AS (
    SELECT *,
        CASE WHEN j IS NULL THEN 'malformed'
             WHEN json_type(j, '$.paper') IS NULL OR json_type(j, '$.paper') = 'NULL'
                  OR (json_type(j, '$.paper') = 'OBJECT' AND len(json_keys(j, '$.paper')) = 0) THEN 'empty'
             ELSE 'ok' END AS status
    FROM parsed),
decoded AS (
    SELECT msg_partition, msg_offset, msg_time, value, status,
           j->>'$.batch_id' AS batch_id, j->>'$.session_id' AS session_id, j->>'$.domain' AS domain,
           j->>'$.timestamp' AS envelope_ts,
           CASE WHEN status = 'ok' THEN j->>'$.paper.arxiv_id' END AS arxiv_id,
           CASE WHEN status = 'ok' THEN j->>'$.paper.title' END AS title,
           CASE WHEN status = 'ok' THEN j->>'$.paper.abstract' END AS abstract,
           CASE WHEN status = 'ok' THEN TRY_CAST(j->'$.paper.authors' AS VARCHAR[]) END AS authors,
           CASE WHEN status = 'ok' THEN TRY_CAST(j->'$.paper.categories' AS VARCHAR[]) END AS categories,
           CASE WHEN status = 'ok' THEN j->>'$.paper.primary_category' END AS primary_category,
           CASE WHEN status = 'ok' THEN j->>'$.paper.published_date' END AS published_date,
           CASE WHEN status = 'ok' THEN j->>'$.paper.updated_date' END AS updated_date,
           CASE WHEN status = 'ok' THEN j->>'$.paper.pdf_url' END AS pdf_url,
           CASE WHEN status = 'ok' THEN j->>'$.paper.raw_json' END AS raw_json,
           CASE WHEN status = 'ok' THEN j->>'$.paper.ingested_at' END AS ingested_at
    FROM labelled),
sent AS (SELECT DISTINCT batch_id, arxiv_id FROM send_log WHERE outcome = 'sent' AND arxiv_id IS NOT NULL),
got AS (SELECT DISTINCT batch_id, arxiv_id FROM decoded
        WHERE status = 'ok' AND batch_id IS NOT NULL AND arxiv_id IS NOT NULL),
batches AS (SELECT batch_id FROM send_log UNION SELECT batch_id FROM decoded WHERE batch_id IS NOT NULL)
SELECT b.batch_id,
       (SELECT count(*) FROM sent s WHERE s.batch_id = b.batch_id) AS sent_papers,
       (SELECT count(*) FROM got g WHERE g.batch_id = b.batch_id) AS delivered_papers,
       (SELECT count(*) FROM sent s WHERE s.batch_id = b.batch_id
          AND NOT EXISTS (SELECT 1 FROM got g WHERE g.batch_id = s.batch_id AND g.arxiv_id = s.arxiv_id)) AS missing_papers,
       (SELECT count(*) FROM got g WHERE g.batch_id = b.batch_id
          AND NOT EXISTS (SELECT 1 FROM sent s WHERE g.batch_id = s.batch_id AND g.arxiv_id = s.arxiv_id)) AS unexpected_papers
FROM batches b ORDER BY b.batch_id
