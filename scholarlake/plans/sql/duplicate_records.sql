WITH dups AS (
    SELECT batch_id, arxiv_id, record_seq,
           row_number() OVER (PARTITION BY batch_id, arxiv_id ORDER BY record_seq) > 1 AS is_dup
    FROM harvested_papers
)
SELECT batch_id, count(*) FILTER (WHERE is_dup) AS duplicate_records,
       coalesce(list(arxiv_id ORDER BY record_seq) FILTER (WHERE is_dup), [])[1:5] AS sample_ids
FROM dups GROUP BY batch_id ORDER BY batch_id
