SELECT batch_id, count(*) FILTER (WHERE outcome = 'sent') AS total_papers,
       count(DISTINCT domain) AS domains_processed, count(*) FILTER (WHERE outcome = 'sent') AS messages_sent,
       count(*) FILTER (WHERE outcome = 'failed') AS messages_failed,
       CASE WHEN count(*) FILTER (WHERE outcome = 'failed') = 0 THEN 'success' ELSE 'partial' END AS status
FROM (SELECT DISTINCT * FROM send_log) GROUP BY batch_id ORDER BY batch_id
