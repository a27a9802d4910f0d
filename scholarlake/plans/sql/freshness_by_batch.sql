SELECT batch_id, count(*) AS row_count,
       avg((epoch_us(ingested_at) - epoch_us(published_date)) / 1e6 / 86400.0) AS mean_lag_days,
       max((epoch_us(ingested_at) - epoch_us(published_date)) / 1e6 / 86400.0) AS max_lag_days,
       count(*) FILTER (WHERE CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) > ingestion_date) AS late_rows
FROM papers_raw GROUP BY batch_id ORDER BY batch_id
