SELECT batch_id, min(ingestion_date) AS ingestion_date, count(*) AS paper_count,
       list_sort(list(arxiv_id)) AS arxiv_ids FROM papers_raw GROUP BY batch_id ORDER BY batch_id
