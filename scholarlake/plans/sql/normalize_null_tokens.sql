SELECT record_seq,
       CASE WHEN lower(batch_id) IN ('null', 'none', '') THEN NULL ELSE batch_id END AS batch_id,
       CASE WHEN lower(arxiv_id) IN ('null', 'none', '') THEN NULL ELSE arxiv_id END AS arxiv_id,
       CASE WHEN lower(title) IN ('null', 'none', '') THEN NULL ELSE title END AS title,
       CASE WHEN lower(abstract) IN ('null', 'none', '') THEN NULL ELSE abstract END AS abstract,
       authors,
       categories,
       CASE WHEN lower(primary_category) IN ('null', 'none', '') THEN NULL ELSE primary_category END AS primary_category,
       CASE WHEN lower(published_date) IN ('null', 'none', '') THEN NULL ELSE published_date END AS published_date,
       CASE WHEN lower(updated_date) IN ('null', 'none', '') THEN NULL ELSE updated_date END AS updated_date,
       CASE WHEN lower(pdf_url) IN ('null', 'none', '') THEN NULL ELSE pdf_url END AS pdf_url,
       CASE WHEN lower(raw_json) IN ('null', 'none', '') THEN NULL ELSE raw_json END AS raw_json,
       CASE WHEN lower(ingested_at) IN ('null', 'none', '') THEN NULL ELSE ingested_at END AS ingested_at,
       CASE WHEN lower(comment) IN ('null', 'none', '') THEN NULL ELSE comment END AS comment
FROM harvested_papers ORDER BY record_seq
