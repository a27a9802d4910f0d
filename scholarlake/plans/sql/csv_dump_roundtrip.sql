SELECT batch_id, strftime(ingestion_date, '%Y-%m-%d') AS ingestion_date, arxiv_id, title, abstract,
       CAST(to_json(authors) AS VARCHAR) AS authors, CAST(to_json(categories) AS VARCHAR) AS categories,
       primary_category, CASE WHEN published_date IS NULL THEN NULL WHEN strftime((published_date AT TIME ZONE 'UTC'), '%f') = '000000' THEN strftime((published_date AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') ELSE strftime((published_date AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S.%f') END AS published_date, CASE WHEN updated_date IS NULL THEN NULL WHEN strftime((updated_date AT TIME ZONE 'UTC'), '%f') = '000000' THEN strftime((updated_date AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') ELSE strftime((updated_date AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S.%f') END AS updated_date,
       pdf_url, raw_json, CASE WHEN ingested_at IS NULL THEN NULL WHEN strftime((ingested_at AT TIME ZONE 'UTC'), '%f') = '000000' THEN strftime((ingested_at AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') ELSE strftime((ingested_at AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S.%f') END AS ingested_at
FROM papers_raw ORDER BY batch_id, arxiv_id
