SELECT arxiv_id, title, abstract, coalesce(authors, []::VARCHAR[]) AS authors,
       coalesce(categories, []::VARCHAR[]) AS categories, primary_category,
       CASE WHEN published_date IS NULL THEN NULL WHEN strftime((published_date AT TIME ZONE 'UTC'), '%f') = '000000' THEN strftime((published_date AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') ELSE strftime((published_date AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S.%f') END AS published_date,
       CASE WHEN updated_date IS NULL THEN NULL WHEN strftime((updated_date AT TIME ZONE 'UTC'), '%f') = '000000' THEN strftime((updated_date AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') ELSE strftime((updated_date AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S.%f') END AS updated_date,
       pdf_url, strftime(ingestion_date, '%Y-%m-%d') AS ingestion_date, batch_id FROM papers_raw WHERE list_contains(categories, 'cs.LG')
ORDER BY arxiv_id, batch_id LIMIT 20
