SELECT batch_id, arxiv_id, coalesce(authors, []::VARCHAR[]) AS authors,
       coalesce(categories, []::VARCHAR[]) AS categories
FROM papers_raw ORDER BY batch_id, arxiv_id
