WITH usable AS (
    SELECT arxiv_id, CAST(embedding AS DOUBLE[]) AS e FROM paper_vectors
    WHERE embedding IS NOT NULL AND len(embedding) = 768 AND list_max(list_transform(embedding, lambda x: abs(x))) > 0)
SELECT a.arxiv_id AS arxiv_id_1, b.arxiv_id AS arxiv_id_2,
       list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS similarity
FROM usable a JOIN usable b ON a.arxiv_id < b.arxiv_id
WHERE list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) > 0.8
ORDER BY similarity DESC, arxiv_id_1, arxiv_id_2 LIMIT 100
