SELECT primary_category, count(*) AS row_count FROM papers_raw
WHERE primary_category IS NOT NULL GROUP BY primary_category ORDER BY row_count DESC, primary_category
