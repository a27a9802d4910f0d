SELECT category, count(*) AS occurrences
FROM (SELECT unnest(categories).term AS category FROM feed_entries) WHERE category IS NOT NULL
GROUP BY category ORDER BY category LIMIT 5
