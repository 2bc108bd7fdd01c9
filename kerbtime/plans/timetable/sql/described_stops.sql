-- The greatest row of each stop.
SELECT DISTINCT ON (stop_id) * FROM stops WHERE stop_id IS NOT NULL ORDER BY ALL DESC NULLS LAST
