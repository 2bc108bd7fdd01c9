-- The greatest row of each trip.
SELECT DISTINCT ON (trip_id) * FROM trips WHERE trip_id IS NOT NULL ORDER BY ALL DESC NULLS LAST
