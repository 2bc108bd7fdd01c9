-- The greatest row of each call.
SELECT DISTINCT ON (trip_id, stop_sequence) *
FROM {{timed_stop_times}}
WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
ORDER BY ALL DESC NULLS LAST
