-- The greatest believable position of each bus and snapshot.
SELECT DISTINCT ON (vehicle_id, feed_timestamp) *
FROM vehicle_position
WHERE vehicle_id IS NOT NULL AND feed_timestamp IS NOT NULL
  AND latitude BETWEEN 40.9 AND 41.3 AND longitude BETWEEN 16.6 AND 17.1
ORDER BY ALL DESC NULLS LAST
