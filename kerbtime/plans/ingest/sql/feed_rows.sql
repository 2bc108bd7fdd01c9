-- The rows of both feeds, in the columns they share.
SELECT 'trip_updates' AS table_name, feed_timestamp, entity_id, trip_id, route_id, dt, hour
FROM trip_updates
UNION ALL
SELECT 'vehicle_position', feed_timestamp, entity_id, trip_id, route_id, dt, hour
FROM vehicle_position
