SELECT 'trip_updates' AS table_name,
       concat_ws(',', if(entity_id IS NULL, 'entity_id', NULL),
                      if(feed_timestamp IS NULL, 'feed_timestamp', NULL),
                      if(stop_id IS NULL, 'stop_id', NULL),
                      if(trip_id IS NULL, 'trip_id', NULL)) AS missing,
       feed_timestamp, entity_id, trip_id, stop_id, dt, hour
FROM trip_updates
WHERE missing <> ''
UNION ALL
SELECT 'vehicle_position',
       concat_ws(',', if(entity_id IS NULL, 'entity_id', NULL),
                      if(trip_id IS NULL, 'trip_id', NULL),
                      if(vehicle_id IS NULL, 'vehicle_id', NULL)) AS missing,
       feed_timestamp, entity_id, trip_id, stop_id, dt, hour
FROM vehicle_position
WHERE missing <> ''
