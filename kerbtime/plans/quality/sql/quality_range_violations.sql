WITH readings (table_name, column_name, entity_id, trip_id, feed_timestamp, value, low, high) AS (
    SELECT 'trip_updates', 'arrival_delay', entity_id, trip_id, feed_timestamp,
           CAST(arrival_delay AS DOUBLE), -60, 120
    FROM trip_updates
    UNION ALL
    SELECT 'vehicle_position', unnest(['latitude', 'longitude', 'speed']), entity_id, trip_id,
           feed_timestamp, unnest([latitude, longitude, speed]),
           unnest([40.9, 16.6, 0]), unnest([41.3, 17.1, 120])
    FROM vehicle_position
)
SELECT * EXCLUDE (low, high), if(value < low, 'low', 'high') AS side
FROM readings
WHERE value NOT BETWEEN low AND high
