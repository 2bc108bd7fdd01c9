WITH keyed (table_name, id, feed_timestamp, content) AS (
    SELECT 'trip_updates', entity_id, feed_timestamp, to_json(source)
    FROM (SELECT * EXCLUDE (dt, hour) FROM trip_updates) AS source
    UNION ALL
    SELECT 'vehicle_position', entity_id, feed_timestamp, to_json(source)
    FROM (SELECT * EXCLUDE (dt, hour) FROM vehicle_position) AS source
    UNION ALL
    SELECT 'routes', route_id, NULL, to_json(routes) FROM routes WHERE route_id IS NOT NULL
    UNION ALL
    SELECT 'stops', stop_id, NULL, to_json(stops) FROM stops WHERE stop_id IS NOT NULL
)
SELECT table_name, id, feed_timestamp, count(*) AS row_count,
       count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY table_name, id, feed_timestamp
HAVING count(*) > 1
