WITH updates AS {{stg_trip_updates}},
positions AS {{stg_vehicle_positions}},
latest AS {{int_trip_updates}},
mart AS {{mart_otp_summary}},
nulls AS (
    SELECT 'stg_trip_updates' AS model,
           count(*) - count(COLUMNS(['entity_id', 'trip_id', 'stop_id', 'feed_at'])) AS "\0"
    FROM updates
    UNION ALL BY NAME
    SELECT 'stg_vehicle_positions' AS model,
           count(*) - count(COLUMNS(['entity_id', 'trip_id', 'vehicle_id'])) AS "\0"
    FROM positions
    UNION ALL BY NAME
    SELECT 'stg_routes' AS model, count(*) - count(route_id) AS route_id FROM routes
    UNION ALL BY NAME
    SELECT 'stg_stops' AS model, count(*) - count(stop_id) AS stop_id FROM stops
    UNION ALL BY NAME
    SELECT 'stg_stop_times' AS model, count(*) - count(COLUMNS(['trip_id', 'stop_id'])) AS "\0"
    FROM stop_times
    UNION ALL BY NAME
    SELECT 'int_trip_updates' AS model,
           count(*) - count(COLUMNS(['trip_id', 'arrival_delay', 'dt'])) AS "\0"
    FROM latest
    UNION ALL BY NAME
    SELECT 'mart_otp_summary' AS model, count(*) - count(COLUMNS(['dt', 'route_id'])) AS "\0"
    FROM mart
), results (model, check_name, column_names, severity, failures) AS (
    SELECT model, 'not_null', name, 'error', value
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)))
    UNION ALL
    SELECT 'stg_routes', 'unique', 'route_id', 'error', count(*)
    FROM (SELECT 1 FROM routes GROUP BY route_id HAVING count(route_id) > 1)
    UNION ALL
    SELECT 'stg_stops', 'unique', 'stop_id', 'error', count(*)
    FROM (SELECT 1 FROM stops GROUP BY stop_id HAVING count(stop_id) > 1)
    UNION ALL
    SELECT 'stg_trip_updates', 'unique_combination', 'entity_id,feed_at', 'warn', count(*)
    FROM (SELECT 1 FROM updates GROUP BY entity_id, feed_at HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_vehicle_positions', 'unique_combination', 'entity_id,feed_at', 'warn', count(*)
    FROM (SELECT 1 FROM positions GROUP BY entity_id, feed_at HAVING count(*) > 1)
    UNION ALL
    SELECT 'int_trip_updates', 'unique_combination', 'trip_id,stop_id,stop_sequence,dt', 'error',
           count(*)
    FROM (SELECT 1 FROM latest GROUP BY trip_id, stop_id, stop_sequence, dt HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_otp_summary', 'unique_combination', 'dt,route_id', 'error', count(*)
    FROM (SELECT 1 FROM mart GROUP BY dt, route_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_trip_updates', 'accepted_range', 'arrival_delay', 'warn', count(*)
    FROM updates WHERE arrival_delay NOT BETWEEN -60 AND 120
    UNION ALL
    SELECT 'stg_vehicle_positions', 'accepted_range', 'latitude', 'warn', count(*)
    FROM positions WHERE latitude NOT BETWEEN 40.9 AND 41.3
    UNION ALL
    SELECT 'stg_vehicle_positions', 'accepted_range', 'longitude', 'warn', count(*)
    FROM positions WHERE longitude NOT BETWEEN 16.6 AND 17.1
    UNION ALL
    SELECT 'stg_vehicle_positions', 'accepted_range', 'speed', 'warn', count(*)
    FROM positions WHERE speed NOT BETWEEN 0 AND 120
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM results
