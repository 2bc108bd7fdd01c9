WITH builds (build, last_folder) AS (
    VALUES (1, DATE '2025-11-30'), (2, DATE '9999-12-31')
), staged AS (
    SELECT build, 'stg_trip_updates' AS model, count(dt) AS row_count,
           least(count(entity_id), count(trip_id), count(stop_id), count(feed_timestamp))
               = count(dt) AS passed
    FROM builds LEFT JOIN trip_updates ON dt <= last_folder
    GROUP BY build
    UNION ALL
    SELECT build, 'stg_vehicle_positions', count(dt),
           least(count(entity_id), count(trip_id), count(vehicle_id)) = count(dt)
    FROM builds LEFT JOIN vehicle_position ON dt <= last_folder
    GROUP BY build
    UNION ALL
    SELECT unnest([1, 2]), 'stg_routes', count(*), count(DISTINCT route_id) = count(*) FROM routes
    UNION ALL
    SELECT unnest([1, 2]), 'stg_stops', count(*), count(DISTINCT stop_id) = count(*) FROM stops
    UNION ALL
    SELECT unnest([1, 2]), 'stg_stop_times', count(*),
           least(count(trip_id), count(stop_id)) = count(*)
    FROM stop_times
), gates AS (
    SELECT build,
           bool_and(passed) FILTER (model = 'stg_trip_updates') AS latest_open,
           bool_and(passed) FILTER (model IN ('stg_trip_updates', 'stg_stop_times')) AS mart_open
    FROM staged
    GROUP BY build
), latest AS (
    SELECT *
    FROM {{routed_forecasts}} JOIN builds ON filed_dt <= last_folder
    QUALIFY recency = min(recency) OVER (PARTITION BY build, trip_id, stop_id, stop_sequence, dt)
        AND arrival_delay IS NOT NULL
), route_days AS (
    SELECT DISTINCT build, dt, route_id
    FROM latest JOIN gates USING (build) JOIN stop_times USING (trip_id, stop_id, stop_sequence)
    WHERE mart_open
), added AS (
    SELECT * FROM route_days
    WHERE build = 1 OR ifnull(dt > (SELECT max(dt) FROM route_days WHERE build = 1), true)
)
SELECT build, model, if(passed, 'passed', 'failed') AS status, row_count FROM staged
UNION ALL
SELECT build, 'int_trip_updates', if(latest_open, 'passed', 'skipped'),
       if(latest_open, count(recency), NULL)
FROM gates LEFT JOIN latest USING (build)
GROUP BY build, latest_open
UNION ALL
SELECT gates.build, 'mart_otp_summary',
       CASE WHEN NOT mart_open THEN 'skipped'
            WHEN count(route_id) = count(dt) THEN 'passed'
            ELSE 'failed' END,
       if(mart_open, count(dt), NULL)
FROM gates LEFT JOIN added ON added.build <= gates.build
GROUP BY gates.build, mart_open
