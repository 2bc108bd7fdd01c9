WITH readings AS (
    SELECT DISTINCT ON (vehicle_id, feed_timestamp) *
    FROM vehicle_position
    WHERE vehicle_id IS NOT NULL AND feed_timestamp IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), judged AS (
    SELECT vehicle_id,
           (latitude BETWEEN 40.9 AND 41.3 AND longitude BETWEEN 16.6 AND 17.1) IS NOT TRUE AS lost,
           speed NOT BETWEEN 0 AND 120 AS impossible,
           CASE WHEN vehicle_timestamp IS NULL OR vehicle_timestamp <= 0 THEN 'unset'
                WHEN vehicle_timestamp - feed_timestamp > 90 THEN 'fast'
                WHEN feed_timestamp - vehicle_timestamp > 90 THEN 'slow' END AS clock,
           coalesce(vehicle_timestamp > 0 AND vehicle_timestamp = lag(vehicle_timestamp) OVER bus, false)
               AND latitude IS NOT DISTINCT FROM lag(latitude) OVER bus
               AND longitude IS NOT DISTINCT FROM lag(longitude) OVER bus
               AND speed IS NOT DISTINCT FROM lag(speed) OVER bus AS repeated
    FROM readings
    WINDOW bus AS (PARTITION BY vehicle_id ORDER BY feed_timestamp)
)
SELECT vehicle_id, count(*) AS snapshots, count(*) FILTER (lost) AS unplaced,
       count(*) FILTER (impossible) AS bad_speed, count(*) FILTER (clock = 'unset') AS clock_unset,
       count(*) FILTER (clock = 'fast') AS clock_fast,
       count(*) FILTER (clock = 'slow' AND NOT repeated) AS clock_slow,
       count(*) FILTER (repeated) AS frozen,
       100 * count(*) FILTER (lost OR impossible OR repeated OR clock IS NOT NULL) / snapshots
           AS faulty_pct
FROM judged
GROUP BY vehicle_id
