WITH marked AS (
    SELECT *,
           feed_timestamp - lag(feed_timestamp) OVER trail <= 300
           AND lag(current_status) OVER trail = 'STOPPED_AT'
           AND lag(stop_id) OVER trail = stop_id
           AND lag(trip_id) OVER trail IS NOT DISTINCT FROM trip_id AS stays
    FROM {{fixes}}
    WINDOW trail AS (PARTITION BY vehicle_id ORDER BY feed_timestamp)
), numbered AS (
    SELECT *, sum(if(stays, 0, 1)) OVER (PARTITION BY vehicle_id ORDER BY feed_timestamp) AS visit
    FROM marked
    WHERE current_status = 'STOPPED_AT' AND stop_id IS NOT NULL
)
SELECT vehicle_id, make_timestamp(min(feed_timestamp) * 1000000) AS arrived_at, trip_id, stop_id,
       max(feed_timestamp) - min(feed_timestamp) AS dwell_seconds, count(*) AS fix_count
FROM numbered
GROUP BY vehicle_id, visit, trip_id, stop_id
