WITH legs AS (
    SELECT vehicle_id, CAST(make_timestamp(feed_timestamp * 1000000) AS DATE) AS dt,
           feed_timestamp - lag(feed_timestamp) OVER trail AS seconds,
           2 * 6371 * asin(sqrt(
               sin(radians(latitude - lag(latitude) OVER trail) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER trail))
                 * sin(radians(longitude - lag(longitude) OVER trail) / 2) ^ 2
           )) AS km,
           if(seconds <= 300, km * 3600 / seconds > 120, NULL) AS is_jump
    FROM {{fixes}}
    WINDOW trail AS (PARTITION BY vehicle_id ORDER BY feed_timestamp)
)
SELECT vehicle_id, dt, count(*) AS fix_count, count(*) FILTER (is_jump) AS jump_count,
       ifnull(sum(km) FILTER (NOT is_jump), 0) AS distance_km,
       CAST(ifnull(sum(seconds) FILTER (NOT is_jump), 0) AS BIGINT) AS tracked_seconds
FROM legs
GROUP BY vehicle_id, dt
