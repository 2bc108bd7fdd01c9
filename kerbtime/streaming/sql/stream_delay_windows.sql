WITH windowed AS (
    SELECT ifnull(route_id_static, route_id) AS route_id, arrival_delay,
           (CAST(floor(feed_timestamp / 300) AS BIGINT) - unnest([0, 1, 2])) * 300 AS opens
    FROM trip_updates LEFT JOIN route_id_mapping ON route_id_rt = route_id
    WHERE feed_timestamp IS NOT NULL AND arrival_delay BETWEEN -60 AND 120
)
SELECT route_id, make_timestamp(opens * 1000000) AS window_start, count(*) AS forecasts,
       count(*) FILTER (arrival_delay > 5) AS late_forecasts,
       avg(arrival_delay) AS mean_delay, max(arrival_delay) AS max_delay
FROM windowed
GROUP BY route_id, opens
