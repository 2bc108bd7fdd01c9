SELECT ['month_route', 'month', 'route', 'total'][1 + grouping(month, route_id)] AS level,
       month, route_id, count(*) AS total_observations,
       count(*) FILTER (arrival_delay < -1) AS early_count,
       count(*) FILTER (on_time) AS on_time_count,
       count(*) FILTER (arrival_delay > 5) AS late_count,
       count(DISTINCT trip_id) AS trip_count,
       100 * on_time_count / total_observations AS otp_pct
FROM (SELECT *, strftime(dt, '%Y-%m') AS month FROM {{counted_observations}})
GROUP BY CUBE (month, route_id)
HAVING count(*) > 0
