SELECT dt, route_id,
       count(*) AS total_observations,
       count(*) FILTER (is_on_time) AS on_time_count,
       floor(on_time_count / total_observations * 100 * 100 + 0.5) / 100 AS otp_pct
FROM {{match_schedule}}
GROUP BY dt, route_id
