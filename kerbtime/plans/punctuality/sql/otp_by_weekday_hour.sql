SELECT route_id, CAST(isodow(local_time) AS INT) AS weekday,
       CAST(hour(local_time) AS INT) AS local_hour,
       count(*) AS total_observations, count(*) FILTER (on_time) AS on_time_count,
       100 * on_time_count / total_observations AS otp_pct, avg(arrival_delay) AS mean_delay
FROM (
    SELECT *, timezone('Europe/Rome', to_timestamp(feed_timestamp)) AS local_time
    FROM {{counted_observations}}
)
GROUP BY 1, 2, 3
