WITH spread AS (
    SELECT route_id, strftime(dt, '%Y-%m') AS month, count(*) AS n,
           list(arrival_delay ORDER BY arrival_delay) AS delays,
           avg(arrival_delay) AS mean_delay, stddev_samp(arrival_delay) AS stddev_delay
    FROM {{counted_observations}}
    WHERE arrival_delay BETWEEN -60 AND 120
    GROUP BY ALL
)
SELECT route_id, month, n AS total_observations,
       delays[(n * 10 + 99) // 100] AS p10, delays[(n * 50 + 99) // 100] AS p50,
       delays[(n * 90 + 99) // 100] AS p90, delays[(n * 99 + 99) // 100] AS p99,
       mean_delay, stddev_delay
FROM spread
