WITH per_run AS (
    SELECT route_id, count(*) AS stops, count(*) FILTER (on_time) AS punctual
    FROM {{counted_observations}}
    WHERE route_id IS NOT NULL
    GROUP BY route_id, trip_id, dt
), residuals AS (
    SELECT *, punctual - stops * sum(punctual) OVER route / sum(stops) OVER route AS residual
    FROM per_run
    WINDOW route AS (PARTITION BY route_id)
)
SELECT route_id, count(*) AS runs, CAST(sum(stops) AS BIGINT) AS total_observations,
       CAST(sum(punctual) AS BIGINT) AS on_time_count,
       100 * on_time_count / total_observations AS otp_pct,
       196 * sqrt(runs * var_samp(residual)) / total_observations AS margin_pct
FROM residuals
GROUP BY route_id
