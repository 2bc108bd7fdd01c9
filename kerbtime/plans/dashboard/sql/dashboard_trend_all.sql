SELECT dt,
       CAST(sum(total_observations) AS BIGINT) AS total_observations,
       CAST(sum(on_time_count) AS BIGINT) AS on_time_count,
       round_even(sum(on_time_count) / sum(total_observations) * 100 * 100, 0) / 100 AS otp_pct
FROM {{dashboard_dataset}}
WHERE dt IS NOT NULL
GROUP BY dt
