WITH totals AS (
    SELECT route_id, route_label,
           CAST(sum(total_observations) AS BIGINT) AS total_observations,
           CAST(sum(on_time_count) AS BIGINT) AS on_time_count,
           round_even(sum(on_time_count) / sum(total_observations) * 100 * 10, 0) / 10 AS otp_pct
    FROM {{dashboard_dataset}}
    WHERE dt IS NOT NULL AND route_id IS NOT NULL
    GROUP BY route_id, route_label
)
SELECT CAST(row_number() OVER (ORDER BY otp_pct, route_id, route_label) AS INT) AS position, *,
       format('{:.1f}% ({:,} obs)', otp_pct, total_observations) AS bar_text
FROM totals
WHERE total_observations >= 100
ORDER BY 1
LIMIT 10
