WITH league AS (
    SELECT date_trunc('month', dt) AS first_day, route_id,
           CAST(sum(total) AS BIGINT) AS total_observations,
           CAST(sum(on_time) AS BIGINT) AS on_time_count,
           CAST(rank() OVER (PARTITION BY first_day ORDER BY sum(on_time) / sum(total)) AS INT)
               AS month_rank
    FROM {{route_days}}
    GROUP BY first_day, route_id
    HAVING sum(total) >= 100
)
SELECT strftime(league.first_day, '%Y-%m') AS month, league.* EXCLUDE (first_day),
       earlier.month_rank AS previous_rank
FROM league
LEFT JOIN league AS earlier
    ON earlier.route_id = league.route_id
    AND earlier.first_day + INTERVAL 1 MONTH = league.first_day
