WITH marked AS (
    SELECT *, 5 * on_time < 3 * total AS poor,
           row_number() OVER (PARTITION BY route_id ORDER BY dt)
           - row_number() OVER (PARTITION BY route_id, poor ORDER BY dt) AS streak
    FROM {{route_days}}
)
SELECT route_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS poor_days,
       CAST(sum(total) AS BIGINT) AS total_observations,
       CAST(sum(on_time) AS BIGINT) AS on_time_count
FROM marked
WHERE poor
GROUP BY route_id, streak
HAVING count(*) >= 3
