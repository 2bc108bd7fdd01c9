WITH seen AS (
    SELECT *
    FROM {{routed_forecasts}}
    JOIN (VALUES (1, DATE '2025-10-31'), (2, DATE '2025-11-30'), (3, DATE '9999-12-31'))
        AS runs (run, last_folder) ON filed_dt <= last_folder
    QUALIFY recency = min(recency) OVER (PARTITION BY run, trip_id, stop_id, stop_sequence, dt)
), built AS (
    SELECT run, dt, route_id,
           count(*) AS total_observations,
           count(*) FILTER (arrival_delay BETWEEN -1 AND 5) AS on_time_count
    FROM seen JOIN stop_times USING (trip_id, stop_id, stop_sequence)
    WHERE arrival_delay IS NOT NULL
    GROUP BY run, dt, route_id
), marked AS (
    SELECT *,
           (SELECT max(dt) FROM built AS earlier WHERE earlier.run < built.run) AS mark_before,
           (SELECT max(dt) FROM built AS so_far WHERE so_far.run <= built.run) AS mark_after
    FROM built
)
SELECT dt, route_id, total_observations, on_time_count,
       floor(on_time_count / total_observations * 100 * 100 + 0.5) / 100 AS otp_pct
FROM marked
WHERE dt > mark_before OR (mark_before IS NULL AND (mark_after IS NOT NULL OR run = 3))
