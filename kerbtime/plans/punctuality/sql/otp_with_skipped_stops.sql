WITH visits AS (
    SELECT *, schedule_relationship IS NOT DISTINCT FROM 1 AS skipped
    FROM {{routed_forecasts}} SEMI JOIN stop_times USING (trip_id, stop_id, stop_sequence)
    WHERE recency = 1 AND dt IS NOT NULL
)
SELECT dt, route_id, count(*) FILTER (skipped) AS skipped_count,
       count(*) FILTER (NOT skipped AND arrival_delay IS NULL) AS unknown_count,
       count(*) FILTER (NOT skipped AND arrival_delay BETWEEN -1 AND 5) AS on_time_count,
       count(*) FILTER (NOT skipped AND arrival_delay NOT BETWEEN -1 AND 5) AS off_time_count,
       100 * on_time_count / nullif(count(*) - unknown_count, 0) AS strict_pct
FROM visits
GROUP BY dt, route_id
