WITH counted AS (
    SELECT dt, route_id, arrival_delay BETWEEN -1 AND 5 AS on_time
    FROM {{ranked_forecasts}} JOIN stop_times USING (trip_id, stop_id, stop_sequence)
    WHERE recency = 1 AND arrival_delay IS NOT NULL
), sides AS (
    SELECT *, false AS mapped FROM counted
    UNION ALL
    SELECT dt, ifnull(route_id_static, route_id), on_time, true
    FROM counted LEFT JOIN route_id_mapping ON route_id_rt = route_id
)
SELECT dt, route_id,
       count(*) FILTER (NOT mapped) AS old_total,
       count(*) FILTER (mapped) AS new_total,
       count(*) FILTER (NOT mapped AND on_time) AS old_on_time,
       count(*) FILTER (mapped AND on_time) AS new_on_time,
       floor(new_on_time / nullif(new_total, 0) * 100 * 100 + 0.5) / 100 AS new_pct
FROM sides
GROUP BY dt, route_id
HAVING old_total <> new_total OR old_on_time <> new_on_time
