WITH in_time AS (
    SELECT *
    FROM {{routed_forecasts}}
    WHERE filed_dt <= CAST(timezone('Europe/Rome', to_timestamp(feed_timestamp)) AS DATE)
    QUALIFY recency = min(recency) OVER (PARTITION BY trip_id, stop_id, stop_sequence, dt)
), sides AS (
    SELECT dt, route_id, arrival_delay BETWEEN -1 AND 5 AS on_time, false AS repaired
    FROM in_time JOIN stop_times USING (trip_id, stop_id, stop_sequence)
    WHERE arrival_delay IS NOT NULL
    UNION ALL
    SELECT dt, route_id, on_time, true FROM {{counted_observations}}
)
SELECT dt, route_id,
       count(*) FILTER (NOT repaired) AS old_total,
       count(*) FILTER (repaired) AS new_total,
       count(*) FILTER (NOT repaired AND on_time) AS old_on_time,
       count(*) FILTER (repaired AND on_time) AS new_on_time
FROM sides
GROUP BY dt, route_id
HAVING old_total <> new_total OR old_on_time <> new_on_time
