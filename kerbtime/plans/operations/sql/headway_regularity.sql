WITH gaps AS (
    SELECT trip.route_id, direction_id, stop_id,
           arrival_time - lag(arrival_time) OVER (
               PARTITION BY trip.route_id, direction_id, stop_id, dt ORDER BY arrival_time
           ) AS gap
    FROM {{observations}} JOIN {{described_trips}} AS trip USING (trip_id)
    WHERE arrival_time > 0
)
SELECT route_id, direction_id, stop_id, count(*) AS gap_count,
       count(*) FILTER (gap <= 180) AS bunched_count, avg(gap) AS mean_gap_seconds,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_seconds
FROM gaps
WHERE gap <= 3600
GROUP BY route_id, direction_id, stop_id
