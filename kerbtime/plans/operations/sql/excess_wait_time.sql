WITH arrivals AS (
    SELECT trip.route_id, direction_id, stop_id, dt, arrival_time,
           arrival_time - 60 * arrival_delay AS due
    FROM {{service_day_observations}} JOIN {{described_trips}} AS trip USING (trip_id)
    WHERE arrival_time > 0 AND arrival_delay BETWEEN -60 AND 120
), breaks AS (
    SELECT *, due - lag(due) OVER stop_day > 3600 AS resumes
    FROM arrivals
    WINDOW stop_day AS (PARTITION BY route_id, direction_id, stop_id, dt ORDER BY due)
), stretches AS (
    SELECT *, max(due) FILTER (resumes) OVER stop_day AS resumed_at
    FROM breaks
    WINDOW stop_day AS (PARTITION BY route_id, direction_id, stop_id, dt ORDER BY due)
), gaps AS (
    SELECT route_id, direction_id,
           arrival_time - lag(arrival_time) OVER (stretch ORDER BY arrival_time) AS actual,
           due - lag(due) OVER (stretch ORDER BY due) AS planned
    FROM stretches
    WINDOW stretch AS (PARTITION BY route_id, direction_id, stop_id, dt, resumed_at)
)
SELECT route_id, direction_id, count(actual) AS gap_count,
       sum(planned * planned) / nullif(2 * sum(planned), 0) AS planned_wait_seconds,
       sum(actual * actual) / nullif(2 * sum(actual), 0) AS actual_wait_seconds,
       actual_wait_seconds - planned_wait_seconds AS excess_wait_seconds
FROM gaps
GROUP BY route_id, direction_id
HAVING gap_count > 0
