WITH forecasts AS (
    SELECT DISTINCT trip_id, stop_id, stop_sequence, dt, outcome.route_id,
           outcome.arrival_time - earlier.feed_timestamp AS lead_seconds,
           earlier.arrival_time - outcome.arrival_time AS error
    FROM {{observations}} AS outcome
    JOIN {{dated_forecasts}} AS earlier USING (trip_id, stop_id, stop_sequence, dt)
    WHERE outcome.arrival_time > 0 AND earlier.arrival_time > 0
      AND earlier.feed_timestamp < outcome.feed_timestamp
)
SELECT route_id,
       list_max(list_filter([0, 2, 5, 10, 20], lambda ahead: 60 * ahead <= lead_seconds))
           AS horizon_minutes,
       count(*) AS forecasts, count(*) FILTER (abs(error) <= 60) AS within_minute,
       avg(error) AS mean_error_seconds, avg(abs(error)) AS mean_abs_error_seconds
FROM forecasts
WHERE lead_seconds >= 0
GROUP BY 1, 2
