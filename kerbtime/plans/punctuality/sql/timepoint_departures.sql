SELECT route_id, strftime(dt, '%Y-%m') AS month, count(*) AS departures,
       count(*) FILTER (departure_delay < -1) AS early_count,
       count(*) FILTER (departure_delay BETWEEN -1 AND 5) AS on_time_count,
       count(*) FILTER (departure_delay > 5) AS late_count,
       100 * on_time_count / departures AS otp_pct
FROM {{routed_forecasts}}
SEMI JOIN (
    SELECT * FROM stop_times
    QUALIFY stop_sequence < max(stop_sequence) OVER (PARTITION BY trip_id)
        AND timepoint IS DISTINCT FROM '0' AND pickup_type IS DISTINCT FROM 1
) USING (trip_id, stop_id, stop_sequence)
WHERE recency = 1 AND dt IS NOT NULL
  AND departure_delay IS NOT NULL AND schedule_relationship IS DISTINCT FROM 1
GROUP BY route_id, month
