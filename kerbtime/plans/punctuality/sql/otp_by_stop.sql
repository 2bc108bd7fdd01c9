SELECT stop_id, stop_name, stop_lat, stop_lon, count(*) AS total_observations,
       count(*) FILTER (arrival_delay < -1) AS early_count,
       count(*) FILTER (on_time) AS on_time_count,
       count(*) FILTER (arrival_delay > 5) AS late_count,
       100 * on_time_count / total_observations AS otp_pct
FROM {{counted_observations}} LEFT JOIN {{described_stops}} USING (stop_id)
GROUP BY stop_id, stop_name, stop_lat, stop_lon
