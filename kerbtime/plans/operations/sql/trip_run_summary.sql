SELECT trip_id, dt, first(route_id ORDER BY stop_sequence, stop_id) AS route_id,
       count(*) AS observed_stops,
       count(*) FILTER (arrival_delay BETWEEN -1 AND 5) AS on_time_stops,
       first(arrival_delay ORDER BY stop_sequence, stop_id) AS first_delay,
       last(arrival_delay ORDER BY stop_sequence, stop_id) AS last_delay,
       max(arrival_delay) AS max_delay,
       first(stop_id ORDER BY stop_sequence, stop_id) FILTER (arrival_delay > 5)
           AS first_late_stop_id
FROM {{observations}}
GROUP BY trip_id, dt
