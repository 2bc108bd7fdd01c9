SELECT dt, route_id, trip_id, stop_id, observed.stop_sequence, scheduled_arrival,
       scheduled_departure, arrival_delay, arrival_delay BETWEEN -1 AND 5 AS is_on_time
FROM {{int_trip_updates}} AS observed
JOIN {{stg_stop_times}} AS scheduled USING (trip_id, stop_id, stop_sequence)
