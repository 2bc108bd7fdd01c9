SELECT trip_id, stop_id, arrival_time AS scheduled_arrival, departure_time AS scheduled_departure,
       stop_sequence
FROM stop_times
