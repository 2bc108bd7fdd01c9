WITH calls AS {{timed_stop_times}},
breaches (rule, trip_id) AS (
    SELECT 'repeated_trip', trip_id FROM trips GROUP BY trip_id HAVING count(*) > 1
    UNION
    SELECT 'unknown_route', trip_id FROM trips ANTI JOIN routes USING (route_id)
    UNION
    SELECT 'unknown_service', trip_id
    FROM trips ANTI JOIN calendar USING (service_id) ANTI JOIN calendar_dates USING (service_id)
    UNION
    SELECT 'unknown_shape', trip_id
    FROM trips ANTI JOIN shapes USING (shape_id) WHERE shape_id IS NOT NULL
    UNION
    SELECT 'no_calls', trip_id FROM trips ANTI JOIN stop_times USING (trip_id)
    UNION
    SELECT 'unknown_trip', trip_id FROM stop_times ANTI JOIN trips USING (trip_id)
    UNION
    SELECT 'unknown_stop', trip_id FROM stop_times ANTI JOIN stops USING (stop_id)
    UNION
    SELECT 'repeated_sequence', trip_id
    FROM stop_times GROUP BY trip_id, stop_sequence HAVING count(stop_sequence) > 1
    UNION
    SELECT 'bad_time', trip_id
    FROM calls
    WHERE (arrival_time <> '' AND arrival IS NULL) OR (departure_time <> '' AND departure IS NULL)
    UNION
    SELECT 'time_goes_back', trip_id
    FROM calls AS later JOIN calls AS earlier USING (trip_id)
    WHERE earlier.stop_sequence < later.stop_sequence AND later.arrival < earlier.arrival
)
SELECT * FROM breaches WHERE trip_id IS NOT NULL
