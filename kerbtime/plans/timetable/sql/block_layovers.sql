WITH roster AS (
    SELECT service_id, block_id, trip_id, min(least(arrival, departure)) AS starts,
           max(greatest(arrival, departure)) AS ends
    FROM {{described_trips}} JOIN {{timed_stop_times}} USING (trip_id)
    GROUP BY service_id, block_id, trip_id
    HAVING starts IS NOT NULL
)
SELECT service_id, block_id, trip.trip_id, trip.starts AS start_seconds,
       last(earlier.trip_id ORDER BY earlier.ends, earlier.trip_id) AS previous_trip_id,
       trip.starts - max(earlier.ends) AS layover_seconds
FROM roster AS trip JOIN roster AS earlier USING (service_id, block_id)
WHERE (earlier.starts, earlier.trip_id) < (trip.starts, trip.trip_id)
GROUP BY service_id, block_id, trip.trip_id, trip.starts
