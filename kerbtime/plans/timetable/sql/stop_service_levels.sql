SELECT service_date, stop_id, count(*) AS departures, count(DISTINCT route_id) AS route_count,
       min(departure) AS first_departure_seconds, max(departure) AS last_departure_seconds
FROM (
    SELECT * FROM {{described_calls}}
    QUALIFY stop_sequence < max(stop_sequence) OVER (PARTITION BY trip_id)
)
JOIN {{described_trips}} USING (trip_id)
JOIN {{running_services}} USING (service_id)
WHERE stop_id IS NOT NULL AND pickup_type IS DISTINCT FROM 1
GROUP BY service_date, stop_id
