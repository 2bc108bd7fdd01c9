WITH scheduled AS (
    SELECT trip_id, service_date, true AS planned
    FROM {{described_trips}} JOIN {{running_services}} USING (service_id)
), sightings AS (
    SELECT DISTINCT trip_id, true AS seen,
           CAST(timezone('Europe/Rome', to_timestamp(feed_timestamp - 14400)) AS DATE)
               AS service_date
    FROM trip_updates
)
SELECT service_date, route_id, count(planned) AS scheduled_trips,
       count(*) FILTER (planned AND seen) AS observed_trips,
       count(*) FILTER (planned IS NULL) AS unscheduled_trips
FROM scheduled FULL JOIN sightings USING (trip_id, service_date)
JOIN {{described_trips}} USING (trip_id)
WHERE service_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
GROUP BY service_date, route_id
