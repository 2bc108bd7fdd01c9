WITH lengths AS (
    SELECT shape_id,
           sum(2 * 6371 * asin(sqrt(
               sin(radians(lat - from_lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(from_lat)) * sin(radians(lon - from_lon) / 2) ^ 2
           ))) AS km
    FROM {{shape_pieces}}
    GROUP BY shape_id
)
SELECT service_date, route_id, count(*) AS trip_count, count(*) - count(km) AS unmeasured_trips,
       ifnull(sum(km), 0) AS planned_km
FROM {{described_trips}} JOIN {{running_services}} USING (service_id)
LEFT JOIN lengths USING (shape_id)
GROUP BY service_date, route_id
