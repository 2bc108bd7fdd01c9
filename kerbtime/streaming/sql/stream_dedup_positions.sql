SELECT DISTINCT vehicle_id, make_timestamp(vehicle_timestamp * 1000000) AS recorded_at,
       latitude, longitude, speed
FROM vehicle_position
WHERE vehicle_id IS NOT NULL AND vehicle_timestamp > 0
