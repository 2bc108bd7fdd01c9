SELECT entity_id, trip_id, ifnull(route_id_static, route_id) AS route_id, vehicle_id,
       vehicle_label, latitude, longitude, speed, current_stop_sequence, stop_id,
       make_timestamp(vehicle_timestamp * 1000000) AS recorded_at,
       make_timestamp(feed_timestamp * 1000000) AS feed_at
FROM vehicle_position
LEFT JOIN route_id_mapping ON route_id_rt = route_id
