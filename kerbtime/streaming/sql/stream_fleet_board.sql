SELECT vehicle_id, make_timestamp(feed_timestamp * 1000000) AS feed_at, trip_id,
       ifnull(route_id_static, route_id) AS route_id, latitude, longitude, current_status, stop_id,
       stop_name
FROM {{fixes}}
LEFT JOIN route_id_mapping ON route_id_rt = route_id
LEFT JOIN {{described_stops}} USING (stop_id)
QUALIFY feed_timestamp = max(feed_timestamp) OVER (PARTITION BY vehicle_id)
