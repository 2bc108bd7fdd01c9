SELECT entity_id, trip_id, ifnull(route_id_static, route_id) AS route_id, stop_sequence, stop_id,
       arrival_delay, make_timestamp(arrival_time * 1000000) AS arrived_at,
       departure_delay, make_timestamp(departure_time * 1000000) AS departed_at,
       trip_delay, make_timestamp(feed_timestamp * 1000000) AS feed_at
FROM trip_updates
LEFT JOIN route_id_mapping ON route_id_rt = route_id
