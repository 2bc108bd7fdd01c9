SELECT entity_id, trip_id, route_id, stop_sequence, stop_id,
       arrival_delay, make_timestamp(arrival_time * 1000000) AS arrived_at,
       departure_delay, make_timestamp(departure_time * 1000000) AS departed_at,
       trip_delay, make_timestamp(feed_timestamp * 1000000) AS feed_at, dt
FROM {{routed_forecasts}}
WHERE recency = 1 AND arrival_delay IS NOT NULL
