SELECT trip_id, stop_id, stop_sequence, dt, feed_timestamp, entity_id, route_id, arrival_delay,
       filed_dt
FROM {{ranked_forecasts}}
WHERE recency = 1
  AND trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND dt IS NOT NULL
