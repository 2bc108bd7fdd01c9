SELECT DISTINCT trip_id, report.feed_timestamp AS report_timestamp, trip_delay,
       bus.feed_timestamp AS position_timestamp, vehicle_id, latitude, longitude
FROM trip_updates AS report JOIN vehicle_position AS bus USING (trip_id)
WHERE trip_delay > 5 AND abs(report.feed_timestamp - bus.feed_timestamp) <= 45
  AND latitude BETWEEN 40.9 AND 41.3 AND longitude BETWEEN 16.6 AND 17.1
