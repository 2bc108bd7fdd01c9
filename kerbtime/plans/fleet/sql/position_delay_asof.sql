SELECT fix.vehicle_id, fix.feed_timestamp, fix.trip_id, latitude, longitude, trip_delay,
       fix.feed_timestamp - report.feed_timestamp AS age_seconds
FROM {{fixes}} AS fix
LEFT JOIN (SELECT * FROM trip_updates WHERE trip_delay IS NOT NULL) AS report
    ON report.trip_id = fix.trip_id
    AND report.feed_timestamp BETWEEN fix.feed_timestamp - 300 AND fix.feed_timestamp
QUALIFY row_number() OVER (
    PARTITION BY fix.vehicle_id, fix.feed_timestamp ORDER BY age_seconds, trip_delay DESC
) = 1
