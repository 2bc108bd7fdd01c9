WITH tried AS (
    SELECT vehicle_id, feed_timestamp, trip_id, shape_id,
           (lon - from_lon) * 83790 AS run_x, (lat - from_lat) * 111195 AS run_y,
           (longitude - from_lon) * 83790 AS to_x, (latitude - from_lat) * 111195 AS to_y,
           least(1, greatest(0, (to_x * run_x + to_y * run_y) / nullif(run_x ^ 2 + run_y ^ 2, 0)))
               AS along
    FROM {{fixes}} JOIN {{described_trips}} USING (trip_id) JOIN {{shape_pieces}} USING (shape_id)
)
SELECT vehicle_id, feed_timestamp, trip_id, shape_id,
       min(sqrt((to_x - along * run_x) ^ 2 + (to_y - along * run_y) ^ 2)) AS offset_metres
FROM tried
GROUP BY vehicle_id, feed_timestamp, trip_id, shape_id
HAVING offset_metres > 100
