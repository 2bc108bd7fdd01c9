WITH calls AS (
    SELECT *, arrival_time - 60 * arrival_delay AS arrival_due,
           departure_time - 60 * departure_delay AS departure_due
    FROM {{observations}}
), connections AS (
    SELECT stop_id, feeder.route_id AS from_route_id, onward.route_id AS to_route_id,
           onward.departure_time >= feeder.arrival_time + 60 AS made
    FROM calls AS feeder JOIN calls AS onward USING (stop_id, dt)
    WHERE feeder.route_id <> onward.route_id
      AND feeder.arrival_time > 0 AND onward.departure_time > 0
      AND onward.departure_due - feeder.arrival_due BETWEEN 120 AND 1200
    QUALIFY row_number() OVER (
        PARTITION BY feeder.trip_id, stop_id, feeder.stop_sequence, dt, onward.route_id
        ORDER BY onward.departure_due, onward.departure_time
    ) = 1
)
SELECT stop_id, from_route_id, to_route_id, count(*) AS connections,
       count(*) FILTER (made) AS made_count
FROM connections
GROUP BY stop_id, from_route_id, to_route_id
