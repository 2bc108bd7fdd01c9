WITH calls AS (
    SELECT *, item.tripupdate AS report, unnest(item.tripupdate.stoptimeupdates) AS stop
    FROM {{ingestible_entities}}
    WHERE feed = 'trip_updates'
)
SELECT feed_timestamp, item.id AS entity_id, report.trip.tripid AS trip_id,
       report.trip.routeid AS route_id, stop.stopsequence AS stop_sequence, stop.stopid AS stop_id,
       stop.arrival.delay AS arrival_delay, stop.arrival.time AS arrival_time,
       stop.departure.delay AS departure_delay, stop.departure.time AS departure_time,
       stop.schedule_relationship, report.delay AS trip_delay, dt, hour
FROM calls
