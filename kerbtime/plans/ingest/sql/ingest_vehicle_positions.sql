WITH buses AS (
    SELECT *, item.vehicle AS bus FROM {{ingestible_entities}} WHERE feed = 'vehicle_position'
)
SELECT feed_timestamp, item.id AS entity_id, bus.trip.tripid AS trip_id,
       bus.trip.routeid AS route_id, bus.trip.startdate AS start_date, bus.vehicle.id AS vehicle_id,
       bus.vehicle.label AS vehicle_label, bus.position.latitude, bus.position.longitude,
       bus.position.speed, bus.currentstopsequence AS current_stop_sequence, bus.stopid AS stop_id,
       bus.currentstatus AS current_status, bus.timestamp AS vehicle_timestamp,
       bus.congestion_level, dt, hour
FROM buses
WHERE bus IS NOT NULL
