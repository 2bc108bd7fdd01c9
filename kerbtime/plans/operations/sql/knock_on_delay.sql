WITH runs AS (
    SELECT trip_id, dt, min(feed_timestamp) AS first_seen,
           first(arrival_delay ORDER BY stop_sequence, stop_id) > 5 AS starts_late,
           last(arrival_delay ORDER BY stop_sequence, stop_id) > 5 AS ends_late
    FROM {{observations}}
    GROUP BY trip_id, dt
), chained AS (
    SELECT route_id, starts_late,
           lag(ends_late) OVER (PARTITION BY block_id, dt ORDER BY first_seen, trip_id) AS came_late
    FROM runs JOIN {{described_trips}} USING (trip_id)
    WHERE block_id IS NOT NULL
)
SELECT route_id, count(*) AS handovers, count(*) FILTER (came_late) AS late_ends,
       count(*) FILTER (starts_late) AS late_starts,
       count(*) FILTER (came_late AND starts_late) AS inherited
FROM chained
WHERE came_late IS NOT NULL
GROUP BY route_id
