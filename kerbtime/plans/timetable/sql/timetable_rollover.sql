WITH entities AS (
    SELECT snapshot.header.timestamp AS taken, unnest(snapshot.entities) AS item
    FROM {{parsed_files}}
    WHERE feed = 'trip_updates'
), updates AS (
    SELECT taken, item.id, item.tripupdate.trip.routeid AS route_id, stop.arrival.delay,
           item.tripupdate.trip.tripid AS trip_id, stop.stopid AS stop_id,
           stop.stopsequence AS stop_sequence, CAST(make_timestamp(taken * 1000000) AS DATE) AS dt
    FROM (SELECT *, unnest(item.tripupdate.stoptimeupdates) AS stop FROM entities)
), observed AS (
    SELECT DISTINCT ON (trip_id, stop_id, stop_sequence, dt) *,
           if(dt < DATE '2026-01-01', 2025, 2026) AS timetable_year
    FROM updates
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND dt IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), calls AS (
    SELECT 2025 AS timetable_year, trip_id, stop_id, stop_sequence, true AS scheduled FROM stop_times
    UNION ALL
    SELECT 2026, fields[1], fields[4], try_cast(fields[5] AS INT), true
    FROM {{csv_records}}
    WHERE archive_year = 2026 AND file_name = 'stop_times.txt' AND len(fields) = 10
)
SELECT dt, ifnull(route_id_static, route_id) AS route_id, timetable_year,
       count(scheduled) AS total_observations,
       count(scheduled) FILTER (delay BETWEEN -1 AND 5) AS on_time_count,
       count(*) - count(scheduled) AS unmatched
FROM observed
LEFT JOIN calls USING (timetable_year, trip_id, stop_id, stop_sequence)
LEFT JOIN route_id_mapping ON route_id_rt = route_id
WHERE delay IS NOT NULL
GROUP BY ALL
