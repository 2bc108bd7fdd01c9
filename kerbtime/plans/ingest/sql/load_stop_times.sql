SELECT fields[1] AS trip_id, fields[2] AS arrival_time, fields[3] AS departure_time,
       fields[4] AS stop_id, try_cast(fields[5] AS INT) AS stop_sequence,
       fields[6] AS stop_headsign, try_cast(fields[7] AS INT) AS pickup_type,
       try_cast(fields[8] AS INT) AS drop_off_type,
       try_cast(fields[9] AS DOUBLE) AS shape_dist_traveled, fields[10] AS timepoint
FROM {{csv_records}} ANTI JOIN {{static_bad_lines}} USING (archive_year, file_name)
WHERE archive_year = 2026 AND file_name = 'stop_times.txt'
