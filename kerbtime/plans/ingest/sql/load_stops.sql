SELECT fields[1] AS stop_id, fields[2] AS stop_name, fields[3] AS stop_desc,
       try_cast(fields[4] AS DOUBLE) AS stop_lat, try_cast(fields[5] AS DOUBLE) AS stop_lon
FROM {{csv_records}} ANTI JOIN {{static_bad_lines}} USING (archive_year, file_name)
WHERE archive_year = 2026 AND file_name = 'stops.txt'
