WITH layouts (file_name, width, places, names) AS (
    VALUES ('routes.txt', 6, [5], ['route_type']),
           ('trips.txt', 7, [5], ['direction_id']),
           ('stops.txt', 5, [4, 5], ['stop_lat', 'stop_lon']),
           ('stop_times.txt', 10, [5, 7, 8, 9],
            ['stop_sequence', 'pickup_type', 'drop_off_type', 'shape_dist_traveled']),
           ('calendar.txt', 10, [2, 3, 4, 5, 6, 7, 8, 9, 10],
            ['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday',
             'start_date', 'end_date']),
           ('calendar_dates.txt', 3, [2, 3], ['date', 'exception_type']),
           ('shapes.txt', 4, [2, 3, 4], ['shape_pt_lat', 'shape_pt_lon', 'shape_pt_sequence']),
           ('feed_info.txt', 6, [], [])
), judged AS (
    SELECT *,
           list_filter(names, lambda name, i: fields[places[i]] IS NOT NULL AND NOT if(
               regexp_matches(name, '_(lat|lon|traveled)$'),
               regexp_full_match(fields[places[i]], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
               regexp_full_match(fields[places[i]], '\s*[+-]?\d+\s*')
                   AND try_cast(fields[places[i]] AS INT) IS NOT NULL
           ))[1] AS misfit
    FROM {{csv_records}} JOIN layouts USING (file_name)
)
SELECT archive_year, file_name, line_no,
       if(len(fields) = width, 'bad_number', 'field_count') AS reason,
       CAST(len(fields) AS INT) AS field_count,
       if(len(fields) = width, misfit, NULL) AS column_name
FROM judged
WHERE len(fields) <> width OR misfit IS NOT NULL
