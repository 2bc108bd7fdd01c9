WITH expected AS (
    SELECT archive_year,
           unnest(['routes', 'trips', 'stops', 'stop_times', 'calendar', 'calendar_dates',
                   'shapes', 'feed_info']) AS table_name
    FROM (VALUES (2024), (2026)) AS years (archive_year)
), files AS (
    SELECT archive_year, file_name, count(*) FILTER (line_no <> 1) AS records,
           count(reason) AS faults
    FROM static_files LEFT JOIN {{static_bad_lines}} USING (archive_year, file_name, line_no)
    GROUP BY archive_year, file_name
), loads AS (
    SELECT expected.*, if(faults = 0, records, NULL) AS loaded_rows,
           CASE WHEN faults = 0 THEN 'loaded' WHEN faults > 0 THEN 'failed' ELSE 'skipped' END
               AS status
    FROM expected
    LEFT JOIN files
        ON files.archive_year = expected.archive_year AND file_name = table_name || '.txt'
)
SELECT archive_year, table_name, status,
       last_value(loaded_rows IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY archive_year)
           AS table_rows
FROM loads
