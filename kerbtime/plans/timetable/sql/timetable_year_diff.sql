WITH coming AS (
    WITH stop_times AS (
        SELECT fields[1] AS trip_id, fields[2] AS arrival_time, fields[3] AS departure_time,
               fields[4] AS stop_id,
               try_cast(regexp_extract(fields[5], '^\s*[+-]?\d+\s*$') AS INT) AS stop_sequence
        FROM {{csv_records}}
        WHERE archive_year = 2026 AND file_name = 'stop_times.txt' AND len(fields) = 10
    )
    SELECT * FROM {{timed_stop_times}}
), editions AS (
    SELECT is_new, trip_id,
           list_sort(list(DISTINCT (stop_sequence, stop_id))) AS path,
           list_sort(list(DISTINCT (stop_sequence, stop_id, arrival, departure))) AS calls
    FROM (
        SELECT *, false AS is_new FROM {{timed_stop_times}}
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM coming
    )
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY is_new, trip_id
)
SELECT trip_id,
       CASE WHEN was.calls IS NULL THEN 'added'
            WHEN becomes.calls IS NULL THEN 'removed'
            WHEN was.path IS DISTINCT FROM becomes.path THEN 'rerouted'
            WHEN was.calls IS DISTINCT FROM becomes.calls THEN 'retimed'
            ELSE 'unchanged' END AS change,
       ifnull(len(was.calls), 0) AS old_calls,
       ifnull(len(becomes.calls), 0) AS new_calls
FROM (SELECT * FROM editions WHERE NOT is_new) AS was
FULL JOIN (SELECT * FROM editions WHERE is_new) AS becomes USING (trip_id)
