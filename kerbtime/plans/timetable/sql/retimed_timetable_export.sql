WITH calls AS (
    SELECT trip_id, stop_sequence, stop_id, arrival, departure,
           dense_rank() OVER (ORDER BY stop_id, stop_sequence, route_id, direction_id) AS pool
    FROM {{described_calls}} LEFT JOIN {{described_trips}} USING (trip_id)
), shifts AS (
    SELECT pool, list_sort(list(arrival_delay))[(count(*) + 1) // 2] AS median
    FROM calls JOIN {{observations}} USING (trip_id, stop_id, stop_sequence)
    WHERE arrival_delay BETWEEN -60 AND 120
    GROUP BY pool
    HAVING count(*) >= 5
), moved AS (
    SELECT *, ifnull(median, 0) AS shift_minutes,
           arrival + 60 * shift_minutes AS arrives, departure + 60 * shift_minutes AS departs
    FROM calls LEFT JOIN shifts USING (pool)
), raised AS (
    SELECT *, greatest(0, arrives, max(greatest(arrives, departs)) OVER (
               PARTITION BY trip_id ORDER BY stop_sequence
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) AS ready
    FROM moved
)
SELECT trip_id, stop_sequence, stop_id, shift_minutes,
       if(arrives IS NULL, NULL, CAST(to_seconds(ready) AS VARCHAR)) AS arrival_time,
       if(departs IS NULL, NULL, CAST(to_seconds(greatest(ready, departs)) AS VARCHAR)) AS departure_time
FROM raised
