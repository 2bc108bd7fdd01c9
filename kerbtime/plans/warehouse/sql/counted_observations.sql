-- Dated observations, once for each timetable row of their call.
SELECT observed.*, arrival_delay BETWEEN -1 AND 5 AS on_time
FROM {{observations}} AS observed
JOIN stop_times USING (trip_id, stop_id, stop_sequence)
