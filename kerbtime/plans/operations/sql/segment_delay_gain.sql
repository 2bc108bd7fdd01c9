WITH steps AS (
    SELECT *, lag(observed) OVER (PARTITION BY trip_id, dt ORDER BY stop_sequence, stop_id) AS came
    FROM {{observations}} AS observed
), passages AS (
    SELECT came.stop_id AS from_stop_id, stop_id AS to_stop_id,
           arrival_delay - came.arrival_delay AS gain,
           if(arrival_time > 0 AND came.arrival_time > 0, arrival_time - came.arrival_time, NULL)
               AS seconds
    FROM steps
    WHERE arrival_delay BETWEEN -60 AND 120 AND came.arrival_delay BETWEEN -60 AND 120
)
SELECT from_stop_id, to_stop_id, count(*) AS passages, CAST(sum(gain) AS BIGINT) AS total_gain,
       avg(gain) AS mean_gain,
       list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) * 85 + 99) // 100] AS p85_seconds
FROM passages
GROUP BY from_stop_id, to_stop_id
