WITH judged AS (
    SELECT dt,
           (SELECT count(*) FROM stop_times AS call
            WHERE call.trip_id = forecast.trip_id AND call.stop_id = forecast.stop_id
              AND call.stop_sequence = forecast.stop_sequence) AS matches,
           CASE WHEN recency > 1 THEN 'superseded'
                WHEN arrival_delay IS NULL THEN 'null_delay'
                WHEN (trip_id IN (SELECT trip_id FROM stop_times)) IS NOT TRUE THEN 'unknown_trip'
                ELSE 'known_trip' END AS fate
    FROM {{ranked_forecasts}} AS forecast
)
SELECT dt, count(*) AS raw_rows,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'null_delay') AS null_delay,
       count(*) FILTER (fate = 'unknown_trip') AS unknown_trip,
       count(*) FILTER (fate = 'known_trip' AND matches = 0) AS unknown_call,
       count(*) FILTER (fate = 'known_trip' AND matches > 0) AS matched,
       CAST(sum(if(fate = 'known_trip', greatest(matches - 1, 0), 0)) AS BIGINT) AS surplus
FROM judged
GROUP BY dt
