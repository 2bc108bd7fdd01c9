-- The prevailing forecast of each fully named visit, if it gives a delay.
SELECT *
FROM {{routed_forecasts}}
WHERE recency = 1 AND arrival_delay IS NOT NULL
  AND trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND dt IS NOT NULL
