-- The prevailing forecast of each fully named visit, with the service day as dt.
SELECT * EXCLUDE (day) REPLACE (day AS dt)
FROM (
    SELECT *, CAST(timezone('Europe/Rome', to_timestamp(feed_timestamp - 14400)) AS DATE) AS day
    FROM {{routed_forecasts}}
)
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND day IS NOT NULL
QUALIFY arrival_delay IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY trip_id, stop_id, stop_sequence, day ORDER BY feed_timestamp DESC, recency
)
