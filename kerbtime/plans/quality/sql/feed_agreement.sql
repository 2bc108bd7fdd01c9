WITH sightings AS (
    SELECT DISTINCT table_name, trip_id,
           CAST(timezone('Europe/Rome', to_timestamp(feed_timestamp - 14400)) AS DATE)
               AS service_date
    FROM {{feed_rows}}
    WHERE trip_id IS NOT NULL AND feed_timestamp IS NOT NULL
)
SELECT service_date, count(forecast.table_name || tracked.table_name) AS in_both,
       count(*) FILTER (tracked.table_name IS NULL) AS only_forecast,
       count(*) FILTER (forecast.table_name IS NULL) AS only_tracked
FROM (SELECT * FROM sightings WHERE table_name = 'trip_updates') AS forecast
FULL JOIN (SELECT * FROM sightings WHERE table_name = 'vehicle_position') AS tracked
    USING (service_date, trip_id)
GROUP BY service_date
