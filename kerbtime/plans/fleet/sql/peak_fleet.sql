WITH spans AS (
    SELECT CAST(timezone('Europe/Rome', to_timestamp(feed_timestamp - 14400)) AS DATE)
               AS service_date,
           vehicle_id, trip_id, min(feed_timestamp) AS began, max(feed_timestamp) AS ended
    FROM vehicle_position
    WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND feed_timestamp IS NOT NULL
    GROUP BY ALL
), moments AS (
    SELECT service_date, moment.began AS second, count(DISTINCT spans.vehicle_id) AS vehicles,
           count(DISTINCT spans.vehicle_id)
               FILTER (moment.began BETWEEN spans.began AND spans.ended) AS peak_vehicles
    FROM spans AS moment JOIN spans USING (service_date)
    GROUP BY service_date, moment.began
)
SELECT DISTINCT ON (service_date)
       service_date, vehicles, peak_vehicles, make_timestamp(second * 1000000) AS peak_at
FROM moments
ORDER BY service_date, peak_vehicles DESC, second
