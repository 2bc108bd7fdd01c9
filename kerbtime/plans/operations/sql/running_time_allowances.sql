WITH runs AS (
    SELECT first(route_id ORDER BY stop_sequence, stop_id) AS route_id,
           first(arrival_delay ORDER BY stop_sequence, stop_id) AS first_delay,
           last(arrival_delay ORDER BY stop_sequence, stop_id) AS last_delay,
           min(feed_timestamp) AS first_seen
    FROM {{service_day_observations}}
    GROUP BY trip_id, dt
    HAVING count(*) > 1
), bands AS (
    SELECT route_id,
           CASE isodow(timezone('Europe/Rome', to_timestamp(first_seen - 14400)))
               WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday' ELSE 'weekday' END AS day_type,
           CAST(hour(timezone('Europe/Rome', to_timestamp(first_seen))) AS INT) AS local_hour,
           count(*) AS n, list_sort(list(last_delay - first_delay)) AS lost
    FROM runs
    WHERE first_delay BETWEEN -60 AND 120 AND last_delay BETWEEN -60 AND 120
    GROUP BY ALL
)
SELECT route_id, day_type, local_hour, n AS runs, lost[(n * 50 + 99) // 100] AS p50_minutes,
       lost[(n * 85 + 99) // 100] AS p85_minutes, lost[(n * 95 + 99) // 100] AS p95_minutes
FROM bands
