WITH served AS (
    SELECT *, CAST(timezone('Europe/Rome', to_timestamp(feed_timestamp - 14400)) AS DATE) AS day
    FROM {{observations}}
    WHERE arrival_time > 0 AND schedule_relationship IS DISTINCT FROM 1
), links AS (
    SELECT a.route_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, count(*) AS rides,
           list_sort(list(b.arrival_time - a.arrival_time)) AS seconds
    FROM served AS a JOIN served AS b USING (trip_id, day)
    WHERE b.stop_sequence > a.stop_sequence AND b.stop_id <> a.stop_id
      AND b.arrival_time > a.arrival_time
    GROUP BY ALL
)
SELECT * EXCLUDE (seconds), seconds[(rides * 50 + 99) // 100] AS p50_seconds,
       seconds[(rides * 95 + 99) // 100] AS p95_seconds, p95_seconds - p50_seconds AS buffer_seconds
FROM links
