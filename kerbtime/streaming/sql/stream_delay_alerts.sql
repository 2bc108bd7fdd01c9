WITH reports AS (
    SELECT trip_id, feed_timestamp, max(trip_delay) AS delay
    FROM trip_updates
    WHERE trip_id IS NOT NULL AND feed_timestamp IS NOT NULL AND trip_delay IS NOT NULL
    GROUP BY trip_id, feed_timestamp
), marked AS (
    SELECT *, make_timestamp(feed_timestamp * 1000000) AS reported_at,
           lag(delay) OVER trip > 5 AND feed_timestamp - lag(feed_timestamp) OVER trip <= 600
               AS carries_on
    FROM reports
    WINDOW trip AS (PARTITION BY trip_id ORDER BY feed_timestamp)
), numbered AS (
    SELECT *, sum(if(carries_on, 0, 1)) OVER (PARTITION BY trip_id ORDER BY reported_at) AS episode
    FROM marked
    WHERE delay > 5
)
SELECT trip_id, min(reported_at) AS started_at,
       list(reported_at ORDER BY reported_at)[3] AS raised_at, max(reported_at) AS last_at,
       count(*) AS reports, max(delay) AS peak_delay
FROM numbered
GROUP BY trip_id, episode
HAVING count(*) >= 3
