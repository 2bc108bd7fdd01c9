WITH copies AS (
    SELECT * EXCLUDE (dt, hour), count(*) AS stored_times, min(dt) AS first_folder
    FROM vehicle_position
    GROUP BY ALL
), dated AS (
    SELECT *, CAST(make_timestamp(feed_timestamp * 1000000) AS DATE) AS feed_date FROM copies
)
SELECT feed_date,
       CAST(sum(stored_times) AS BIGINT) AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (first_folder IS DISTINCT FROM feed_date) AS rows_moved
FROM dated
GROUP BY feed_date
