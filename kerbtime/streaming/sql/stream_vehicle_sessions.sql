WITH marked AS (
    SELECT *,
           feed_timestamp - lag(feed_timestamp)
               OVER (PARTITION BY vehicle_id ORDER BY feed_timestamp)
               AS gap
    FROM vehicle_position
    WHERE vehicle_id IS NOT NULL AND feed_timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           sum(if(gap <= 600, 0, 1)) OVER (PARTITION BY vehicle_id ORDER BY feed_timestamp) AS duty
    FROM marked
)
SELECT vehicle_id, make_timestamp(min(feed_timestamp) * 1000000) AS started_at,
       make_timestamp(max(feed_timestamp) * 1000000) AS ended_at,
       count(DISTINCT feed_timestamp) AS snapshots, count(DISTINCT trip_id) AS trip_count
FROM numbered
GROUP BY vehicle_id, duty
