-- Trip updates with the snapshot's UTC day as dt and the folder's day as filed_dt.
SELECT * RENAME (dt AS filed_dt),
       CAST(make_timestamp(feed_timestamp * 1000000) AS DATE) AS dt
FROM trip_updates
