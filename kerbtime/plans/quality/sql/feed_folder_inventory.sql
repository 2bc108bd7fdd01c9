SELECT table_name, dt, hour, count(*) AS row_count,
       count(DISTINCT feed_timestamp) AS snapshots,
       count(*) FILTER (feed_timestamp IS NULL) AS untimed_rows,
       count(*) FILTER (CAST(make_timestamp(feed_timestamp * 1000000) AS DATE) <> dt)
           AS other_day_rows,
       count(*) FILTER (
           strftime(timezone('Europe/Rome', to_timestamp(feed_timestamp)), '%Y-%m-%d %H')
               < dt || ' ' || hour
       ) AS late_rows
FROM {{feed_rows}}
GROUP BY table_name, dt, hour
