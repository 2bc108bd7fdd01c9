SELECT registration, table_name, strftime(dt, '%Y-%m') AS month, count(*) AS row_count,
       min(feed_timestamp) AS first_timestamp, max(feed_timestamp) AS last_timestamp
FROM {{feed_rows}}
JOIN (VALUES (1, DATE '2025-10-31'), (2, DATE '9999-12-31'))
    AS registrations (registration, last_folder) ON dt <= last_folder
GROUP BY ALL
