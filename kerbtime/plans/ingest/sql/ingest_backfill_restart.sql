WITH expected AS (
    SELECT feed, unnest(['2025-09', '2025-10', '2025-11', '2025-12', '2026-01']) AS month
    FROM (VALUES ('trip_updates'), ('vehicle_position')) AS feeds (feed)
), files AS (
    SELECT *, strftime(dt, '%Y-%m') AS month FROM {{file_yields}}
)
SELECT feed, month,
       CASE bool_and(readable) WHEN true THEN 'loaded' WHEN false THEN 'failed' ELSE 'skipped' END
           AS status,
       count(file_path) AS file_count,
       CAST(if(bool_and(readable), sum(row_count), 0) AS BIGINT) AS row_count
FROM expected LEFT JOIN files USING (feed, month)
GROUP BY feed, month
