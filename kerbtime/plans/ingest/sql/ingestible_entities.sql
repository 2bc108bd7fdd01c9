-- The entities of those reported months in which every file of the feed is readable.
SELECT feed, dt, hour, snapshot.header.timestamp AS feed_timestamp,
       unnest(snapshot.entities) AS item
FROM (
    SELECT *
    FROM {{parsed_files}}
    WHERE dt BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
    QUALIFY bool_and(snapshot IS NOT NULL) OVER (PARTITION BY feed, month(dt))
)
