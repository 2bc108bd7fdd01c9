WITH files AS (
    SELECT *, min(file_path) OVER (PARTITION BY feed, body) AS first_path FROM {{parsed_files}}
)
SELECT file_path,
       CASE WHEN snapshot IS NULL THEN 'unreadable'
            WHEN first_path < file_path THEN 'copy'
            WHEN snapshot.header.timestamp IS NULL THEN 'no_timestamp'
            WHEN ifnull(len(snapshot.entities), 0) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       snapshot.header.timestamp AS feed_timestamp,
       CAST(if(snapshot IS NULL, NULL, ifnull(len(snapshot.entities), 0)) AS INT) AS entity_count,
       if(status = 'copy', first_path, NULL) AS copy_of
FROM files
