-- Whether each raw file is readable, and how many flat rows it gives.
SELECT file_path, feed, dt, snapshot IS NOT NULL AS readable,
       CAST(ifnull(list_sum(list_transform(snapshot.entities, lambda item: CASE feed
           WHEN 'trip_updates' THEN len(item.tripupdate.stoptimeupdates)
           WHEN 'vehicle_position' THEN if(item.vehicle IS NULL, 0, 1)
       END)), 0) AS BIGINT) AS row_count
FROM {{parsed_files}}
