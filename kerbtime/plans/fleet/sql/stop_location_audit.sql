WITH seen AS (
    SELECT stop_id, count(*) AS fix_count,
           list_sort(list(latitude))[(fix_count + 1) // 2] AS seen_lat,
           list_sort(list(longitude))[(fix_count + 1) // 2] AS seen_lon
    FROM {{fixes}}
    WHERE current_status = 'STOPPED_AT' AND stop_id IS NOT NULL
    GROUP BY stop_id
)
SELECT seen.*,
       CASE WHEN stop_lat BETWEEN 40.9 AND 41.3 AND stop_lon BETWEEN 16.6 AND 17.1
            THEN sqrt(((seen_lon - stop_lon) * 83790) ^ 2 + ((seen_lat - stop_lat) * 111195) ^ 2)
       END AS offset_metres,
       CASE WHEN listed.stop_id IS NULL THEN 'unlisted' WHEN offset_metres IS NULL THEN 'unplaced'
            WHEN fix_count < 5 THEN 'unsure' WHEN offset_metres > 20 THEN 'misplaced'
            ELSE 'confirmed' END AS status
FROM seen LEFT JOIN {{described_stops}} AS listed ON listed.stop_id = seen.stop_id
