WITH placed AS (
    SELECT DISTINCT ON (stop_id) *
    FROM stops
    WHERE stop_lat BETWEEN 40.9 AND 41.3 AND stop_lon BETWEEN 16.6 AND 17.1
    ORDER BY ALL DESC NULLS LAST
), nearby AS (
    SELECT here.stop_id, there.stop_id AS neighbour_id,
           2 * 6371000 * asin(sqrt(
               sin(radians(there.stop_lat - here.stop_lat) / 2) ^ 2
               + cos(radians(here.stop_lat)) * cos(radians(there.stop_lat))
                 * sin(radians(there.stop_lon - here.stop_lon) / 2) ^ 2
           )) AS metres
    FROM placed AS here
    JOIN placed AS there ON there.stop_lat BETWEEN here.stop_lat - 0.004 AND here.stop_lat + 0.004
    WHERE here.stop_id <> there.stop_id
)
SELECT stop_id,
       CAST(row_number() OVER (PARTITION BY stop_id ORDER BY round(metres * 1000), neighbour_id)
            AS INT) AS position,
       neighbour_id, metres
FROM nearby
WHERE metres <= 400
QUALIFY position <= 3
