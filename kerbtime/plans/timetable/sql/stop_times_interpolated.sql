WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS place
    FROM {{described_calls}}
), timed AS (
    SELECT * FROM numbered WHERE arrival IS NOT NULL
)
SELECT here.trip_id, here.stop_sequence, here.stop_id,
       ifnull(here.arrival, earlier.arrival + CAST(floor(
           (later.arrival - earlier.arrival) * (here.place - earlier.place)
           / (later.place - earlier.place)
       ) AS BIGINT)) AS arrival_seconds,
       CASE WHEN here.arrival IS NOT NULL THEN 'given'
            WHEN arrival_seconds IS NOT NULL THEN 'interpolated'
            ELSE 'missing' END AS origin
FROM numbered AS here
ASOF LEFT JOIN timed AS earlier ON earlier.trip_id = here.trip_id AND earlier.place < here.place
ASOF LEFT JOIN timed AS later ON later.trip_id = here.trip_id AND later.place > here.place
