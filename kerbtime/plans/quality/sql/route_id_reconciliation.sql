WITH strays AS (
    SELECT *
    FROM (
        SELECT ifnull(route_id_static, route_id) AS route_id, trip_id
        FROM {{feed_rows}} LEFT JOIN route_id_mapping ON route_id_rt = route_id
    )
    ANTI JOIN routes USING (route_id)
    WHERE route_id IS NOT NULL
), winners AS (
    SELECT strays.route_id, trips.route_id AS suggested_route_id, count(DISTINCT trip_id) AS votes
    FROM strays JOIN trips USING (trip_id)
    WHERE trips.route_id IS NOT NULL
    GROUP BY strays.route_id, trips.route_id
    QUALIFY row_number() OVER (PARTITION BY strays.route_id ORDER BY votes DESC, trips.route_id) = 1
)
SELECT route_id, count(*) AS row_count, count(DISTINCT trip_id) AS trip_count,
       suggested_route_id, ifnull(votes, 0) AS votes
FROM strays LEFT JOIN winners USING (route_id)
GROUP BY ALL
