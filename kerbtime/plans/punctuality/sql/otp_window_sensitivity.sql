WITH tried AS (
    SELECT *, unnest([1, 3, 5, 10]) AS latest
    FROM (SELECT *, unnest([-2, -1, 0]) AS earliest FROM {{counted_observations}})
)
SELECT route_id, earliest, latest, count(*) AS total_observations,
       count(*) FILTER (arrival_delay BETWEEN earliest AND latest) AS on_time_count,
       100 * on_time_count / total_observations AS otp_pct
FROM tried
GROUP BY route_id, earliest, latest
