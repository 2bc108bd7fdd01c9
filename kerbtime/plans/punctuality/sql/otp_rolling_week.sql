WITH days AS {{route_days}}
SELECT route_id, today.dt,
       CAST(sum(past.total) FILTER (today.dt - past.dt < 7) AS BIGINT) AS week_observations,
       CAST(sum(past.on_time) FILTER (today.dt - past.dt < 7) AS BIGINT) AS week_on_time,
       100 * week_on_time / week_observations AS week_pct,
       100 * sum(past.on_time) FILTER (today.dt - past.dt >= 7)
           / sum(past.total) FILTER (today.dt - past.dt >= 7) AS previous_week_pct
FROM days AS today JOIN days AS past USING (route_id)
WHERE today.dt - past.dt BETWEEN 0 AND 13
GROUP BY route_id, today.dt
