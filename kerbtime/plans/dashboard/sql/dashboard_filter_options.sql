WITH data AS {{dashboard_dataset}}
SELECT route_label, CAST(row_number() OVER (ORDER BY route_label) AS INT) AS position,
       (SELECT min(dt) FROM data) AS min_dt, (SELECT max(dt) FROM data) AS max_dt
FROM (SELECT DISTINCT route_label FROM data WHERE route_label IS NOT NULL)
