-- Ranked forecasts under the timetable's route ids.
SELECT forecast.* REPLACE (ifnull(route_id_static, route_id) AS route_id)
FROM {{ranked_forecasts}} AS forecast
LEFT JOIN route_id_mapping ON route_id_rt = route_id
