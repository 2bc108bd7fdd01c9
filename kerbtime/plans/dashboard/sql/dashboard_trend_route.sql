SELECT dt, route_id, route_label, total_observations, on_time_count, otp_pct
FROM {{dashboard_dataset}}
WHERE dt BETWEEN DATE '2025-10-15' AND DATE '2025-12-15'
  AND route_label = (
      SELECT ifnull(min(if(route_long_name <> '',
                           ifnull(route_short_name, 'None') || ' — ' || route_long_name,
                           route_id)), '064')
      FROM routes
      WHERE route_id = '064'
  )
