SELECT dt, route_id, route_short_name, route_long_name, total_observations, on_time_count, otp_pct,
       if(route_long_name <> '', ifnull(route_short_name, 'None') || ' — ' || route_long_name,
          route_id) AS route_label
FROM {{mart_otp_summary}} LEFT JOIN routes USING (route_id)
