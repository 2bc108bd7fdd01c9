SELECT ifnull(stored.dt, fresh.dt) AS dt, ifnull(stored.route_id, fresh.route_id) AS route_id,
       ifnull(stored.total_observations, 0) AS old_total,
       ifnull(fresh.total_observations, 0) AS new_total,
       ifnull(stored.on_time_count, 0) AS old_on_time, ifnull(fresh.on_time_count, 0) AS new_on_time
FROM {{mart_otp_incremental}} AS stored
FULL JOIN {{mart_otp_summary}} AS fresh
    ON stored.dt IS NOT DISTINCT FROM fresh.dt
    AND stored.route_id IS NOT DISTINCT FROM fresh.route_id
WHERE old_total <> new_total OR old_on_time <> new_on_time
