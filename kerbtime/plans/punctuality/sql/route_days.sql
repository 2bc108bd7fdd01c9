-- The mart rows that name both a day and a route.
SELECT route_id, dt, total_observations AS total, on_time_count AS on_time
FROM {{mart_otp_summary}}
WHERE route_id IS NOT NULL AND dt IS NOT NULL
