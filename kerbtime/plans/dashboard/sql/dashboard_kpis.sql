WITH ranges (range_name, first_day, last_day) AS (
    VALUES ('november', DATE '2025-11-01', DATE '2025-11-30'),
           ('from_december', DATE '2025-12-01', DATE 'infinity'),
           ('all', DATE '-infinity', DATE 'infinity'),
           ('june', DATE '2025-06-01', DATE '2025-06-30')
)
SELECT range_name,
       CAST(ifnull(sum(total_observations), 0) AS BIGINT) AS total_observations,
       CAST(ifnull(sum(on_time_count), 0) AS BIGINT) AS on_time_count,
       ifnull(round_even(sum(on_time_count) / sum(total_observations) * 100 * 10, 0) / 10, 0)
           AS overall_otp,
       count(DISTINCT route_id) AS num_routes,
       count(DISTINCT dt) AS num_days
FROM ranges LEFT JOIN {{dashboard_dataset}} ON dt BETWEEN first_day AND last_day
GROUP BY range_name
