WITH cells AS (
    SELECT 'trip_updates' AS table_name, *
    FROM (SELECT strftime(dt, '%Y-%m') AS month, CAST(COLUMNS(* EXCLUDE (dt, hour)) AS VARCHAR) FROM trip_updates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE month)))
    UNION ALL
    SELECT 'vehicle_position', *
    FROM (SELECT strftime(dt, '%Y-%m') AS month, CAST(COLUMNS(* EXCLUDE (dt, hour)) AS VARCHAR) FROM vehicle_position)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE month)))
), typed AS (
    SELECT *, regexp_matches(column_name, '_(id|date|label|status|level)$') AS is_text,
           if(NOT is_text AND cell = '-0.0', '0.0', cell) AS value
    FROM cells
), counted AS (
    SELECT table_name, month, column_name, is_text, value, count(*) AS n FROM typed GROUP BY ALL
), dated AS (
    SELECT *, min(month) OVER (PARTITION BY table_name, column_name, value) AS first_month,
           try_cast(if(is_text, NULL, value) AS DOUBLE) AS number
    FROM counted
)
SELECT table_name, month, column_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(if(value IS NULL, n, 0)) AS BIGINT) AS null_count, count(value) AS distinct_values,
       count(value) FILTER (month = first_month) AS new_values,
       max(if(value IS NULL, 0, n)) AS top_count,
       min(number) AS least_number, max(number) AS greatest_number,
       min(value) FILTER (is_text) AS least_text, max(value) FILTER (is_text) AS greatest_text
FROM dated
GROUP BY table_name, month, column_name
