WITH lists (year, stop_id, stop_name, stop_lat, stop_lon) AS (
    SELECT archive_year, fields[1], fields[2],
           try_cast(regexp_extract(fields[4], '^[\s\d.eE+-]+$') AS DOUBLE),
           try_cast(regexp_extract(fields[5], '^[\s\d.eE+-]+$') AS DOUBLE)
    FROM {{csv_records}}
    WHERE archive_year IN (2024, 2026) AND file_name = 'stops.txt' AND len(fields) = 5
    UNION ALL
    SELECT 2025, stop_id, stop_name, stop_lat, stop_lon FROM stops
), delivered AS (
    SELECT DISTINCT ON (year, stop_id) *
    FROM lists WHERE stop_id IS NOT NULL ORDER BY ALL DESC NULLS LAST
), versions AS (
    SELECT *,
           year - row_number() OVER (
               PARTITION BY stop_id, stop_name, stop_lat, stop_lon ORDER BY year
           ) AS version
    FROM delivered
)
SELECT stop_id, min(year) AS valid_from, nullif(max(year) + 1, 2027) AS valid_to,
       stop_name, stop_lat, stop_lon
FROM versions
GROUP BY stop_id, stop_name, stop_lat, stop_lon, version
