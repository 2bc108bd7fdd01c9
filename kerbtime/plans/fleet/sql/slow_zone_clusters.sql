WITH RECURSIVE cells AS (
    SELECT CAST(floor(latitude * 1000) AS BIGINT) AS cell_y,
           CAST(floor(longitude * 1000) AS BIGINT) AS cell_x,
           count(*) AS fix_count, count(*) FILTER (speed < 15) AS slow_count
    FROM {{fixes}}
    WHERE speed > 0 AND speed <= 120
    GROUP BY cell_y, cell_x
    HAVING fix_count >= 3 AND 2 * slow_count >= fix_count
), joined (cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM cells
    UNION
    SELECT joined.cell_y, joined.cell_x, cells.cell_y, cells.cell_x
    FROM joined JOIN cells
        ON cells.cell_y BETWEEN y - 1 AND y + 1 AND cells.cell_x BETWEEN x - 1 AND x + 1
)
SELECT cell_y, cell_x, fix_count, slow_count, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x,
       count(*) AS zone_cells
FROM cells JOIN joined USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, fix_count, slow_count
