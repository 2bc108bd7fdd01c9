-- The straight pieces of each shape; its first point makes a piece of no length.
SELECT shape_id, shape_pt_lat AS lat, shape_pt_lon AS lon,
       ifnull(lag(shape_pt_lat) OVER along, shape_pt_lat) AS from_lat,
       ifnull(lag(shape_pt_lon) OVER along, shape_pt_lon) AS from_lon
FROM shapes
WHERE COLUMNS(*) IS NOT NULL
WINDOW along AS (PARTITION BY shape_id ORDER BY shape_pt_sequence, shape_pt_lat, shape_pt_lon)
