SELECT * FROM (
    SELECT 'trip_updates', 'external', count(*), count(DISTINCT route_id) FROM trip_updates
    UNION ALL SELECT 'vehicle_position', 'external', count(*), count(DISTINCT route_id) FROM vehicle_position
    UNION ALL SELECT 'routes', 'table', count(*), count(DISTINCT route_id) FROM routes
    UNION ALL SELECT 'trips', 'table', count(*), count(DISTINCT route_id) FROM trips
    UNION ALL SELECT 'stops', 'table', count(*), NULL FROM stops
    UNION ALL SELECT 'stop_times', 'table', count(*), NULL FROM stop_times
    UNION ALL SELECT 'calendar', 'table', count(*), NULL FROM calendar
    UNION ALL SELECT 'calendar_dates', 'table', count(*), NULL FROM calendar_dates
    UNION ALL SELECT 'shapes', 'table', count(*), NULL FROM shapes
    UNION ALL SELECT 'route_id_mapping', 'table', count(*), NULL FROM route_id_mapping
    UNION ALL SELECT 'mart_otp_summary', 'table', count(*), count(DISTINCT route_id) FROM {{mart_otp_summary}}
    UNION ALL SELECT 'stg_trip_updates', 'view', count(*), count(DISTINCT route_id) FROM {{stg_trip_updates}}
    UNION ALL SELECT 'stg_vehicle_positions', 'view', count(*), count(DISTINCT route_id) FROM {{stg_vehicle_positions}}
    UNION ALL SELECT 'stg_routes', 'view', count(*), count(DISTINCT route_id) FROM {{stg_routes}}
    UNION ALL SELECT 'stg_stops', 'view', count(*), NULL FROM {{stg_stops}}
    UNION ALL SELECT 'stg_stop_times', 'view', count(*), NULL FROM {{stg_stop_times}}
    UNION ALL SELECT 'int_trip_updates', 'view', count(*), count(DISTINCT route_id) FROM {{int_trip_updates}}
) AS figures (name, kind, row_count, route_count)
