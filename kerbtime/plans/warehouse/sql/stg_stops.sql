SELECT stop_id, stop_name, stop_lat, stop_lon FROM stops
