-- The forecasts of each visit, numbered from the one that prevails.
SELECT *,
       row_number() OVER (
           PARTITION BY trip_id, stop_id, stop_sequence, dt
           ORDER BY feed_timestamp DESC NULLS LAST, entity_id DESC NULLS LAST,
                    route_id DESC NULLS LAST, arrival_delay DESC NULLS LAST,
                    arrival_time DESC NULLS LAST, departure_delay DESC NULLS LAST,
                    departure_time DESC NULLS LAST, schedule_relationship DESC NULLS LAST,
                    trip_delay DESC NULLS LAST, filed_dt DESC, hour DESC
       ) AS recency
FROM {{dated_forecasts}}
