-- The scheduled calls with their valid times in seconds, as arrival and departure.
SELECT *, seconds[1] AS arrival, seconds[2] AS departure
FROM (
    SELECT *,
           list_transform([arrival_time, departure_time], lambda clock:
               CASE WHEN regexp_full_match(clock, '[0-9]?[0-9]:[0-5][0-9]:[0-5][0-9]')
                    THEN CAST(epoch(try_cast(clock AS INTERVAL)) AS BIGINT) END
           ) AS seconds
    FROM stop_times
)
