WITH seen AS (
    SELECT trip_id, stop_id, stop_sequence, dt,
           CAST(timezone('Europe/Rome', to_timestamp(feed_timestamp - 14400)) AS DATE) AS service_date,
           arrival_time - 60 * arrival_delay + 43200
               - epoch(timezone('Europe/Rome', service_date + INTERVAL 12 HOUR)) AS due
    FROM {{observations}} ANTI JOIN stop_times USING (trip_id)
    WHERE arrival_time > 0
), days AS (
    SELECT DISTINCT service_date, CAST(strftime(service_date, '%Y%m%d') AS INT) AS date FROM seen
), services AS (
    SELECT service_id, service_date
    FROM calendar JOIN days ON date BETWEEN start_date AND end_date
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
    UNION
    SELECT service_id, service_date FROM calendar_dates JOIN days USING (date) WHERE exception_type = 1
    EXCEPT
    SELECT service_id, service_date FROM calendar_dates JOIN days USING (date) WHERE exception_type = 2
), ballots AS (
    SELECT DISTINCT seen.*, planned.trip_id AS candidate
    FROM seen
    JOIN {{timed_stop_times}} AS planned USING (stop_id, stop_sequence)
    JOIN trips ON trips.trip_id = planned.trip_id
    JOIN services USING (service_id, service_date)
    WHERE abs(planned.arrival - due) <= 60
), tallies AS (
    SELECT trip_id, service_date, candidate, count(*) AS n FROM ballots GROUP BY ALL
)
SELECT trip_id, service_date, first(candidate ORDER BY n DESC, candidate) AS matched_trip_id,
       ifnull(max(n), 0) AS votes
FROM seen LEFT JOIN tallies USING (trip_id, service_date)
GROUP BY trip_id, service_date
