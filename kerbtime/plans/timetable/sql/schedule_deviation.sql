WITH scheduled AS (
    SELECT trip_id, stop_id, stop_sequence, min(arrival) AS due
    FROM {{timed_stop_times}}
    GROUP BY ALL
), options AS (
    SELECT *, dt + unnest([-1, 0, 1]) AS service_date
    FROM {{observations}} JOIN scheduled USING (trip_id, stop_id, stop_sequence)
    WHERE arrival_time > 0 AND due IS NOT NULL
)
SELECT trip_id, stop_id, stop_sequence, dt, service_date,
       arrival_time - due + 43200
           - CAST(epoch(timezone('Europe/Rome', service_date + TIME '12:00')) AS BIGINT)
           AS deviation_seconds,
       arrival_delay,
       abs(deviation_seconds - 60 * arrival_delay) > 60 AS disagrees
FROM options
QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_id, stop_sequence, dt ORDER BY abs(deviation_seconds), service_date
) = 1
