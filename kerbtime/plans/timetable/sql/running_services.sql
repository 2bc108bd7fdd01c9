-- The days of the last quarter of 2025 on which each service runs.
WITH days AS (
    SELECT CAST(day AS DATE) AS service_date, CAST(strftime(day, '%Y%m%d') AS INT) AS date
    FROM generate_series(DATE '2025-10-01', DATE '2025-12-31', INTERVAL 1 DAY) AS period (day)
)
SELECT service_id, service_date
FROM calendar JOIN days ON date BETWEEN start_date AND end_date
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
UNION
SELECT service_id, service_date FROM calendar_dates JOIN days USING (date) WHERE exception_type = 1
EXCEPT
SELECT service_id, service_date FROM calendar_dates JOIN days USING (date) WHERE exception_type = 2
