WITH days AS {{route_days}},
splits AS (
    SELECT route_id, split.dt AS change_dt,
           sum(other.total) FILTER (other.dt < split.dt) AS a,
           sum(other.total) FILTER (other.dt >= split.dt) AS b,
           sum(other.on_time) FILTER (other.dt < split.dt) / a AS p,
           sum(other.on_time) FILTER (other.dt >= split.dt) / b AS q
    FROM days AS split JOIN days AS other USING (route_id)
    GROUP BY route_id, split.dt
    HAVING count(*) FILTER (other.dt < split.dt) >= 5
       AND count(*) FILTER (other.dt >= split.dt) >= 5
)
SELECT DISTINCT ON (route_id) route_id, change_dt, 100 * p AS before_pct, 100 * q AS after_pct
FROM splits
ORDER BY route_id, round(a * b / (a + b) * (p - q) ^ 2, 10) DESC, change_dt
