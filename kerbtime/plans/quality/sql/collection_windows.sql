WITH gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY table_name ORDER BY moment) AS gap
    FROM (SELECT DISTINCT table_name, feed_timestamp AS moment FROM {{feed_rows}})
    WHERE moment IS NOT NULL
), numbered AS (
    SELECT *, sum(if(gap <= 300, 0, 1)) OVER (PARTITION BY table_name ORDER BY moment) AS period
    FROM gaps
)
SELECT table_name, make_timestamp(min(moment) * 1000000) AS started_at,
       make_timestamp(max(moment) * 1000000) AS ended_at, count(*) AS snapshots,
       max(gap) FILTER (gap > 300) AS gap_before_seconds
FROM numbered
GROUP BY table_name, period
