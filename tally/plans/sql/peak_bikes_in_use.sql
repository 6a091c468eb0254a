-- Most trips under way at a start of each day, and the first start with that many.
WITH t AS (
    SELECT split_part(starttime, '+', 1) AS start, split_part(stoptime, '+', 1) AS stop
    FROM (SELECT DISTINCT * EXCLUDE (seq) FROM bike_trips)
), changes AS (
    SELECT start AS moment, 1 AS change FROM t WHERE stop > start
    UNION ALL SELECT stop, -1 FROM t WHERE stop > start
    UNION ALL SELECT start, 0 FROM t
), running AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS under_way FROM changes GROUP BY moment
), starts AS (
    SELECT split_part(moment, ' ', 1) AS day, moment, under_way FROM running WHERE moment IN (SELECT start FROM t)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY under_way DESC, moment) AS nth FROM starts
)
SELECT day, CAST(under_way AS BIGINT) AS peak, CASE WHEN strpos(moment, ' ') > 0 THEN substr(moment, strpos(moment, ' ') + 1) ELSE '' END AS peak_time
FROM ranked WHERE nth = 1
