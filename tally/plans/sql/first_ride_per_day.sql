-- Each day's earliest trip, file order breaking ties.
WITH t AS (
    SELECT split_part(starttime, ' ', 1) AS day, split_part(CASE WHEN strpos(starttime, ' ') > 0 THEN substr(starttime, strpos(starttime, ' ') + 1) ELSE '' END, '+', 1) AS time, seq, nullif(birth_year, '') AS birth_year
    FROM bike_trips
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY time, seq) AS rn FROM t
)
SELECT day, time AS first_time, birth_year FROM r WHERE rn = 1 ORDER BY day
