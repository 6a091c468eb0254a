-- Trips per hour of day and user type.
WITH t AS (
    SELECT usertype,
           split_part(CASE WHEN strpos(starttime, ' ') > 0 THEN substr(starttime, strpos(starttime, ' ') + 1) ELSE '' END, '+', 1) AS time
    FROM bike_trips
)
SELECT CASE WHEN regexp_matches(time, '^[0-9]{2}') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour, usertype,
       CAST(count(*) AS BIGINT) AS n
FROM t GROUP BY 1, 2
