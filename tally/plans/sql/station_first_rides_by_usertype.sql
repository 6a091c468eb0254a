-- Earliest trip per day and user type, with its start station.
WITH t AS (
    SELECT split_part(starttime, ' ', 1) AS day, usertype, start_station_id, seq, nullif(birth_year, '') AS birth_year,
           split_part(CASE WHEN strpos(starttime, ' ') > 0 THEN substr(starttime, strpos(starttime, ' ') + 1) ELSE '' END, '+', 1) AS time
    FROM bike_trips
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day, usertype ORDER BY time, seq) AS nth FROM t
)
SELECT day, usertype, start_station_id, time AS first_time, seq AS first_seq, birth_year FROM r WHERE nth = 1
