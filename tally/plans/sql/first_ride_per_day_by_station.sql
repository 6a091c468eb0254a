-- Earliest trip per day and start station.
WITH t AS (
    SELECT split_part(starttime, ' ', 1) AS day, start_station_id, split_part(CASE WHEN strpos(starttime, ' ') > 0 THEN substr(starttime, strpos(starttime, ' ') + 1) ELSE '' END, '+', 1) AS time, seq,
           nullif(birth_year, '') AS birth_year
    FROM bike_trips
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day, start_station_id ORDER BY time, seq) AS rn FROM t
)
SELECT day, start_station_id, time AS first_time, seq AS first_seq, birth_year FROM r WHERE rn = 1
