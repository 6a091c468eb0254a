-- Start time split into day and time of day.
SELECT seq, split_part(starttime, ' ', 1) AS day, split_part(CASE WHEN strpos(starttime, ' ') > 0 THEN substr(starttime, strpos(starttime, ' ') + 1) ELSE '' END, '+', 1) AS time FROM bike_trips
