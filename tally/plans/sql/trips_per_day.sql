-- Trips per start day.
SELECT split_part(starttime, ' ', 1) AS day, CAST(count(*) AS BIGINT) AS n FROM bike_trips GROUP BY 1
