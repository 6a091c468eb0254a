-- Trips per non-blank birth year text.
SELECT birth_year, CAST(count(*) AS BIGINT) AS n FROM bike_trips WHERE birth_year <> '' GROUP BY birth_year
