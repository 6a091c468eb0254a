-- Trips per rider age.
WITH y AS (SELECT TRY_CAST(regexp_replace(birth_year, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS INTEGER) AS year FROM bike_trips)
SELECT CAST(2018 - year AS INTEGER) AS age, CAST(count(*) AS BIGINT) AS n FROM y WHERE year IS NOT NULL GROUP BY 1
