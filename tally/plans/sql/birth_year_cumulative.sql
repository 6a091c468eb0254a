-- Cumulative trips by usable birth year.
WITH y AS (SELECT TRY_CAST(regexp_replace(birth_year, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS INTEGER) AS birth_year FROM bike_trips), h AS (
    SELECT birth_year, count(*) AS n FROM y WHERE birth_year IS NOT NULL GROUP BY birth_year
)
SELECT birth_year, CAST(n AS BIGINT) AS n, CAST(sum(n) OVER (ORDER BY birth_year) AS BIGINT) AS running,
       CAST(sum(n) OVER () AS BIGINT) AS total
FROM h ORDER BY birth_year
