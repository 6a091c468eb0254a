-- 2018 minus the lower median of usable birth years.
WITH y AS (SELECT TRY_CAST(regexp_replace(birth_year, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS INTEGER) AS year FROM bike_trips), h AS (
    SELECT year, count(*) AS n FROM y WHERE year IS NOT NULL GROUP BY year
), c AS (
    SELECT year, sum(n) OVER (ORDER BY year) AS running, sum(n) OVER () AS total FROM h
)
SELECT CAST(2018 - min(year) AS INTEGER) AS median_age FROM c WHERE 2 * running >= total HAVING min(year) IS NOT NULL
