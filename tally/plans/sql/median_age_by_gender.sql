-- Median age per integer gender code.
WITH g AS (
    SELECT CASE WHEN TRY_CAST(regexp_replace(gender, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(gender, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(gender, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS DOUBLE) AS INTEGER) END AS gender_code, TRY_CAST(regexp_replace(birth_year, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS INTEGER) AS year
    FROM bike_trips
), h AS (
    SELECT gender_code, year, count(*) AS n FROM g WHERE year IS NOT NULL GROUP BY gender_code, year
), c AS (
    SELECT gender_code, year, sum(n) OVER (PARTITION BY gender_code ORDER BY year) AS running,
           sum(n) OVER (PARTITION BY gender_code) AS total
    FROM h
)
SELECT gender_code, CAST(2018 - min(year) AS INTEGER) AS median_age FROM c WHERE 2 * running >= total GROUP BY gender_code
