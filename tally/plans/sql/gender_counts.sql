-- Trips with gender codes 1 and 2.
SELECT CAST(count(*) FILTER (WHERE TRY_CAST(regexp_replace(gender, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS DOUBLE) = 1) AS BIGINT) AS male,
       CAST(count(*) FILTER (WHERE TRY_CAST(regexp_replace(gender, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS DOUBLE) = 2) AS BIGINT) AS female
FROM bike_trips
