-- Votes per review star level over joined complete reviews.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), master AS (
    SELECT c.* FROM complete c JOIN places p ON c.business_id = p.business_id
)
SELECT stars, CAST(count(*) AS BIGINT) AS n, CAST(sum(useful) AS BIGINT) AS useful, CAST(sum(funny) AS BIGINT) AS funny,
       CAST(sum(cool) AS BIGINT) AS cool
FROM master GROUP BY stars
