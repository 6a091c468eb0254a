-- Review ids on more than one row and the number of distinct versions among those rows.
WITH versions AS (
    SELECT review_id, count(*) AS copies FROM place_reviews
    GROUP BY review_id, user_id, business_id, stars, date, text, useful, funny, cool
)
SELECT review_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM versions GROUP BY review_id HAVING sum(copies) > 1
