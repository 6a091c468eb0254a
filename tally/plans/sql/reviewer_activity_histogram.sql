-- Reviewers per number of complete reviews written.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), per_user AS (
    SELECT user_id, count(*) AS n_reviews FROM complete GROUP BY user_id
)
SELECT CAST(n_reviews AS BIGINT) AS n_reviews, CAST(count(*) AS BIGINT) AS n_reviewers FROM per_user GROUP BY n_reviews
