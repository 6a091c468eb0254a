-- NULLs per review column, rows with any NULL ('*') and the row count.
WITH c AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE review_id IS NULL) AS review_id, count(*) FILTER (WHERE user_id IS NULL) AS user_id,
           count(*) FILTER (WHERE business_id IS NULL) AS business_id, count(*) FILTER (WHERE stars IS NULL) AS stars,
           count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE text IS NULL) AS text,
           count(*) FILTER (WHERE useful IS NULL) AS useful, count(*) FILTER (WHERE funny IS NULL) AS funny,
           count(*) FILTER (WHERE cool IS NULL) AS cool,
           count(*) FILTER (WHERE review_id IS NULL OR user_id IS NULL OR business_id IS NULL OR stars IS NULL
                            OR date IS NULL OR text IS NULL OR useful IS NULL OR funny IS NULL OR cool IS NULL) AS any_null
    FROM place_reviews
)
SELECT column_name, CAST(n_null AS BIGINT) AS n_null, CAST(n_rows AS BIGINT) AS n_rows FROM (
    SELECT 'review_id' AS column_name, review_id AS n_null, n_rows FROM c UNION ALL
    SELECT 'user_id', user_id, n_rows FROM c UNION ALL SELECT 'business_id', business_id, n_rows FROM c UNION ALL
    SELECT 'stars', stars, n_rows FROM c UNION ALL SELECT 'date', date, n_rows FROM c UNION ALL
    SELECT 'text', text, n_rows FROM c UNION ALL SELECT 'useful', useful, n_rows FROM c UNION ALL
    SELECT 'funny', funny, n_rows FROM c UNION ALL SELECT 'cool', cool, n_rows FROM c UNION ALL
    SELECT '*', any_null, n_rows FROM c
)
