-- Published review count per place against the review rows naming it.
WITH p AS (SELECT business_id, max(review_count) AS review_count FROM places GROUP BY business_id),
r AS (
    SELECT business_id, count(*) AS n_review_rows,
           count(*) FILTER (WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
                            AND stars IS NOT NULL AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL
                            AND funny IS NOT NULL AND cool IS NOT NULL) AS n_complete
    FROM place_reviews GROUP BY business_id
)
SELECT p.business_id, p.review_count, CAST(coalesce(n_review_rows, 0) AS BIGINT) AS n_review_rows,
       CAST(coalesce(n_complete, 0) AS BIGINT) AS n_complete
FROM p LEFT JOIN r ON p.business_id = r.business_id
