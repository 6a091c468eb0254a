-- Of all copies of a review, the most complete one, then the greatest.
SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool
FROM place_reviews
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY (user_id IS NULL)::INT + (business_id IS NULL)::INT + (stars IS NULL)::INT + (date IS NULL)::INT + (text IS NULL)::INT
             + (useful IS NULL)::INT + (funny IS NULL)::INT + (cool IS NULL)::INT,
        date DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST, stars DESC NULLS LAST,
        text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST
) = 1
