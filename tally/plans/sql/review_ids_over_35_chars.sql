-- Review rows whose id is longer than 35 characters.
SELECT * FROM place_reviews WHERE length(review_id) > 35
