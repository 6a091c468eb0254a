-- Reviews naming a place that is not in the places file.
SELECT review_id, business_id FROM place_reviews r
WHERE business_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM places p WHERE p.business_id = r.business_id)
