-- Place columns used by the analyses, renamed where they clash with review columns.
SELECT business_id AS bus_business_id, name, neighborhood, city, state, postal_code, stars AS business_stars,
       review_count, is_open, sector
FROM places
