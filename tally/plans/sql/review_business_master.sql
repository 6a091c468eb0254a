-- Complete reviews joined to their places with derived text, length and calendar columns.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), master AS (
    SELECT c.*, p.business_id AS bus_business_id, p.name, p.neighborhood, p.city, p.state, p.postal_code,
           p.stars AS business_stars, p.review_count, p.is_open, p.sector
    FROM complete c JOIN places p ON c.business_id = p.business_id
)
SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool, bus_business_id, name,
       neighborhood, city, state, postal_code, business_stars, review_count, is_open, sector,
       string_split(regexp_replace(text, '[[:punct:]]', '', 'g'), ' ') AS review_words,
       CAST(len(string_split(regexp_replace(text, '[[:punct:]]', '', 'g'), ' ')) AS INTEGER) AS review_length,
       CAST(substr(date, 1, 4) AS INTEGER) AS year, CAST(substr(date, 6, 2) AS INTEGER) AS month,
       regexp_replace(text, '[[:punct:]]', '', 'g') AS text_cleaned
FROM master
