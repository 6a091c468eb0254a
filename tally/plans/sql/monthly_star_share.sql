-- Share of each star level within each calendar month.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), master AS (
    SELECT c.*, p.business_id AS bus_business_id, p.name, p.neighborhood, p.city, p.state, p.postal_code,
           p.stars AS business_stars, p.review_count, p.is_open, p.sector
    FROM complete c JOIN places p ON c.business_id = p.business_id
), counts AS (
    SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, CAST(substr(date, 6, 2) AS INTEGER) AS month, stars,
           CAST(count(*) AS BIGINT) AS n
    FROM master GROUP BY 1, 2, 3
)
SELECT year, month, stars, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY year, month) AS share FROM counts
