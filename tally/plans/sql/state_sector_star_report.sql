-- State totals plus per-sector star histograms.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), master AS (
    SELECT c.*, p.business_id AS bus_business_id, p.name, p.neighborhood, p.city, p.state, p.postal_code,
           p.stars AS business_stars, p.review_count, p.is_open, p.sector
    FROM complete c JOIN places p ON c.business_id = p.business_id
)
SELECT state, CAST(NULL AS VARCHAR) AS sector, stars, true AS is_total, CAST(count(*) AS BIGINT) AS n
FROM master WHERE state IN ('AZ', 'PA', 'OH', 'NV', 'NC', 'SC', 'WI', 'IL', 'ON', 'QC', 'AB') GROUP BY state, stars
UNION ALL
SELECT state, sector, stars, false AS is_total, CAST(count(*) AS BIGINT) AS n FROM master
WHERE state IN ('AZ', 'PA', 'OH', 'NV', 'NC', 'SC', 'WI', 'IL', 'ON', 'QC', 'AB')
  AND sector IN ('Restaurants', 'Health & Medical', 'Beauty & Spas', 'Education', 'Local Services', 'Shopping',
     'Hotels & Travel', 'Public Services & Government', 'Active Life', 'Nightlife', 'Arts & Entertainment')
GROUP BY state, sector, stars
