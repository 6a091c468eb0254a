-- The split of each place's reviews by day with the largest difference in stars.
WITH r AS (
    SELECT business_id, substr(date, 1, 10) AS day, stars FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND date IS NOT NULL
      AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), splits AS (
    SELECT d.business_id, d.day AS shift_day, count(*) FILTER (r.day < d.day) AS n_before, count(*) FILTER (r.day >= d.day) AS n_after,
           avg(r.stars) FILTER (r.day < d.day) AS stars_before, avg(r.stars) FILTER (r.day >= d.day) AS stars_after
    FROM (SELECT DISTINCT business_id, day FROM r) d JOIN r USING (business_id) GROUP BY ALL
), gains AS (
    SELECT *, n_before * n_after / (n_before + n_after) * (stars_after - stars_before) ** 2 AS gain FROM splits WHERE n_before > 0
)
SELECT business_id, shift_day, n_before, n_after, stars_before, stars_after, gain FROM gains WHERE round(gain, 9) > 0
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY round(gain, 9) DESC, shift_day) = 1
