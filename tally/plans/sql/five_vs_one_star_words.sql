-- Words that most separate five-star from one-star reviews.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), master AS (
    SELECT c.*, p.business_id AS bus_business_id, p.name, p.neighborhood, p.city, p.state, p.postal_code,
           p.stars AS business_stars, p.review_count, p.is_open, p.sector
    FROM complete c JOIN places p ON c.business_id = p.business_id
), tokens AS (
    SELECT stars, unnest(regexp_extract_all(lower(regexp_replace(text, '[[:punct:]]', '', 'g')), '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+')) AS word FROM master WHERE stars IN (1, 5)
), kept AS (
    SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
), both_sides AS (
    SELECT word, count(*) FILTER (WHERE stars = 5) AS a, count(*) FILTER (WHERE stars = 1) AS b FROM kept GROUP BY word
), totals AS (
    SELECT sum(a) AS big_a, sum(b) AS big_b, count(*) AS v FROM both_sides
), scored AS (
    SELECT word, ln((a + 1) / (big_a + v)) - ln((b + 1) / (big_b + v)) AS score, (a + 1) / (b + 1) AS ratio FROM both_sides CROSS JOIN totals
), high AS (
    SELECT '5' AS side, word, score, CAST(row_number() OVER (ORDER BY ratio DESC, word ASC) AS INTEGER) AS rank FROM scored
), low AS (
    SELECT '1' AS side, word, score, CAST(row_number() OVER (ORDER BY ratio ASC, word ASC) AS INTEGER) AS rank FROM scored
)
SELECT side, word, CAST(score AS DOUBLE) AS score, rank FROM high WHERE rank <= 25
UNION ALL SELECT side, word, CAST(score AS DOUBLE) AS score, rank FROM low WHERE rank <= 25
