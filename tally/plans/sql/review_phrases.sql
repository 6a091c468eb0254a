-- The 50 pairs of successive words per sector that are most frequent against chance.
WITH r AS (
    SELECT DISTINCT review_id, business_id, text FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND date IS NOT NULL
      AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), w AS (
    SELECT sector, regexp_extract_all(lower(regexp_replace(text, '[[:punct:]]', '', 'g')), '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+') AS words
    FROM r JOIN (SELECT DISTINCT business_id, sector FROM places) USING (business_id)
), p AS (
    SELECT sector, unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM w WHERE len(words) > 1
), n AS (
    SELECT sector, first_word, second_word, count(*) AS n FROM p
    WHERE first_word NOT IN (SELECT word FROM stop_words) AND second_word NOT IN (SELECT word FROM stop_words) GROUP BY ALL
), s AS (
    SELECT *, sum(n) OVER (PARTITION BY sector) AS every, sum(n) OVER (PARTITION BY sector, first_word) AS a,
           sum(n) OVER (PARTITION BY sector, second_word) AS b FROM n
), ranked AS (
    SELECT sector, first_word, second_word, n, n * ln(n / a * (every / b)) AS score FROM s WHERE n * every > a * b
)
SELECT *, CAST(row_number() OVER (PARTITION BY sector ORDER BY round(score, 8) DESC, first_word, second_word) AS INTEGER) AS rank
FROM ranked QUALIFY rank <= 50
