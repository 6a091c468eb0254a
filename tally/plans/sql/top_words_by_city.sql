-- Top 50 non-stop words per city of joined complete reviews, ties to the smaller word.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), master AS (
    SELECT c.*, p.business_id AS bus_business_id, p.name, p.neighborhood, p.city, p.state, p.postal_code,
           p.stars AS business_stars, p.review_count, p.is_open, p.sector
    FROM complete c JOIN places p ON c.business_id = p.business_id
), tokens AS (
    SELECT city, unnest(regexp_extract_all(lower(regexp_replace(text, '[[:punct:]]', '', 'g')), '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+')) AS word FROM master
), kept AS (
    SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
), counts AS (
    SELECT city, word, CAST(count(*) AS BIGINT) AS n FROM kept GROUP BY city, word
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY n DESC, word ASC) AS INTEGER) AS rank FROM counts
)
SELECT city, word, n, rank FROM ranked WHERE rank <= 50
