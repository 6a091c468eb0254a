-- Top 50 literal tokens per sector and stars: group texts joined with ',' in review_id order,
-- lower-cased, stripped of outer white space and split at every single space.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), master AS (
    SELECT c.review_id, c.stars, p.sector, lower(regexp_replace(c.text, '[[:punct:]]', '', 'g')) AS t
    FROM complete c JOIN places p ON c.business_id = p.business_id
), joined AS (
    SELECT sector, stars, string_agg(t, ',' ORDER BY review_id, t) AS s FROM master GROUP BY sector, stars
), stripped AS (
    SELECT sector, stars,
           regexp_replace(s, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS s
    FROM joined
), tokens AS (
    SELECT sector, stars, unnest(string_split(s, ' ')) AS word FROM stripped
), counts AS (
    SELECT sector, stars, word, CAST(count(*) AS BIGINT) AS n FROM tokens
    WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
    GROUP BY sector, stars, word
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY sector, stars ORDER BY n DESC, word ASC) AS INTEGER) AS rank FROM counts
)
SELECT sector, stars, word, n, rank FROM ranked WHERE rank <= 50
