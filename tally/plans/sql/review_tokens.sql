-- One row per word occurrence of each complete review with its position.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), w AS (
    SELECT review_id, regexp_extract_all(lower(regexp_replace(text, '[[:punct:]]', '', 'g')), '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+') AS words FROM complete
)
SELECT review_id, CAST(unnest(generate_series(1, len(words))) AS INTEGER) AS pos, unnest(words) AS word
FROM w WHERE len(words) > 0
