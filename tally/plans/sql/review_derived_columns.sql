-- Cleaned text, literal word list, length, year and month of complete reviews.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), d AS (
    SELECT review_id, regexp_replace(text, '[[:punct:]]', '', 'g') AS text_cleaned, date FROM complete
)
SELECT review_id, text_cleaned, string_split(text_cleaned, ' ') AS review_words,
       CAST(len(string_split(text_cleaned, ' ')) AS INTEGER) AS review_length,
       CAST(substr(date, 1, 4) AS INTEGER) AS year, CAST(substr(date, 6, 2) AS INTEGER) AS month
FROM d
