-- Average words per product review for each rating text, rounded down.
WITH parsed AS (
    SELECT string_split(line, '^') AS f FROM product_review_lines WHERE strpos(line, '^') > 0
), lengths AS (
    SELECT f[-1] AS rating,
           len(regexp_extract_all(regexp_replace(f[-2], '[[:punct:]]', '', 'g'),
                                  '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+')) AS review_length
    FROM parsed
)
SELECT rating, CAST(count(*) AS BIGINT) AS n_reviews, CAST(sum(review_length) AS BIGINT) AS total_words,
       CAST(sum(review_length) // count(*) AS BIGINT) AS avg_length
FROM lengths GROUP BY rating
