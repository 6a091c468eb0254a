-- The length job's printed sentence per rating.
WITH parsed AS (
    SELECT string_split(line, '^') AS f FROM product_review_lines WHERE strpos(line, '^') > 0
), lengths AS (
    SELECT f[-1] AS rating,
           len(regexp_extract_all(regexp_replace(f[-2], '[[:punct:]]', '', 'g'),
                                  '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+')) AS review_length
    FROM parsed
)
SELECT rating, rating || ' star rating: average length of comments ' || CAST(sum(review_length) // count(*) AS VARCHAR) AS line
FROM lengths GROUP BY rating ORDER BY rating
