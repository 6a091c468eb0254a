-- Product reviews per rating and word count.
WITH parsed AS (
    SELECT string_split(line, '^') AS f FROM product_review_lines WHERE strpos(line, '^') > 0
), lengths AS (
    SELECT f[-1] AS rating,
           CAST(len(regexp_extract_all(regexp_replace(f[-2], '[[:punct:]]', '', 'g'),
                                       '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+')) AS INTEGER) AS review_length
    FROM parsed
)
SELECT rating, review_length, CAST(count(*) AS BIGINT) AS n FROM lengths GROUP BY rating, review_length
