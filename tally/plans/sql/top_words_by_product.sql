-- Ten most frequent words per product (first field as text), ties to the greater word.
WITH parsed AS (
    SELECT string_split(line, '^') AS f FROM product_review_lines WHERE strpos(line, '^') > 0
), tokens AS (
    SELECT f[1] AS product_id,
           unnest(regexp_extract_all(regexp_replace(f[-2], '[[:punct:]]', '', 'g'),
                                     '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+')) AS word
    FROM parsed
), counts AS (
    SELECT product_id, word, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY product_id, word
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY n DESC, word DESC) AS INTEGER) AS rank FROM counts
)
SELECT product_id, word, n, rank FROM ranked WHERE rank <= 10
