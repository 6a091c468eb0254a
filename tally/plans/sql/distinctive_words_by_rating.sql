-- Ten words per rating with the highest smoothed log ratio of word rates against other ratings.
WITH parsed AS (
    SELECT string_split(line, '^') AS f FROM product_review_lines WHERE strpos(line, '^') > 0
), tokens AS (
    SELECT f[-1] AS rating,
           unnest(regexp_extract_all(lower(regexp_replace(f[-2], '[[:punct:]]', '', 'g')),
                                     '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+')) AS word
    FROM parsed
), counts AS (
    SELECT rating, word, count(*) AS c FROM tokens GROUP BY rating, word
), totals AS (
    SELECT rating, sum(c) AS big_n FROM counts GROUP BY rating
), overall AS (
    SELECT sum(c) AS total, count(DISTINCT word) AS v FROM counts
), word_totals AS (
    SELECT word, sum(c) AS wt FROM counts GROUP BY word
), scored AS (
    SELECT counts.rating, counts.word,
           ln((c + 1) / (big_n + v)) - ln((wt - c + 1) / (total - big_n + v)) AS score, (c + 1) / (wt - c + 1) AS ratio
    FROM counts JOIN totals USING (rating) JOIN word_totals USING (word) CROSS JOIN overall
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY rating ORDER BY ratio DESC, word ASC) AS INTEGER) AS rank FROM scored
)
SELECT rating, word, CAST(score AS DOUBLE) AS score, rank FROM ranked WHERE rank <= 10
