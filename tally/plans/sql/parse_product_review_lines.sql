-- Fields of product review lines that have at least two caret-separated fields.
WITH parsed AS (
    SELECT line_no, string_split(line, '^') AS f FROM product_review_lines WHERE strpos(line, '^') > 0
)
SELECT line_no, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS review_id,
       f[-2] AS review_content, f[-1] AS rating
FROM parsed
