-- Product review lines without any caret.
SELECT line_no, line FROM product_review_lines WHERE strpos(line, '^') = 0
