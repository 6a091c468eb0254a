"""Raw product review lines: ``product_id^review_id^title^time^verified^content^rating``.

Lines are split at every caret with no quoting and read from the end, so a caret inside the title
is harmless and a caret inside the content keeps only the part after it. A line with fewer than two
fields (no caret at all) cannot be parsed and is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import field_from_end

SEPARATOR = "^"


def _integer_field(c):
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """(line_no, line) -> line_no, n_fields, product_id, review_id, review_content, rating.

    Keeps only lines with at least two fields; repeated lines give repeated rows.
    """
    fields = F.split(F.col("line"), r"\^", -1)
    return (
        lines.select("line_no", "line")
        .withColumn("n_fields", F.size(fields))
        .filter(F.col("n_fields") >= 2)
        .select(
            "line_no",
            "n_fields",
            _integer_field(F.try_element_at(fields, F.lit(1))).alias("product_id"),
            _integer_field(F.try_element_at(fields, F.lit(2))).alias("review_id"),
            F.element_at(fields, -2).alias("review_content"),
            F.element_at(fields, -1).alias("rating"),
        )
    )


def content_and_rating(lines: DataFrame) -> DataFrame:
    """The two fields the review analyses read: review_content and rating (plus product text)."""
    line = F.col("line")
    return lines.filter(line.contains(SEPARATOR)).select(
        F.substring_index(line, SEPARATOR, 1).alias("product"),
        field_from_end(line, SEPARATOR, -2).alias("review_content"),
        field_from_end(line, SEPARATOR, -1).alias("rating"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than two fields, i.e. without any caret (empty lines included)."""
    return lines.filter(~F.col("line").contains(SEPARATOR)).select("line_no", "line")

