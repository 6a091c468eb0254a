"""Smoothed log ratio of word rates: how much more often a word occurs in one group than in the
rest.

For group g and word w: c occurrences in g, C in all other groups, N all words of g, M all words of
the other groups, V distinct words overall;
score = ln((c + 1) / (N + V)) - ln((C + 1) / (M + V)).

Within a group the score grows with ratio = (c + 1) / (C + 1), which is exactly equal for words with
equal scores. Rank by it: the logarithms can differ in their last digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import materialize


def log_ratio_scores(counts: DataFrame, group: str, word: str = "word", n: str = "n") -> DataFrame:
    """(group, word, n) -> group, word, n, score for each word occurring in the group.

    The counts are materialized once; the per-word total is a window partitioned by word (one row
    per group and word, so no hot partition); group totals are a small aggregate joined back; the
    grand total and vocabulary size are scalar subqueries over the materialized counts, so the raw
    input is read once and nothing passes through the driver.
    """
    counts = materialize(counts.select(group, word, n))
    per_word = Window.partitionBy(word)
    group_totals = counts.groupBy(group).agg(F.sum(n).alias("_group_words"))
    all_words = counts.agg(F.sum(n)).scalar()
    vocabulary = counts.agg(F.count_distinct(word)).scalar()
    scored = (
        counts.withColumn("_word_total", F.sum(n).over(per_word))
        .join(group_totals, group)
        .withColumn("_other", F.col("_word_total") - F.col(n))
        .withColumn("_other_words", all_words - F.col("_group_words"))
    )
    score = F.ln((F.col(n) + 1) / (F.col("_group_words") + vocabulary)) - F.ln(
        (F.col("_other") + 1) / (F.col("_other_words") + vocabulary)
    )
    ratio = (F.col(n) + 1) / (F.col("_other") + 1)
    return scored.select(group, word, n, score.alias("score"), ratio.alias("ratio"))


def two_sided_scores(sides: DataFrame, word: str = "word") -> DataFrame:
    """(word, a, b) occurrence counts of two sides -> word, a, b, score with
    score = ln((a+1)/(A+V)) - ln((b+1)/(B+V)), A and B each side's total, V the number of words.

    The counts are materialized once and the three totals are scalar subqueries over them."""
    both = materialize(sides.select(word, "a", "b"))
    total_a = both.agg(F.sum("a")).scalar()
    total_b = both.agg(F.sum("b")).scalar()
    vocabulary = both.agg(F.count(F.lit(1))).scalar()
    score = F.ln((F.col("a") + 1) / (total_a + vocabulary)) - F.ln((F.col("b") + 1) / (total_b + vocabulary))
    return both.select(word, "a", "b", score.alias("score"), ((F.col("a") + 1) / (F.col("b") + 1)).alias("ratio"))
