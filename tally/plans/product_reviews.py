"""Product review analyses over the raw caret-separated review file.

Every analysis reads only the last two fields of a line (content and rating) plus, for the
per-product ranking, the first. Ratings are kept as written, so '5.00', '5.0', '5' and '' are
separate groups. Words are the content with ASCII punctuation deleted, split at Unicode white
space; case is kept unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import words
from tally.operators.counting import word_counts
from tally.operators.scores import log_ratio_scores
from tally.operators.topk import nest_ranked, top_k
from tally.sources.product_lines import content_and_rating, parse_lines, rejected_lines
from tally.sources.tables import PRODUCT_REVIEW_LINES, read_table

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_REVIEW_LINES, spread_rows=True)


# --- transforms -------------------------------------------------------------------------------


def review_lengths(lines: DataFrame) -> DataFrame:
    """rating, review_length (word count) per parsable line."""
    reviews = content_and_rating(lines)
    return reviews.select("rating", F.size(words("review_content")).alias("review_length"))


def average_length(lengths: DataFrame) -> DataFrame:
    """rating, n_reviews, total_words, avg_length (rounded down) in one aggregation."""
    return lengths.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("review_length").cast("bigint").alias("total_words"),
    ).withColumn("avg_length", F.expr("total_words div n_reviews"))


def rating_words(lines: DataFrame, lower: bool = False, key: str = "rating") -> DataFrame:
    """word occurrences per rating (or per product when ``key`` is 'product')."""
    reviews = content_and_rating(lines)
    return word_counts(reviews, [key], words("review_content", lower=lower))


def rank_words_desc(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Top k by n descending, ties to the greater word."""
    return top_k(counts, keys, [F.col("n").desc(), F.col("word").desc()], k)


# --- jobs -------------------------------------------------------------------------------------


def parse_product_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of every line with at least two caret-separated fields."""
    return parse_lines(_lines(spark, folder))


def rejected_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be parsed because they hold no caret."""
    return rejected_lines(_lines(spark, folder))


def avg_length_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Average words per review for each rating text, rounded down: one scan, one aggregation."""
    return average_length(review_lengths(_lines(spark, folder)))


def avg_length_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The length job's printed sentence per rating, ordered by rating."""
    avg = avg_length_by_rating(spark, folder)
    line = F.concat(
        F.col("rating"), F.lit(" star rating: average length of comments "), F.col("avg_length").cast("string")
    )
    return avg.select("rating", line.alias("line")).orderBy("rating")


def review_length_histogram_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """How many reviews of each rating have each word count."""
    lengths = review_lengths(_lines(spark, folder))
    return lengths.groupBy("rating", "review_length").agg(F.count(F.lit(1)).alias("n"))


def top_words_by_rating(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent words per rating, case kept, stop words kept, ties to the greater word."""
    counts = rating_words(_lines(spark, folder))
    return rank_words_desc(counts, ["rating"], k).select("rating", "word", "n", "rank")


def top_words_report_lines(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The word-ranking job's printed line per rating: its k words as (count, word) pairs in rank
    order, e.g. ``5.00 star rating :  [(12, 'great'), (9, 'the')]``; ordered by rating."""
    ranked = top_words_by_rating(spark, folder, k)
    nested = nest_ranked(ranked, ["rating"], ["word", "n"])
    pairs = F.transform("words", lambda e: F.format_string("(%d, '%s')", e["n"], e["word"]))
    line = F.concat(F.col("rating"), F.lit(" star rating :  ["), F.array_join(pairs, ", "), F.lit("]"))
    return nested.select("rating", line.alias("line")).orderBy("rating")


def top_words_by_product(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent words of each product (first field as text), ties to the greater word.

    One product may hold a large share of all lines: counting combines map-side and the top-k is
    cut per task before the shuffle, so that product's rows never meet in one task.
    """
    counts = rating_words(_lines(spark, folder), key="product")
    ranked = rank_words_desc(counts, ["product"], k)
    return ranked.select(F.col("product").alias("product_id"), "word", "n", "rank")


def distinctive_words_by_rating(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Words most characteristic of each rating against all other ratings, by smoothed log ratio
    of word rates; lower-cased words, stop words kept."""
    counts = rating_words(_lines(spark, folder), lower=True)
    scored = log_ratio_scores(counts, "rating")
    ranked = top_k(scored, ["rating"], [F.col("ratio").desc(), F.col("word").asc()], k)
    return ranked.select("rating", "word", "score", "rank")


def approx_review_length_quantiles_by_rating(
    spark: SparkSession, folder: str, accuracy: int = 1000
) -> DataFrame:
    """Approximate word-count quantiles per rating with rank error about 1/accuracy.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges it across tasks;
    every answer is a word count that occurs in the group.
    """
    lengths = review_lengths(_lines(spark, folder))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = lengths.groupBy("rating").agg(
        F.percentile_approx("review_length", qs, accuracy).alias("values")
    )
    return summary.select(
        "rating",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("review_length"))),
    ).select("rating", F.col("q").cast("double").alias("q"), F.col("review_length").cast("int").alias("review_length"))
