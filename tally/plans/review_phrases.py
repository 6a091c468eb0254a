"""Two-word phrases typical of each sector: words that follow each other far more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.counting import drop_stop_words
from tally.operators.topk import top_k
from tally.plans.place_reviews import complete
from tally.plans.review_words import review_words
from tally.session import materialize
from tally.sources.tables import PLACE_REVIEWS, PLACES, STOP_WORDS, read_table


def word_pairs(texts: DataFrame, keys: list[str], stop_words: DataFrame) -> DataFrame:
    """*keys, first_word, second_word, n: directly successive words, neither of them a stop word."""
    words = texts.select(*keys, review_words().alias("words")).where(F.size("words") > 1)
    following = F.zip_with(
        F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1),
        lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")),
    )
    pairs = words.select(*keys, F.inline(following))
    pairs = drop_stop_words(drop_stop_words(pairs, stop_words, "first_word"), stop_words, "second_word")
    return pairs.groupBy(*keys, "first_word", "second_word").agg(F.count("*").alias("n"))


def typical_pairs(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` pairs per group with the highest n * ln(n * N / (a * b)): n times the pair occurs, a
    its first word as a first, b its second as a second word, N all pairs. Pairs no more frequent than
    by chance are left out."""
    counts = materialize(counts)
    by = lambda *words: F.sum("n").over(Window.partitionBy(group, *words))
    totals = counts.groupBy(group).agg(F.sum("n").alias("all")).withColumnRenamed(group, "_group")
    counted = counts.withColumns({"a": by("first_word"), "b": by("second_word")}).join(totals, F.col(group).eqNullSafe(F.col("_group")))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    likely = counted.where(exact("n") * exact("all") > exact("a") * exact("b"))
    score = F.col("n") * F.ln(F.col("n") / F.col("a") * (F.col("all") / F.col("b")))
    # Equal scores can differ in their last digits.
    order = [F.round("score", 8).desc(), F.col("first_word"), F.col("second_word")]
    return top_k(likely.withColumn("score", score), [group], order, k).select(group, "first_word", "second_word", "n", "score", "rank")


def review_phrases(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Phrases of two words typical of each sector's place reviews. Copies of a review count once.
    Pairs are counted per place before the join, so no text is shuffled with its sector."""
    reviews = complete(read_table(spark, folder, PLACE_REVIEWS, spread_rows=True)).dropDuplicates(["review_id", "business_id", "text"])
    per_place = word_pairs(reviews, ["business_id"], read_table(spark, folder, STOP_WORDS))
    places = read_table(spark, folder, PLACES).select("business_id", "sector").distinct()
    counts = per_place.join(places, "business_id").groupBy("sector", "first_word", "second_word").agg(F.sum("n").alias("n"))
    return typical_pairs(counts, "sector", k)
