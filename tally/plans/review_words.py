"""Word distributions of place reviews.

Words of a review: ASCII punctuation deleted (so "don't" becomes "dont"), lower-cased, split at
runs of Unicode white space, and words equal to a stop word dropped. Each master row counts, so
repeated reviews and repeated places rows count each time. Ranked lists order by count descending,
ties to the smaller word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import strip_punctuation, words
from tally.llm.storage import stored
from tally.operators import bayes
from tally.operators.counting import drop_stop_words, explode_words, word_counts
from tally.operators.sketches import approx_distinct
from tally.operators.joined_text_tokens import joined_text_token_counts
from tally.operators.scores import two_sided_scores
from tally.operators.topk import nest_ranked, top_k
from tally.plans.place_reviews import complete, date_year, load_master
from tally.session import run_folder
from tally.sources.sinks import write_json_lines
from tally.sources.tables import PLACE_REVIEWS, PLACES, STOP_WORDS, read_table

TOP_K = 50


def review_words(col: str = "text"):
    """Words of a review text: punctuation deleted, lower-cased, split at Unicode white space."""
    return words(col, lower=True)


def grouped_word_counts(
    reviews: DataFrame,
    places: DataFrame,
    stop_words: DataFrame,
    place_keys: Sequence[str],
    review_keys: Sequence[str] = (),
) -> DataFrame:
    """*place_keys, *review_keys, word, n over master rows (complete reviews paired with every
    place row of the same id).

    Words are counted per place first and only those counts are joined to the places: one row per
    place and word instead of every review text, with a place holding a large share of the reviews
    combined map-side. Each place row a review pairs with adds the review's counts once.
    """
    return sum_over_places(counts_per_place(reviews, stop_words, review_keys), places, [*place_keys, *review_keys])


def counts_per_place(reviews: DataFrame, stop_words: DataFrame, review_keys: Sequence[str] = ()) -> DataFrame:
    """business_id, *review_keys, word, n over complete reviews."""
    rows = _with_review_keys(complete(reviews), review_keys)
    return word_counts(rows, ["business_id", *review_keys], review_words(), stop_words)


def sum_over_places(per_place: DataFrame, places: DataFrame, keys: Sequence[str]) -> DataFrame:
    """*keys, word, n: ``counts_per_place`` summed by any of its own keys and columns of ``places``."""
    attributes = places.select(F.col("business_id").alias("_place"), *[k for k in keys if k not in per_place.columns])
    joined = per_place.join(attributes, per_place["business_id"] == attributes["_place"])
    return joined.groupBy(*keys, "word").agg(F.sum("n").alias("n"))


def _with_review_keys(reviews: DataFrame, review_keys: Sequence[str]) -> DataFrame:
    """Adds derived review keys (``year``) that are not review columns."""
    if "year" in review_keys and "year" not in reviews.columns:
        reviews = reviews.withColumn("year", date_year())
    return reviews


def place_word_counts(spark: SparkSession, folder: str, place_keys: Sequence[str], review_keys: Sequence[str] = ()) -> DataFrame:
    return grouped_word_counts(
        read_table(spark, folder, PLACE_REVIEWS, spread_rows=True),
        read_table(spark, folder, PLACES),
        read_table(spark, folder, STOP_WORDS),
        place_keys,
        review_keys,
    )


def rank(counts: DataFrame, keys: Sequence[str], k: int = TOP_K) -> DataFrame:
    """*keys, word, n, rank: the k most frequent words per group, ties to the smaller word."""
    ranked = top_k(counts, keys, [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select(*keys, "word", "n", "rank")


def _ranked_job(spark: SparkSession, folder: str, keys: Sequence[str], k: int) -> DataFrame:
    place_keys = [c for c in keys if c != "stars"]
    review_keys = [c for c in keys if c == "stars"]
    counts = place_word_counts(spark, folder, place_keys, review_keys)
    return rank(counts, keys, k)


def top_words_by_city(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top non-stop words per city name as written (same name in two states is one group)."""
    return _ranked_job(spark, folder, ["city"], k)


def top_words_by_sector(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top non-stop words per main sector."""
    return _ranked_job(spark, folder, ["sector"], k)


def top_words_by_state(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top non-stop words per state or province as written."""
    return _ranked_job(spark, folder, ["state"], k)


def nested_by_sector_stars(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    ranked = _ranked_job(spark, folder, ["sector", "stars"], k)
    return nest_ranked(ranked, ["sector", "stars"], ["word", "n"])


def _write_and_read_groups(spark: SparkSession, nested: DataFrame, name: str) -> DataFrame:
    """Write one JSON line per group and read the lines back as the result."""
    out = run_folder(spark, name)
    write_json_lines(nested, out)
    schema = "sector string, stars int, words array<struct<word:string,n:bigint>>"
    return spark.read.schema(schema).json(out)


def top_words_by_sector_stars(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top non-stop words per sector and review stars, written as one text line per group and
    returned as flat ranked rows."""
    groups = _write_and_read_groups(spark, nested_by_sector_stars(spark, folder, k), "top_words_by_sector_stars")
    entries = groups.select("sector", "stars", F.posexplode("words").alias("pos", "entry"))
    return entries.select(
        "sector",
        "stars",
        F.col("entry.word").alias("word"),
        F.col("entry.n").alias("n"),
        (F.col("pos") + 1).alias("rank"),
    )


def top_words_nested_by_sector_stars(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """One row per sector and stars holding its ranked (word, n) list, written as JSON lines."""
    return _write_and_read_groups(spark, nested_by_sector_stars(spark, folder, k), "top_words_nested_by_sector_stars")


def top_words_preview(spark: SparkSession, folder: str, k: int = TOP_K, groups: int = 5) -> DataFrame:
    """The first five sector and stars groups (sector ascending with NULL first, then stars) with
    their ranked lists, as the job prints them."""
    nested = nested_by_sector_stars(spark, folder, k)
    return nested.orderBy(F.col("sector").asc_nulls_first(), F.col("stars").asc()).limit(groups)


def word_count_map_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """The full word-to-count map of non-stop words per sector. The map holds one entry per
    distinct word of the sector, so its size follows the vocabulary, not the row count."""
    counts = place_word_counts(spark, folder, ["sector"])
    return counts.groupBy("sector").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts"))


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence of each complete review with its 1-based position."""
    reviews = complete(read_table(spark, folder, PLACE_REVIEWS, spread_rows=True))
    return reviews.select("review_id", F.posexplode(review_words()).alias("pos", "word")).select(
        "review_id", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def approx_distinct_words_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size of non-stop words per sector from HyperLogLog sketches. Reviews get
    their sector before they are split into words; no word is shuffled."""
    words = explode_words(load_master(spark, folder, spread_rows=True), ["sector"], review_words())
    return approx_distinct(drop_stop_words(words, read_table(spark, folder, STOP_WORDS)), ["sector"], "word", "n_words")


def approx_top_words_by_sector(spark: SparkSession, folder: str, k: int = TOP_K, error: float = 0.001) -> DataFrame:
    """Top non-stop words per sector with an estimated count ``est``, off by at most ``error`` times
    the sector's word occurrences.

    Each task keeps one frequent-items sketch per sector; only sketches are shuffled, whatever the
    vocabulary. A sketch of m counters is off by at most 3.5 / m of all occurrences.
    """
    words = explode_words(load_master(spark, folder, spread_rows=True), ["sector"], review_words())
    words = drop_stop_words(words, read_table(spark, folder, STOP_WORDS))
    counters = max(k, math.ceil(3.5 / error))
    found = words.groupBy("sector").agg(F.expr(f"approx_top_k(word, {k}, {counters})").alias("found"))
    listed = found.select("sector", F.inline("found")).select("sector", F.col("item").alias("word"), F.col("count").alias("n"))
    return rank(listed, ["sector"], k).select("sector", "word", F.col("n").alias("est"), "rank")


def five_vs_one_star_words(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """Words that most separate five-star from one-star reviews by smoothed log ratio of rates:
    side '5' has the k highest scores, side '1' the k lowest."""
    reviews = read_table(spark, folder, PLACE_REVIEWS, spread_rows=True).filter(F.col("stars").isin(1, 5))
    counts = grouped_word_counts(
        reviews, read_table(spark, folder, PLACES), read_table(spark, folder, STOP_WORDS), [], ["stars"]
    )
    sides = counts.groupBy("word").agg(
        F.sum(F.when(F.col("stars") == 5, F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("stars") == 1, F.col("n")).otherwise(0)).alias("b"),
    )
    scored = two_sided_scores(sides).withColumn("_all", F.lit(1))
    high = top_k(scored, ["_all"], [F.col("ratio").desc(), F.col("word").asc()], k).withColumn("side", F.lit("5"))
    low = top_k(scored, ["_all"], [F.col("ratio").asc(), F.col("word").asc()], k).withColumn("side", F.lit("1"))
    return high.unionByName(low).select("side", "word", "score", "rank")


def _training_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return complete(read_table(spark, folder, PLACE_REVIEWS, spread_rows=True))


def naive_bayes_star_model(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes model of review stars from the non-stop words of complete reviews."""
    reviews = _training_reviews(spark, folder).select("stars", "text")
    counts = word_counts(reviews, ["stars"], review_words(), read_table(spark, folder, STOP_WORDS))
    return bayes.likelihoods(bayes.fit_counts(counts, bayes.label_counts(reviews, "stars"), "stars"))


def predict_review_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete review's stars predicted by the model trained on all complete reviews.

    Reviews are read and split into words once. Only their word counts are stored, without texts; the
    model is fitted from them and applied to them. A row number keeps repeated reviews apart and stands
    for the review wherever words are shuffled.
    """
    keys = ["_doc", "review_id", "stars"]
    reviews = _training_reviews(spark, folder).withColumn("_doc", F.monotonically_increasing_id())
    per_doc = stored(bayes.doc_word_counts(reviews, keys, review_words(), read_table(spark, folder, STOP_WORDS)), "review_word_counts")
    counts = per_doc.where("word is not null").groupBy("stars", "word").agg(F.sum("m").alias("n"))
    model = bayes.fit_counts(counts, bayes.label_counts(per_doc.where("word is null"), "stars"), "stars")
    predicted = bayes.predict_counts(per_doc.select("_doc", "word", "m"), ["_doc"], model)
    return per_doc.where("word is null").select(*keys).join(predicted, "_doc").drop("_doc")


def top_words_concat_compat(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top words per sector and stars with the word-distribution job's literal tokens: each group's
    cleaned texts joined with ',' in review_id order, lower-cased, stripped, split at single spaces.

    Tokens such as 'good,the' (one review's last word fused with the next one's first) and the
    empty string count as words. The joined text is never built; see
    ``operators.joined_text_tokens``.
    """
    master = load_master(spark, folder).select(
        "sector", "stars", "review_id", F.lower(strip_punctuation("text")).alias("_t")
    )
    counts = joined_text_token_counts(master, ["sector", "stars"], ["review_id", "_t"], "_t")
    kept = drop_stop_words(counts, read_table(spark, folder, STOP_WORDS))
    return rank(kept, ["sector", "stars"], k)


def top_words_by_year(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Top non-stop words per review year (first four characters of the date) over master rows,
    to follow the vocabulary over time."""
    reviews = read_table(spark, folder, PLACE_REVIEWS, spread_rows=True)
    counts = grouped_word_counts(reviews, read_table(spark, folder, PLACES), read_table(spark, folder, STOP_WORDS), [], ["year"])
    return rank(counts, ["year"], k)
