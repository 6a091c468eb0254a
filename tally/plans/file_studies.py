"""The analyses as whole studies that start from the published text files and deliver all their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.operators.topk import nest_ranked, top_k
from tally.plans import place_reviews, product_reviews, review_words
from tally.session import materialize, run_folder
from tally.sources.quoted_records import read_quoted_csv
from tally.sources.sinks import write_json_lines, write_partitioned_csv

REVIEW_FIELDS = {
    "review_id": "string", "user_id": "string", "business_id": "string", "stars": "int", "date": "string", "text": "string",
    "useful": "int", "funny": "int", "cool": "int",
}
PLACE_FIELDS = {
    "business_id": "string", "name": "string", "neighborhood": "string", "city": "string", "state": "string", "postal_code": "string",
    "stars": "double", "review_count": "int", "is_open": "int", "sector": "string",
}


def product_review_study(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Average comment length and most frequent words per rating, from the raw review file: rating,
    n_reviews, total_words, avg_length, top_words, in order of rating. Lines end with a line feed, a
    carriage return or both."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    lengths = product_reviews.average_length(product_reviews.review_lengths(lines))
    ranked = product_reviews.rank_words_desc(product_reviews.rating_words(lines), ["rating"], k)
    words = nest_ranked(ranked, ["rating"], ["word", "n"], name="top_words")
    none = F.array().cast("array<struct<word:string,n:bigint>>")
    return lengths.join(words, "rating", "left").withColumn("top_words", F.coalesce("top_words", none)).orderBy("rating")


def word_distribution_study(spark: SparkSession, reviews_path: str, places_path: str, stop_words: DataFrame, out: str | None = None, k: int = 50) -> DataFrame:
    """The words of place reviews, from caret-separated review and place files: the ``k`` most frequent per
    sector and stars.

    Under ``out``, a fresh run folder by default, stand the ranked words of each sector and stars as one
    text line (``words``), those per city and per sector, review counts per month and stars, and
    five-star reviews per year and sector.
    """
    out = out or run_folder(spark, "word_distribution")
    reviews = stored(place_reviews.complete(read_quoted_csv(spark, reviews_path, REVIEW_FIELDS, "^")), "complete_reviews")
    places = materialize(read_quoted_csv(spark, places_path, PLACE_FIELDS, "^"))
    # Texts are split into words once; every ranking sums the same counts.
    per_place = stored(review_words.counts_per_place(reviews, stop_words, ["stars"]), "place_word_counts")
    ranked = lambda keys: review_words.rank(review_words.sum_over_places(per_place, places, keys), keys, k)
    words = materialize(ranked(["sector", "stars"]))
    write_json_lines(nest_ranked(words, ["sector", "stars"], ["word", "n"]), f"{out}/words")
    for key in ("city", "sector"):
        ranked([key]).write.parquet(f"{out}/words_by_{key}")
    master = place_reviews.master_rows(reviews, places)
    place_reviews.month_star_counts(master).orderBy("month", "stars").write.parquet(f"{out}/reviews_by_month_stars")
    place_reviews.five_stars_by_year(master).write.parquet(f"{out}/five_star_by_year_sector")
    return words


def state_ranking_study(spark: SparkSession, reviews_path: str, places_path: str, out: str | None = None) -> DataFrame:
    """States ranked by their reviews' mean stars within each listed sector and over all of them ('All'), from
    a comma-separated review file and a caret-separated place file.

    Review counts per stars are written under ``out`` as one report per sector and one over all (ALL),
    each split by state.
    """
    out = out or run_folder(spark, "state_ranking")
    reviews = read_quoted_csv(spark, reviews_path, REVIEW_FIELDS, ",")
    places = read_quoted_csv(spark, places_path, PLACE_FIELDS, "^")
    report = materialize(place_reviews.star_report(place_reviews.master_rows(reviews, places)))
    named = report.withColumn("sector", F.when(F.col("is_total"), "ALL").otherwise(F.col("sector")))
    write_partitioned_csv(named.select("sector", "state", "stars", "n"), out, ["sector", "state"])
    means = report.groupBy(F.when(F.col("is_total"), "All").otherwise(F.col("sector")).alias("sector"), "state").agg(
        F.sum("n").alias("n_reviews"), (F.sum(F.col("n") * F.col("stars")) / F.sum("n")).alias("mean_stars")
    )
    return top_k(means, ["sector"], [F.desc("mean_stars"), F.asc("state")], len(place_reviews.LISTED_STATES))
