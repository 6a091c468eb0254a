"""Streaming jobs. Each takes ``(spark, folder)`` like the batch jobs, plus an optional
``run`` folder (checkpoint and output; a fresh one under the shared root by default) and
``max_files_per_trigger`` to cut the input into smaller micro-batches.

Each stream applies the same DataFrame transform as its batch twin. Aggregates keep their state in
the checkpointed state store and write each micro-batch's complete result to its own folder;
stateless streams append to a parquet table whose commit log prevents duplicates after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.trips import blank_to_null
from tally.plans import place_reviews as place_plans
from tally.plans import product_reviews as product_plans
from tally.plans import trips as trips_plans
from tally.plans.review_corrections import merge_copies
from tally.sources.product_lines import rejected_lines
from tally.sources.tables import BIKE_TRIPS, PLACE_REVIEWS, PLACES, PRODUCT_REVIEW_LINES, read_table, stream_table
from tally.streaming.runner import drain_append, drain_complete, drain_updates, read_complete_result, read_result, resolve_folder


def _trips(spark, folder, max_files):
    return stream_table(spark, folder, BIKE_TRIPS, max_files)


def stream_trip_rows(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips with a filled birth year, start time split into day and time; stateless append."""
    base = resolve_folder(spark, "stream_trip_rows", run)
    trips = _trips(spark, folder, max_files_per_trigger)
    rows = trips_plans.with_start_parts(trips).filter(F.col("birth_year") != "").select(
        "seq", "day", "time", "birth_year", "gender"
    )
    drain_append(rows, f"{base}/out", f"{base}/checkpoint")
    return read_result(spark, f"{base}/out", "seq bigint, day string, time string, birth_year string, gender string")


def stream_birth_year_counts(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trip count per non-blank birth year text."""
    base = resolve_folder(spark, "stream_birth_year_counts", run)
    counts = trips_plans.birth_year_histogram(_trips(spark, folder, max_files_per_trigger))
    drain_complete(counts, f"{base}/out", f"{base}/checkpoint")
    return read_complete_result(spark, f"{base}/out", "birth_year string, n bigint")


def stream_age_histogram(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trip count per rider age."""
    base = resolve_folder(spark, "stream_age_histogram", run)
    counts = trips_plans.age_counts(_trips(spark, folder, max_files_per_trigger))
    drain_complete(counts, f"{base}/out", f"{base}/checkpoint")
    return read_complete_result(spark, f"{base}/out", "age int, n bigint")


def stream_gender_counts(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running male (code 1) and female (code 2) trip counts in one global aggregate."""
    base = resolve_folder(spark, "stream_gender_counts", run)
    counts = trips_plans.gender_counts_of(_trips(spark, folder, max_files_per_trigger))
    drain_complete(counts, f"{base}/out", f"{base}/checkpoint")
    return read_complete_result(spark, f"{base}/out", "male bigint, female bigint")


def stream_median_age(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Exact median age kept up to date; the state is the birth-year histogram inside the
    percentile aggregate (one entry per distinct year)."""
    base = resolve_folder(spark, "stream_median_age", run)
    median = trips_plans.median_age_of(_trips(spark, folder, max_files_per_trigger))
    drain_complete(median, f"{base}/out", f"{base}/checkpoint")
    return read_complete_result(spark, f"{base}/out", "median_age int")


def _first_ride_parts(trips: DataFrame) -> DataFrame:
    return trips_plans.with_start_parts(trips).select(
        "day", "time", "seq", blank_to_null("birth_year").alias("birth_year")
    )


def stream_first_ride_per_day(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Earliest trip per day with no lateness limit: one state entry per day, and a late but
    earlier trip replaces the answer."""
    base = resolve_folder(spark, "stream_first_ride_per_day", run)
    firsts = trips_plans.first_ride_rows(_trips(spark, folder, max_files_per_trigger))
    drain_complete(firsts, f"{base}/out", f"{base}/checkpoint")
    return read_complete_result(spark, f"{base}/out", "day string, first_time string, birth_year string").orderBy("day")


def stream_first_ride_per_day_watermarked(
    spark: SparkSession,
    folder: str,
    run: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "1 day",
) -> DataFrame:
    """Earliest trip per day with a lateness limit. Trips arriving later than ``lateness`` behind
    the latest start time seen are dropped; a day is emitted once the watermark passes its end, so
    days still open are held back and the state stays bounded. Times are read as UTC, whose midnights
    the windows are cut at, whatever the session's time zone."""
    base = resolve_folder(spark, "stream_first_ride_per_day_watermarked", run)
    parts = _first_ride_parts(_trips(spark, folder, max_files_per_trigger)).withColumn(
        "ts", F.try_to_timestamp(F.concat("day", F.lit(" "), F.substr("time", F.lit(1), F.lit(8)), F.lit("+00:00")))
    )
    firsts = (
        parts.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 day"), "day")
        .agg(F.min(F.struct("time", "seq", "birth_year")).alias("_w"))
        .select("day", F.col("_w.time").alias("first_time"), F.col("_w.birth_year").alias("birth_year"))
    )
    drain_append(firsts, f"{base}/out", f"{base}/checkpoint")
    return read_result(spark, f"{base}/out", "day string, first_time string, birth_year string").orderBy("day")


def stream_trips_per_day(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips per start day; late rows count toward their own day."""
    base = resolve_folder(spark, "stream_trips_per_day", run)
    counts = trips_plans.day_counts(_trips(spark, folder, max_files_per_trigger))
    drain_complete(counts, f"{base}/out", f"{base}/checkpoint")
    return read_complete_result(spark, f"{base}/out", "day string, n bigint")


def stream_avg_length_by_rating(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Average review length per rating as lines arrive. Lines without a caret go to a side
    output table (``rejected``) by a second, stateless query over the same source."""
    base = resolve_folder(spark, "stream_avg_length_by_rating", run)
    lines = stream_table(spark, folder, PRODUCT_REVIEW_LINES, max_files_per_trigger)
    drain_append(rejected_lines(lines), f"{base}/rejected", f"{base}/checkpoint_rejected")
    averages = product_plans.average_length(product_plans.review_lengths(lines))
    drain_complete(averages, f"{base}/out", f"{base}/checkpoint")
    return read_complete_result(spark, f"{base}/out", "rating string, n_reviews bigint, total_words bigint, avg_length bigint")


def stream_top_words_by_rating(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None, k: int = 10) -> DataFrame:
    """Top words per rating over the stream: word counts live in the state store, and each
    micro-batch re-ranks the current counts."""
    base = resolve_folder(spark, "stream_top_words_by_rating", run)
    counts = product_plans.rating_words(stream_table(spark, folder, PRODUCT_REVIEW_LINES, max_files_per_trigger))

    def finish(batch: DataFrame) -> DataFrame:
        return product_plans.rank_words_desc(batch, ["rating"], k).select("rating", "word", "n", "rank")

    drain_complete(counts, f"{base}/out", f"{base}/checkpoint", finish)
    return read_complete_result(spark, f"{base}/out", "rating string, word string, n bigint, rank int")


def stream_reviews_by_month_stars(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly review-star counts as reviews arrive; each complete review joins the fixed places
    table (a stream-static join) before counting."""
    base = resolve_folder(spark, "stream_reviews_by_month_stars", run)
    reviews = stream_table(spark, folder, PLACE_REVIEWS, max_files_per_trigger)
    counts = place_plans.month_star_counts(place_plans.master_rows(reviews, read_table(spark, folder, PLACES)))
    drain_complete(counts, f"{base}/out", f"{base}/checkpoint")
    return read_complete_result(spark, f"{base}/out", "month int, stars int, n bigint").orderBy("month", "stars")


def stream_current_reviews(spark: SparkSession, folder: str, run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One current row per review while copies arrive. The state holds each review's best copy so far;
    a micro-batch writes only the reviews that it touched, and reading merges what was written."""
    base = resolve_folder(spark, "stream_current_reviews", run)
    current = merge_copies(stream_table(spark, folder, PLACE_REVIEWS, max_files_per_trigger))
    drain_updates(current, f"{base}/out", f"{base}/checkpoint")
    schema = "review_id string, user_id string, business_id string, stars int, date string, text string, useful int, funny int, cool int"
    return merge_copies(read_result(spark, f"{base}/out", schema))


STREAM_JOBS = {
    "stream_current_reviews": stream_current_reviews,
    "stream_trip_rows": stream_trip_rows,
    "stream_birth_year_counts": stream_birth_year_counts,
    "stream_gender_counts": stream_gender_counts,
    "stream_median_age": stream_median_age,
    "stream_first_ride_per_day": stream_first_ride_per_day,
    "stream_first_ride_per_day_watermarked": stream_first_ride_per_day_watermarked,
    "stream_age_histogram": stream_age_histogram,
    "stream_trips_per_day": stream_trips_per_day,
    "stream_avg_length_by_rating": stream_avg_length_by_rating,
    "stream_top_words_by_rating": stream_top_words_by_rating,
    "stream_reviews_by_month_stars": stream_reviews_by_month_stars,
}
