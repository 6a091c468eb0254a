"""Bike trip statistics: rider ages, gender counts, birth-year histograms and first rides.

Every trip row counts, repeated lines included. A birth year is usable when its trimmed text is a
whole number; ages are taken as of 2018. Start times are handled as text: the day is the text
before the first space, the time of day the text after it cut before '+', and the offset is
dropped, not applied. File order (``seq``) breaks ties between equal start times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.trips import (
    AS_OF_YEAR,
    blank_to_null,
    gender_code,
    gender_value,
    start_day,
    start_time_of_day,
    usable_year,
)
from tally.operators.stats import arg_min, histogram, lower_median, running_total
from tally.sources.tables import BIKE_TRIPS, read_table


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BIKE_TRIPS)


# --- transforms -------------------------------------------------------------------------------


def with_start_parts(trips: DataFrame) -> DataFrame:
    return trips.withColumns({"day": start_day(), "time": start_time_of_day()})


def median_age_of(trips: DataFrame, keys: tuple[str, ...] = (), as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """*keys, median_age: as_of_year minus the lower median of usable birth years; groups
    without a usable year have no row."""
    years = trips.select(*keys, usable_year().alias("_year"))
    grouped = years.groupBy(*keys) if keys else years.groupBy()
    medians = grouped.agg(lower_median("_year").alias("_median"))
    return medians.filter(F.col("_median").isNotNull()).select(
        *keys, (F.lit(as_of_year) - F.col("_median")).cast("int").alias("median_age")
    )


def gender_counts_of(trips: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """*keys, male, female in one pass: codes 1 and 2 read as numbers."""
    g = gender_value()
    aggs = [F.count_if(g == 1.0).alias("male"), F.count_if(g == 2.0).alias("female")]
    return trips.groupBy(*keys).agg(*aggs) if keys else trips.agg(*aggs)


def first_rides(trips: DataFrame, keys: tuple[str, ...] = ("day",)) -> DataFrame:
    """Per group, the trip with the smallest time text, ties to the smallest seq."""
    parts = with_start_parts(trips)
    winner = arg_min([F.col("time"), F.col("seq")], [blank_to_null("birth_year").alias("birth_year")])
    return parts.groupBy(*keys).agg(winner.alias("_w")).select(
        *keys,
        F.col("_w.time").alias("first_time"),
        F.col("_w.seq").alias("first_seq"),
        F.col("_w.birth_year").alias("birth_year"),
    )


def birth_year_histogram(trips: DataFrame) -> DataFrame:
    """birth_year, n: trips per non-blank birth year text as written."""
    return histogram(trips.filter(F.col("birth_year") != ""), "birth_year", "birth_year")


def day_counts(trips: DataFrame) -> DataFrame:
    """day, n: trips per start day text."""
    return trips.select(start_day().alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("n"))


def first_ride_rows(trips: DataFrame) -> DataFrame:
    """day, first_time, birth_year: each day's earliest trip."""
    return first_rides(trips, ("day",)).select("day", "first_time", "birth_year")


def age_counts(trips: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """age, n: trips per rider age; trips without a usable birth year are skipped."""
    return histogram(trips, (F.lit(as_of_year) - usable_year()).cast("int"), "age")


# --- jobs -------------------------------------------------------------------------------------


def median_age(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Median rider age: the lower median birth year (the older of two middle riders)."""
    return median_age_of(_trips(spark, folder), (), as_of_year)


def median_age_by_gender(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Median rider age per integer gender code (NULL for missing or non-whole codes)."""
    trips = _trips(spark, folder).withColumn("gender_code", gender_code())
    return median_age_of(trips, ("gender_code",), as_of_year)


def approx_median_age(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR, accuracy: int = 1000) -> DataFrame:
    """Approximate median age from a mergeable quantile summary with rank error about
    1/accuracy; the answer is a birth year that occurs."""
    years = _trips(spark, folder).select(usable_year().alias("_year"))
    approx = years.agg(F.percentile_approx("_year", 0.5, accuracy).alias("_median"))
    return approx.filter(F.col("_median").isNotNull()).select(
        (F.lit(as_of_year) - F.col("_median")).cast("int").alias("median_age")
    )


def age_histogram(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Trips per rider age: the data behind the age bar chart."""
    return age_counts(_trips(spark, folder), as_of_year)


def gender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with gender code 1 (male) and 2 (female); always exactly one row."""
    return gender_counts_of(_trips(spark, folder))


def gender_counts_by_usertype(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female trips per user type; types without either still have a row."""
    return gender_counts_of(_trips(spark, folder), ("usertype",))


def birth_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per non-blank birth year text as written."""
    return birth_year_histogram(_trips(spark, folder))


def birth_year_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative trip count by usable birth year in year order. The ordered window runs over the
    histogram (one row per distinct year), never over trip rows."""
    years = _trips(spark, folder).select(usable_year().alias("birth_year")).filter(F.col("birth_year").isNotNull())
    hist = years.groupBy("birth_year").agg(F.count(F.lit(1)).alias("n"))
    return running_total(hist, "birth_year", "n")


def non_blank_birth_years(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose birth year is filled in."""
    return _trips(spark, folder).filter(F.col("birth_year") != "").select("seq", "birth_year")


def split_start_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's start time split into day and time of day, offset dropped."""
    return with_start_parts(_trips(spark, folder)).select("seq", "day", "time")


def first_ride_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Start time and birth year of each day's earliest trip, file order breaking ties; ordered by
    day. One partial aggregate per day: no sort of the trips."""
    return first_ride_rows(_trips(spark, folder)).orderBy("day")


def first_ride_per_day_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest trip of each day at each start station (a NULL station is a group)."""
    trips = _trips(spark, folder)
    return first_rides(trips, ("day", "start_station_id")).select(
        "day", "start_station_id", "first_time", "first_seq", "birth_year"
    )


def trips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per start day (text before the first space), late rows counted toward their own day."""
    return day_counts(_trips(spark, folder))


def trips_by_start_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per hour of day (the first two characters of the start time of day, as written, no
    time-zone conversion) and user type; NULL hour when the time text has no two-digit hour."""
    parts = with_start_parts(_trips(spark, folder))
    hour = F.when(F.col("time").rlike("^[0-9]{2}"), F.substr("time", F.lit(1), F.lit(2)).cast("int"))
    return parts.groupBy(hour.alias("hour"), "usertype").agg(F.count(F.lit(1)).alias("n"))


def trip_duration_quantiles_by_usertype(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate duration quartiles and 99th percentile per user type from mergeable quantile
    summaries (rank error about 1/accuracy); each value is a duration that occurs."""
    qs = F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.99)])
    summary = _trips(spark, folder).groupBy("usertype").agg(
        F.percentile_approx("tripduration", qs, accuracy).alias("values")
    )
    return summary.select("usertype", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("tripduration")))).select(
        "usertype", F.col("q").cast("double").alias("q"), F.col("tripduration").cast("int").alias("tripduration")
    )
