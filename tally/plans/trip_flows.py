"""How bikes move through the stations: trips under way at once, bikes moved between trips, and the
stock that a station needs.

Lines that differ in their file position alone are one trip. Times are cut before their first '+' (the
offset is dropped, not applied) and compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.trips import blank_to_null, start_day, start_time_of_day
from tally.operators.stats import arg_min
from tally.plans.trips import with_start_parts
from tally.sources.tables import BIKE_TRIPS, read_table


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip, with the smallest seq of its lines."""
    columns = [c for c in trips.columns if c != "seq"]
    return trips.groupBy(*columns).agg(F.min("seq").alias("seq"))


def moment(time: str) -> Column:
    return F.substring_index(time, "+", 1)


def _up_to_now(*keys: str):
    return Window.partitionBy(*keys).orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trips_under_way(trips: DataFrame) -> DataFrame:
    """(start, stop) -> day, peak, peak_time: the most trips under way at any start of the day.

    Starts and stops are first summed per moment. Running sums are taken within each day and start from
    the sum of all days before, so the only window over everything has one row per day.
    """
    counts = F.col("stop") > F.col("start")
    changes = trips.select(F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.when(counts, 1).otherwise(0).alias("change"), F.lit(1).alias("starts")),
        F.struct(F.col("stop").alias("moment"), F.when(counts, -1).otherwise(0).alias("change"), F.lit(0).alias("starts")),
    )))
    moments = changes.groupBy("moment").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
    moments = moments.withColumn("day", start_day("moment"))
    days = moments.groupBy("day").agg(F.sum("change").alias("change"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("before"))
    running = moments.withColumn("within", F.sum("change").over(_up_to_now("day"))).where("starts = 1").join(days, "day")
    most = running.groupBy("day").agg(F.min(F.struct((-F.col("before") - F.col("within")).alias("less"), "moment")).alias("top"))
    return most.select("day", (-F.col("top.less")).alias("peak"), start_time_of_day("top.moment").alias("peak_time"))


def bike_moves(trips: DataFrame) -> DataFrame:
    """station_id, departures, arrivals, moved_in, moved_out over distinct trips. A bike that starts
    from another station than its last trip ended at was moved there without a rider."""
    last = Window.partitionBy("bikeid").orderBy(moment("starttime"), "seq")
    trips = trips.withColumn("stood_at", F.lag("end_station_id").over(last))
    moved = F.coalesce(F.col("stood_at") != F.col("start_station_id"), F.lit(False)).cast("int")
    event = lambda station, *counts: F.struct(F.col(station).alias("station_id"), *[F.lit(c).alias(n) if isinstance(c, int) else c.alias(n) for n, c in zip(columns, counts)])
    columns = ["departures", "arrivals", "moved_in", "moved_out"]
    events = trips.select(F.inline(F.array(
        event("start_station_id", 1, 0, moved, 0), event("end_station_id", 0, 1, 0, 0), event("stood_at", 0, 0, 0, moved),
    ))).where("station_id is not null and departures + arrivals + moved_in + moved_out > 0")
    return events.groupBy("station_id").agg(*[F.sum(c).alias(c) for c in columns])


def opening_stock(trips: DataFrame) -> DataFrame:
    """(start, stop, start_station_id, end_station_id) -> station_id, day, departures, arrivals,
    bikes_needed, docks_needed: how far the day's arrivals less departures fall below and rise above 0."""
    ends = trips.where("stop > start").select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start").alias("moment"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("stop").alias("moment"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals")),
    ))).where("station_id is not null")
    moments = ends.groupBy("station_id", start_day("moment").alias("day"), "moment").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    balance = moments.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(_up_to_now("station_id", "day")))
    return balance.groupBy("station_id", "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.greatest(-F.min("balance"), F.lit(0)).alias("bikes_needed"), F.greatest(F.max("balance"), F.lit(0)).alias("docks_needed"),
    )


def _timed_trips(spark: SparkSession, folder: str) -> DataFrame:
    trips = distinct_trips(read_table(spark, folder, BIKE_TRIPS))
    return trips.withColumns({"start": moment("starttime"), "stop": moment("stoptime")})


def peak_bikes_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """The largest number of trips under way at once on each day, and when it was first reached: the
    fleet must have that many bikes."""
    return trips_under_way(_timed_trips(spark, folder))


def station_bike_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes that riders take from and bring to each station, and those moved in or out between trips."""
    return bike_moves(distinct_trips(read_table(spark, folder, BIKE_TRIPS)))


def station_opening_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes and free docks that each station needs when a day starts, to serve its riders all day."""
    return opening_stock(_timed_trips(spark, folder))


def station_first_rides_by_usertype(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's first trip per user type with the station it left from, file order breaking ties."""
    trips = with_start_parts(read_table(spark, folder, BIKE_TRIPS))
    first = arg_min([F.col("time"), F.col("seq")], [F.col("start_station_id"), blank_to_null("birth_year").alias("birth_year")])
    return trips.groupBy("day", "usertype").agg(first.alias("first")).select(
        "day", "usertype", "first.start_station_id", F.col("first.time").alias("first_time"), F.col("first.seq").alias("first_seq"), "first.birth_year"
    )
