"""Each stream, fed in several micro-batches and restarted from its checkpoint halfway, ends with
the same rows as its batch twin: no row is lost or counted twice."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tally.plans import place_reviews, product_reviews, review_corrections, trips
from tally.streaming import jobs as streams

from .compare import assert_same_rows, spark_rows

PARTS = 4

TWINS = {
    "stream_trip_rows": ("bike_trips", None),
    "stream_birth_year_counts": ("bike_trips", trips.birth_year_counts),
    "stream_gender_counts": ("bike_trips", trips.gender_counts),
    "stream_median_age": ("bike_trips", trips.median_age),
    "stream_first_ride_per_day": ("bike_trips", trips.first_ride_per_day),
    "stream_age_histogram": ("bike_trips", trips.age_histogram),
    "stream_trips_per_day": ("bike_trips", None),
    "stream_avg_length_by_rating": ("product_review_lines", product_reviews.avg_length_by_rating),
    "stream_top_words_by_rating": ("product_review_lines", product_reviews.top_words_by_rating),
    "stream_reviews_by_month_stars": ("place_reviews", place_reviews.reviews_by_month_stars),
    "stream_current_reviews": ("place_reviews", review_corrections.current_reviews),
}


def split_table(source_folder: str, name: str, target_folder: str, parts: int) -> list[str]:
    """Write the rows of one table as ``parts`` parquet files, in file order; return their paths."""
    table = pq.read_table(os.path.join(source_folder, f"{name}.parquet"))
    os.makedirs(os.path.join(target_folder, f"{name}.parquet"))
    staging = os.path.join(target_folder, "..", "staging")
    os.makedirs(staging, exist_ok=True)
    paths = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(target_folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), os.path.join(staging, os.path.basename(path)))
    return paths


def release(paths):
    """Move staged parts into the table folder, where the stream picks them up."""
    for p in paths:
        staged = os.path.join(os.path.dirname(p), "..", "..", "staging", os.path.basename(p))
        os.rename(staged, p)


@pytest.mark.parametrize("name", sorted(TWINS))
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_stream_equals_batch_after_restart(spark, request, folder_name, name):
    sf001 = request.getfixturevalue(folder_name)
    table, twin = TWINS[name]
    scratch = tempfile.mkdtemp(prefix="tally-stream-")
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    paths = split_table(sf001, table, tables, PARTS)
    if table == "place_reviews":
        pq.write_table(pq.read_table(os.path.join(sf001, "places.parquet")), os.path.join(tables, "places.parquet"))
    job = streams.STREAM_JOBS[name]
    run = os.path.join(scratch, "run")

    release(paths[:2])
    job(spark, tables, run=run, max_files_per_trigger=1)
    release(paths[2:])
    result = job(spark, tables, run=run, max_files_per_trigger=1)

    if name == "stream_trip_rows":
        expected = trips.split_start_times(spark, sf001).join(
            spark.read.parquet(os.path.join(sf001, "bike_trips.parquet")).select("seq", "birth_year", "gender"), "seq"
        ).filter("birth_year <> ''").select("seq", "day", "time", "birth_year", "gender")
    elif name == "stream_trips_per_day":
        expected = trips.split_start_times(spark, sf001).groupBy("day").count().withColumnRenamed("count", "n")
    else:
        expected = twin(spark, sf001)
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_watermark_drops_late_days_and_holds_open_ones(spark):
    """Made-up trips: with a one-hour lateness limit a trip arriving after the watermark has moved
    past its day is dropped, and the last day stays open (not emitted)."""
    scratch = tempfile.mkdtemp(prefix="tally-watermark-")
    folder = os.path.join(scratch, "tables")
    target = os.path.join(folder, "bike_trips.parquet")
    os.makedirs(target)
    schema = "seq bigint, starttime string, birth_year string"
    batches = [
        [(1, "2015-02-01 08:00:00+00", "1980"), (2, "2015-02-02 09:00:00+00", "1990")],
        [(3, "2015-02-04 07:00:00+00", "1970")],
        [(4, "2015-02-04 08:00:00+00", "1970")],
        [(5, "2015-02-01 06:00:00+00", "2000")],
    ]
    run = os.path.join(scratch, "run")
    result = None
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).toPandas().to_parquet(os.path.join(target, f"part-{i}.parquet"))
        result = streams.stream_first_ride_per_day_watermarked(spark, folder, run=run, lateness="1 hour")
    got = [tuple(r) for r in result.collect()]
    assert got == [("2015-02-01", "08:00:00", "1980"), ("2015-02-02", "09:00:00", "1990")]


def test_rejected_lines_go_to_the_side_output(spark, odd):
    scratch = tempfile.mkdtemp(prefix="tally-side-")
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    paths = split_table(odd, "product_review_lines", tables, PARTS)
    release(paths)
    run = os.path.join(scratch, "run")
    streams.stream_avg_length_by_rating(spark, tables, run=run, max_files_per_trigger=1)
    side = spark.read.parquet(os.path.join(run, "rejected"))
    assert_same_rows(spark_rows(side), spark_rows(product_reviews.rejected_product_lines(spark, odd)))
