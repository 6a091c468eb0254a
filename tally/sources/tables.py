"""Input tables of the three analyses, one parquet file or folder per table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCT_REVIEW_LINES = "product_review_lines"
PLACES = "places"
PLACE_REVIEWS = "place_reviews"
BIKE_TRIPS = "bike_trips"
CATEGORY_SECTORS = "category_sectors"
STOP_WORDS = "stop_words"

# The nine review columns; a review is complete when none of them is NULL.
REVIEW_COLUMNS = (
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "date",
    "text",
    "useful",
    "funny",
    "cool",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read one input table. Column pruning and filters reach the parquet scan.

    A table stored as one file with one row group is scanned by a single task. Where that is too
    few for per-row text work (``spread_rows``), set ``spark.tally.spreadRows`` to the number of
    partitions that such input is dealt out to; without the setting nothing is shuffled.
    """
    df = spark.read.parquet(table_path(folder, name))
    partitions = spark.conf.get("spark.tally.spreadRows", None) if spread_rows else None
    return df.repartition(int(partitions)) if partitions else df


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of new files.

    The table may be a single file or a folder of files; a glob path lets the file source read
    a single file without treating it as a partition root.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    glob = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(glob)
