"""Splittable reading of delimited files whose quoted fields may hold line breaks.

Whether a line break ends a record depends on the number of quotes before it, from the start of the file
on. So quotes are counted per range of the file first; their running sum tells for each range whether it
begins inside a quoted field. Ranges are then read on their own, and only records of more than one line are
put together. A large file is read by as many tasks as it has ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE = ("file", "start")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file, the range's first byte, and a number that grows within the range."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"),
    )


def _sum_before(df: DataFrame, value: str, name: str) -> DataFrame:
    """Each range with the sum of ``value`` over the earlier ranges of its file."""
    per_range = df.groupBy(*RANGE).agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select(*RANGE, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias(name))


def read_records(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """(file, record, text): the records of each file, numbered from 1 in file order. Records end with a line
    feed outside quotes."""
    lines = _lines(spark, path).withColumn("quotes", F.length("text") - F.length(F.replace("text", F.lit(quote), F.lit(""))))
    earlier = Window.partitionBy(*RANGE).orderBy("line")
    before = F.coalesce(F.sum("quotes").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.join(_sum_before(lines, "quotes", "quotes_before"), list(RANGE))
    begins = lines.withColumn("begins", ((before + F.col("quotes_before")) % 2 == 0).cast("int"))
    numbered = begins.join(_sum_before(begins, "begins", "records_before"), list(RANGE))
    record = F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("records_before")
    numbered = numbered.select("file", record.alias("record"), *RANGE[1:], "line", "text", "begins", (F.col("quotes") % 2).alias("odd"))
    whole = (F.col("begins") == 1) & (F.col("odd") == 0)
    parts = numbered.where(~whole).groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "line", "text"))).alias("parts"))
    return numbered.where(whole).select("file", "record", "text").union(
        parts.select("file", "record", F.array_join(F.col("parts.text"), "\n"))
    )


def read_quoted_csv(spark: SparkSession, path: str, types: dict[str, str], sep: str = ",") -> DataFrame:
    """A header file as a table with the columns of ``types`` (name to type), in whatever order the file has them.

    Quotes inside a quoted field are doubled. A blank field is NULL and a quoted empty one an empty text.
    Columns that ``types`` does not name are left out; one that the file lacks is an error.
    """
    header = spark.read.csv(path, header=True, sep=sep, quote='"', escape='"').columns
    missing = types.keys() - set(header)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    # A quoted empty field is read as this mark, which tells it from a blank one.
    empty = "\u0000"
    schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in header)
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "emptyValue": empty, "maxCharsPerColumn": "-1"}
    rows = read_records(spark, path).where("record > 1").select(F.from_csv("text", schema, options).alias("row")).select("row.*")
    texts = {name: F.when(F.col(name) == empty, "").otherwise(F.col(name)) for name, kind in types.items() if kind == "string"}
    return rows.select(*types).withColumns(texts)
