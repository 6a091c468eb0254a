"""Delimited text files: header CSV with inferred types, quote-aware string CSV, and positional
field extraction from raw lines.

Fields may be quoted, with quotes doubled inside, and may then hold separators and line breaks. Files
with such fields can't be split across tasks; keep them at a size that one task can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import field_from_end


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header CSV; column names from the header, types inferred (one extra pass over the file).
    A quoted empty field is an empty text, a blank one is NULL."""
    empty = "\u0000"
    table = spark.read.csv(path, header=True, inferSchema=True, sep=sep, quote='"', escape='"', multiLine=True, emptyValue=empty)
    texts = {name: F.when(F.col(name) == empty, "").otherwise(F.col(name)) for name, kind in table.dtypes if kind == "string"}
    return table.withColumns(texts)


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header CSV read by column name with quoted, doubled-quote and multi-line fields honoured;
    every value stays text and a blank field is the empty string, not NULL."""
    return spark.read.csv(path, header=True, sep=sep, quote='"', escape='"', multiLine=True).na.fill("")


def read_lines_skipping_header(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of header files, the first line of each file dropped; one column ``line``.

    The CSV reader with an unused separator and quoting off returns each line whole and skips
    each file's header, so no line numbering is needed.
    """
    return spark.read.csv(path, header=True, sep="\u0000", quote="\u0000", inferSchema=False).toDF("line")


def read_field_from_end(spark: SparkSession, path: str, index: int = -2, sep: str = ",", name: str = "value") -> DataFrame:
    """One field per line counted from the end (-1 is the last), so separators earlier in the line
    are harmless; NULL when a line has too few fields."""
    lines = read_lines_skipping_header(spark, path)
    return lines.select(field_from_end(F.col("line"), sep, index).alias(name))
