"""Report writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row, one row per line."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("error").text(path)


def write_partitioned_csv(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """CSV files with a header, one folder per value of each ``by`` column (e.g. one report per
    sector, split by state). Readers can prune folders by those columns."""
    df.repartition(*by).write.mode("error").partitionBy(*by).option("header", True).csv(path)
