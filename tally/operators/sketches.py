"""Distinct counts per group, estimated with HyperLogLog registers.

Registers are merged by their maximum, so the estimate depends on the values alone and not on how
Spark deals out or joins the rows. Each task sends one small sketch per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked for; Spark then takes 2^14 registers, an actual error of 0.8%.
RSD = 0.01


def approx_distinct(rows: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """*groups, name: estimated number of distinct non-NULL values per group."""
    return rows.groupBy(*groups).agg(F.approx_count_distinct(value, RSD).alias(name))
