"""Per-group top-k.

``row_number() <= k`` over a window lets Spark plan a partial ``WindowGroupLimit`` before the
shuffle, so each map task sends at most k rows per group: a group holding a third of all rows does
not move its whole vocabulary to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """At most ``k`` rows per group of ``keys`` in ``order``, numbered 1..k in column ``rank``.

    Ties do not extend the list; ``order`` must include a unique tie-breaker for a fixed result.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)


def nest_ranked(df: DataFrame, keys: Sequence[str], fields: Sequence[str], rank: str = "rank", name: str = "words") -> DataFrame:
    """Fold top-k rows into one row per group holding an array of ``fields`` structs in rank order.

    The array is at most k long, so the collect is bounded.
    """
    entry = F.struct(F.col(rank).alias("_rank"), *[F.col(f) for f in fields])
    ranked = F.array_sort(F.collect_list(entry))
    return df.groupBy(*keys).agg(
        F.transform(ranked, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name)
    )
