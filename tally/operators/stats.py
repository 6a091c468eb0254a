"""Histograms, running totals, exact lower medians and arg-min per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: Column | str, name: str = "value", n: str = "n") -> DataFrame:
    """Frequency of each distinct non-NULL value."""
    v = F.col(value) if isinstance(value, str) else value
    return df.select(v.alias(name)).filter(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias(n))


def running_total(hist: DataFrame, value: str, n: str = "n") -> DataFrame:
    """Adds ``running`` (cumulative n in value order) and ``total`` to a histogram.

    The window has no partition key, so it must only see a histogram (one row per distinct value),
    never raw rows.
    """
    ordered = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return hist.select(
        value,
        n,
        F.sum(n).over(ordered).alias("running"),
        F.sum(n).over(everything).alias("total"),
    ).orderBy(value)


def lower_median(column: str) -> Column:
    """Aggregate: the smallest value v of ``column`` with 2 * count(values <= v) >= count(values);
    NULL when there are no values.

    Spark's ``percentile_disc`` keeps a value-to-count map per partial aggregate, so the state is
    one entry per distinct value and it merges across tasks. It returns a double.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def arg_min(order: Sequence[Column], values: Sequence[Column]) -> Column:
    """Aggregate: a struct of ``order`` then ``values`` fields for the row that is smallest in
    ``order``. ``min`` on a struct compares field by field, so it runs as a partial aggregate."""
    return F.min(F.struct(*order, *values))
