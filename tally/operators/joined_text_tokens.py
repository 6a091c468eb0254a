"""Token counts of a group's texts joined end to end with ',' and split at single spaces,
without building the joined text.

Joining with ',' and splitting at ' ' fuses the last token of one text with the first token of the
next ("good,the"); a text without spaces fuses with both neighbours. Leading and trailing white
space is stripped from the joined text as a whole, i.e. from the group's first and last text only.

Plan, for groups of any size:

1. Rows are range-partitioned by (group, order), sorted and stored with their place, so a large group
   spans many tasks in order and no task holds more than its share.
2. Tokens between two spaces of a text are complete and are counted where they stand.
3. What is left of each text are its outer tokens. Every text with a space ends one fused token and
   starts the next, so the number of such texts up to a row says which fused token its parts belong
   to. It is counted within each stored part, and the totals of earlier parts are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import WHITESPACE
from tally.llm.storage import stored


def _in_order(df: DataFrame, keys: list[str], order: Sequence[str], text: str, partitions: int | None) -> DataFrame:
    """(group, part, place, text): ``place`` follows the order of rows; a group's rows in one ``part``
    are those of one task."""
    sort_keys = [*[F.col(k).asc_nulls_first() for k in keys], *order]
    rows = df.select(*keys, *order, F.col(text).alias("_text"))
    # Without an explicit count, adaptive execution may merge neighbouring ranges, which stay
    # contiguous and in order.
    ranged = rows.repartitionByRange(partitions, *sort_keys) if partitions else rows.repartitionByRange(*sort_keys)
    placed = ranged.sortWithinPartitions(*sort_keys).select(
        F.struct(*keys).alias("group"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), F.col("_text").alias("text")
    )
    return stored(placed, "texts_in_order")


def _fused_tokens(edges: DataFrame) -> DataFrame:
    """(group, part, place, first, last) -> (group, word): tokens formed by outer tokens of texts;
    ``last`` is NULL for a text without spaces, which is ``first`` as a whole."""
    within = Window.partitionBy("group", "part").orderBy("place")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = edges.groupBy("group", "part").agg(F.count("last").alias("n")).select(
        "group", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    numbered = edges.withColumn("token", F.count("last").over(within)).join(before, ["group", "part"])
    token = F.col("token") + F.col("before")
    piece = lambda number, text: F.struct(number.alias("token"), F.col(text).alias("text"))
    pieces = F.when(F.col("last").isNull(), F.array(piece(token, "first"))).otherwise(F.array(piece(token - 1, "first"), piece(token, "last")))
    pieces = numbered.select("group", "place", F.explode(pieces).alias("piece")).select("group", "piece.token", F.struct("place", "piece.text").alias("piece"))
    joined = pieces.groupBy("group", "token").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return joined.select("group", F.array_join("pieces.text", ",").alias("word"))


def joined_text_token_counts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], text: str, partitions: int | None = None
) -> DataFrame:
    """(rows with keys, order columns and text) -> *keys, word, n for each group's texts joined
    with ',' in ``order``, stripped of outer white space and split at every single space."""
    rows = _in_order(df, list(keys), order, text, partitions)
    ends = rows.groupBy("group").agg(F.min("place").alias("start"), F.max("place").alias("end"))
    stripped = F.when(F.col("place") == F.col("start"), F.regexp_replace("text", rf"\A{WHITESPACE}+", "")).otherwise(F.col("text"))
    stripped = F.when(F.col("place") == F.col("end"), F.regexp_replace(stripped, rf"{WHITESPACE}+\z", "")).otherwise(stripped)
    split = rows.join(ends, "group").select("group", "part", "place", F.split(stripped, " ", -1).alias("tokens"))
    inner = split.where("size(tokens) > 2").select("group", F.explode(F.expr("slice(tokens, 2, size(tokens) - 2)")).alias("word"))
    edges = split.select("group", "part", "place", F.col("tokens")[0].alias("first"), F.expr("if(size(tokens) > 1, element_at(tokens, -1), null)").alias("last"))
    counts = inner.union(_fused_tokens(edges)).groupBy("group", "word").agg(F.count("*").alias("n"))
    return counts.select("group.*", "word", "n")
