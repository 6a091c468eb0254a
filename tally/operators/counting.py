"""Word counting: one row per token, stop words removed, then a combined count per group.

Counting is a two-phase aggregate (map-side partial counts, then a shuffle of one row per group
and word per task), so a hot group or a very frequent word never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_words(df: DataFrame, keys: Sequence[str], tokens: Column, word: str = "word") -> DataFrame:
    """One row per token with the group keys; a text without tokens gives no row."""
    return df.select(*keys, F.explode(tokens).alias(word))


def drop_stop_words(words: DataFrame, stop_words: DataFrame, word: str = "word") -> DataFrame:
    """Anti-join with the stop list. Spark broadcasts a list of ordinary size by its file size, so
    the filter runs in the same stage as tokenizing."""
    stop = stop_words.select(F.col("word").alias("_stop_word")).filter(F.col("_stop_word").isNotNull())
    return words.join(stop, words[word] == stop["_stop_word"], "left_anti")


def count_words(words: DataFrame, keys: Sequence[str], word: str = "word", n: str = "n") -> DataFrame:
    """Occurrences per group and word."""
    return words.groupBy(*keys, word).agg(F.count(F.lit(1)).alias(n))


def word_counts(
    df: DataFrame,
    keys: Sequence[str],
    tokens: Column,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """(rows with keys) -> *keys, word, n; stop words dropped before counting when given."""
    exploded = explode_words(df, keys, tokens)
    if stop_words is not None:
        exploded = drop_stop_words(exploded, stop_words)
    return count_words(exploded, keys)
