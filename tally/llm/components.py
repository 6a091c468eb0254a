"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import by_shuffle, discard, stored

# Links that a task merges at once before the first round.
MERGED = 1 << 18


def merged_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 linked by pairs (a, b): the smallest node that each one can reach."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        open_links = x != y
        if not open_links.any():
            return label
        a, b, x, y = a[open_links], b[open_links], x[open_links], y[open_links]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def merged_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the same nodes, at most one for each node and ``MERGED`` links. A task
    that finds many links passes on these instead, which saves rounds later."""

    def merged(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        ends = pa.chunked_array([*table["a"].chunks, *table["b"].chunks]).combine_chunks().dictionary_encode()
        code, names = ends.indices.to_numpy(), ends.dictionary
        label = merged_labels(code[: len(table)], code[len(table) :], len(names))
        tail = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([names.take(pa.array(tail)), names.take(pa.array(label[tail]))], ["a", "b"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= MERGED:
            yield merged(held)
            held, size = [], 0
    if size:
        yield merged(held)


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one head and no head has a head of its own."""
    ends = edges.select("node", F.lit(1).alias("tails"), F.lit(0).alias("heads")).union(
        edges.select("head", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("node").agg(F.sum("tails").alias("tails"), F.max("heads").alias("heads"))
    return ends.where("tails > 1 or tails = 1 and heads = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(a, b) -> (node, component): each linked node with the smallest node it can reach.

    Alternates large-star and small-star steps until only stars are left, about log(n) rounds. A
    node's neighbours are never gathered; each round is two aggregations and joins on narrow rows,
    stored so that a lost executor costs one round at most. NULL ends and self-links are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("head"))
    edges = stored(edges.distinct(), "links")
    while not _is_stars(edges):
        both = edges.union(edges.select("head", "node"))
        nearest = both.groupBy("node").agg(F.min("head").alias("least"))
        large = (
            both.join(by_shuffle(nearest), "node")
            .where("head > node")
            .select(F.col("head").alias("node"), F.least("node", "least").alias("head"))
            .distinct()
        )
        nearest = large.groupBy("node").agg(F.min("head").alias("least"))
        small = large.join(by_shuffle(nearest), "node").where("head > least").select(F.col("head").alias("node"), F.col("least").alias("head"))
        before, edges = edges, stored(small.union(nearest).distinct(), "links")
        discard(before)
    return edges.select("node", F.col("head").alias("component")).union(
        edges.select("head", "head").distinct()
    )
