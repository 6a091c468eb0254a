"""Exact links between texts whose sets of word shingles overlap, from sorted MinHash signatures.

A text's set is named by a 16-byte ``node``; texts with equal sets share it, so groups of copies
count once whatever their size. Each signature holds several orders of a few MinHash values. In each
order, neighbours that share a long enough prefix are candidates. Candidates form neighbourhoods,
and inside a neighbourhood sets are compared in full.

Few neighbourhoods are large. There, texts next to each other in some orders are compared first, which
joins near copies to one group at a cost that grows with their number. The signature of every text
outside of the largest group is then compared with all others of its neighbourhood, spread over tasks,
and texts are read only where two signatures agree as often as those of similar sets do.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import components, merged_labels, merged_links
from tally.llm.storage import by_shuffle, discard, stored
from tally.llm.text_columns import with_text_columns
from tally.llm.text_hashing import distinct_shingles, minhashes, set_keys, split_words, text_batches

# Texts compared with each other at once. Larger neighbourhoods are first cut into blocks along so
# many orders.
BLOCK, CUT_ORDERS = 256, 3
# Signatures compared with each other at once, in blocks of texts.
SIGNED_BLOCKS = 8


def signatures(texts: DataFrame, k: int, orders: int, depth: int, lower: bool) -> DataFrame:
    """(text, ...) -> (..., n_words, n_shingles, node, signature): the distinct ``k``-word shingles
    of each text. ``node`` and ``signature`` are NULL for texts without words."""

    def sign(raw: list[bytes]) -> tuple[dict, None]:
        words = split_words(raw, lower)
        doc, h = distinct_shingles(words, k)
        values = minhashes(doc, h, len(raw), orders * depth).astype(">u2")
        nodes = set_keys(doc, h, len(raw))
        return {
            "n_words": words.first_and_count()[1],
            "n_shingles": np.bincount(doc, minlength=len(raw)),
            "node": pa.array(nodes, pa.binary()),
            "signature": pa.array([v.tobytes() if n else None for v, n in zip(values, nodes, strict=True)], pa.binary()),
        }, None

    return with_text_columns(texts, sign, "n_words long, n_shingles long, node binary, signature binary")


def in_order(signed: DataFrame, orders: int, depth: int) -> DataFrame:
    """(node, signature) -> one row per order with its part of the signature as ``prefix``."""
    size = 2 * depth
    return signed.select("*", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("order")).withColumn(
        "prefix", F.substring("signature", F.col("order") * size + 1, F.lit(size))
    ).drop("signature")


def neighbour_links(signed: DataFrame, orders: int, depth: int, shared: int) -> DataFrame:
    """(node, signature) -> candidate links (a, b) between neighbours of an order whose common
    prefix holds at least ``shared`` MinHash values.

    Orders are cut into ranges of equal size, so a region with very many near copies is spread
    over tasks. The first and last row of each range also link to a name for their region, which
    joins the parts of a region that was cut.
    """
    size = 2 * shared

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None

        def edge(row) -> pd.DataFrame:
            return pd.DataFrame({"a": [row.node], "b": [b"region" + bytes([row.order]) + row.prefix[:size]]})

        for pdf in batches:
            if not len(pdf):
                continue
            if last is None:
                yield edge(pdf.iloc[0])
            else:
                pdf = pd.concat([last, pdf], ignore_index=True)
            last = pdf.iloc[-1:]
            key = np.array([p[:size] for p in pdf["prefix"]], object)
            same = (key[1:] == key[:-1]) & (pdf["order"].to_numpy()[1:] == pdf["order"].to_numpy()[:-1])
            node = pdf["node"].to_numpy()
            yield pd.DataFrame({"a": node[1:][same], "b": node[:-1][same]})
        if last is not None:
            yield edge(last.iloc[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])
        yield from merged_links(pa.RecordBatch.from_pandas(links, schema, preserve_index=False) for links in link(b.to_pandas() for b in batches))

    rows = in_order(signed, orders, depth).select("order", "prefix", "node")
    return rows.repartitionByRange("order", "prefix").sortWithinPartitions("order", "prefix").mapInArrow(run, "a binary, b binary")


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted rows into blocks of at most ``BLOCK``, each cut where neighbours share least: the
    denser a region, the longer the prefix that its blocks share."""
    rest = None

    def blocks(pdf: pd.DataFrame, end: bool) -> tuple[list[pd.DataFrame], pd.DataFrame]:
        out = []
        group = pdf["component"].ne(pdf["component"].shift()) | pdf["order"].ne(pdf["order"].shift())
        values = np.frombuffer(b"".join(pdf["prefix"]), ">u2").reshape(len(pdf), -1)
        common = np.ones(len(pdf), int)
        common[1:] += np.cumprod(values[1:] == values[:-1], axis=1).sum(1)
        common[group.to_numpy()] = 0
        at = 0
        while len(pdf) - at > (0 if end else 2 * BLOCK):
            window = common[at + 1 : at + BLOCK + 1]
            new = np.flatnonzero(window == 0)
            if len(new):
                to = at + 1 + new[0]
            elif len(pdf) - at <= BLOCK:
                to = len(pdf)
            else:
                to = at + 1 + BLOCK // 2 + int(np.argmin(window[BLOCK // 2 :]))
            part = pdf.iloc[at:to]
            if len(part) > 1:
                name = part["component"].iloc[0] + bytes([part["order"].iloc[0]]) + part["node"].iloc[0]
                out.append(pd.DataFrame({"block": [name] * len(part), "node": part["node"].to_numpy()}))
            at = to
        return out, pdf.iloc[at:]

    for pdf in batches:
        out, rest = blocks(pdf if rest is None else pd.concat([rest, pdf], ignore_index=True), False)
        yield from out
    if rest is not None and len(rest):
        yield from blocks(rest.reset_index(drop=True), True)[0]


def common_shingles(doc: np.ndarray, h: np.ndarray, n: int, others: int) -> np.ndarray:
    """(others, n - others) numbers of shingles that each of the first texts has in common with each
    of the rest; (n, n) between all texts if ``others`` is 0."""
    order = np.argsort(h, kind="stable")
    doc, h = doc[order], h[order]
    column = np.cumsum(np.diff(h, prepend=~h[:1]) != 0) - 1
    often = np.bincount(column) > 1
    keep = often[column]
    doc, column = doc[keep], (np.cumsum(often) - 1)[column[keep]]
    common = np.zeros((others or n, n - others), np.float32)
    step = 4096
    for first in range(0, int(often.sum()), step):
        a, b = np.searchsorted(column, [first, first + step])
        held = np.zeros((n, step), np.float32)
        held[doc[a:b], column[a:b] - first] = 1
        common += held[: others or n] @ held[others:].T
    return common.astype(np.int64)


def links_in_block(doc: np.ndarray, h: np.ndarray, n: int, percent: int) -> np.ndarray:
    """For texts 0 to n-1 with sorted distinct shingles: the first text each one is joined to by a
    chain of links. Two texts are linked if 100 * common >= percent * united shingles."""
    size, common = np.bincount(doc, minlength=n), common_shingles(doc, h, n, 0)
    a, b = np.nonzero((100 * common >= percent * (size[:, None] + size[None, :] - common)) & (size > 0))
    return merged_labels(a, b, n)


def links_across(doc: np.ndarray, h: np.ndarray, n: int, others: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of one of the first ``others`` texts and one of the rest."""
    size, common = np.bincount(doc, minlength=n), common_shingles(doc, h, n, others)
    a, b = np.nonzero((100 * common >= percent * (size[:others, None] + size[None, others:] - common)) & (common > 0))
    return a, b + others


def least_agreement(values: int, percent: int, missed: float = 1e-6) -> int:
    """How many of ``values`` MinHash values two sets share at least if they have ``percent`` percent of
    their union in common; with probability ``missed`` at most it is fewer."""
    p, below = percent / 100, 0.0
    for n in range(values):
        below += math.comb(values, n) * p**n * (1 - p) ** (values - n)
        if below > missed:
            return n
    return values


def agreeing(a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """(len(a), len(b)): whether two signatures have ``least`` or more values in common."""
    common = np.zeros((len(a), len(b)), np.uint16)
    for x, y in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T), strict=True):
        common += x[:, None] == y[None, :]
    return common >= least


def exact_links(signed: DataFrame, with_text: Callable[[DataFrame], DataFrame], orders: int, depth: int, shared: int, k: int, lower: bool, percent: int) -> DataFrame:
    """Links (a, b) that join exactly the nodes connected by pairs of similar sets.

    ``signed`` has one row per node, with its signature; ``with_text`` adds the column ``text`` to
    the candidates, rows with a column ``node``. All pairs of a neighbourhood are compared, at least by
    their signatures, or known to be joined already. Where many texts stay apart although they are
    neighbours, as pages with a common template may, only the work on signatures grows with the square
    of their number.
    """
    least = least_agreement(orders * depth, percent)
    kept = ["component", "share", "rest_share", "node", "joined", "is_rest"]

    def sets(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = [distinct_shingles(split_words(raw, lower), k) + (first,) for first, raw in text_batches(pdf["text"])]
        return np.concatenate([d + first for d, _, first in found]), np.concatenate([h for _, h, _ in found])

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["block", "node"], ignore_index=True)
        block, node = pdf["block"].to_numpy(), pdf["node"].to_numpy()
        doc, h = sets(pdf)
        edges = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist() + [len(pdf)]
        a, b = [], []
        for lo, hi in zip(edges, edges[1:]):
            if hi - lo > 1:
                i, j = np.searchsorted(doc, [lo, hi])
                label = links_in_block(doc[i:j] - lo, h[i:j], hi - lo, percent)
                tail = np.flatnonzero(label != np.arange(hi - lo))
                a.append(node[lo + tail])
                b.append(node[lo + label[tail]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": [], "b": []})

    def likely(pdf: pd.DataFrame) -> pd.DataFrame:
        """Of a share of the texts outside of the largest group and a share of all texts, those that may
        have a link to another group, in blocks of texts to compare."""
        pdf = pdf.sort_values(["joined", "node"], ignore_index=True)
        rest, every = (pdf[pdf["is_rest"] == r].reset_index(drop=True) for r in (True, False))
        if not len(rest) or not len(every):
            return pdf[kept][:0].assign(block=0)
        values = [np.frombuffer(b"".join(side["signature"]), ">u2").reshape(len(side), -1).astype(np.uint16) for side in (rest, every)]
        group = np.unique(np.concatenate((rest["joined"], every["joined"])), return_inverse=True)[1]
        i, j = np.nonzero(agreeing(*values, least))
        apart = group[i] != group[len(rest) + j]
        i, j = i[apart], j[apart]
        block = i // BLOCK * SIGNED_BLOCKS * 8 + j // BLOCK
        found = []
        for side, at in ((rest, i), (every, j)):
            b, at = np.unique(np.stack((block, at)), axis=1)
            found.append(side[kept].iloc[at].assign(block=b))
        return pd.concat(found)

    def compare_rest(pdf: pd.DataFrame) -> pd.DataFrame:
        """Links between a share of the texts outside of the largest group and a share of all texts, one
        for each text and group."""
        pdf = pdf.sort_values("is_rest", ascending=False, ignore_index=True)
        others = int(pdf["is_rest"].sum())
        if others in (0, len(pdf)):
            return pd.DataFrame({"a": [], "b": []})
        i, j = links_across(*sets(pdf), len(pdf), others, percent)
        links = pd.DataFrame({"a": pdf["node"].to_numpy()[i], "b": pdf["joined"].to_numpy()[j]})
        return links.drop_duplicates()

    near = by_shuffle(components(neighbour_links(signed, orders, depth, shared))).join(signed, "node")
    near = stored(near.select("node", "component", "signature"), "neighbourhoods")
    sizes = near.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
    total = sizes.where(F.col("n") <= BLOCK).agg(F.sum("n")).first()[0] or 0
    packs = max(1, total // BLOCK)
    small = near.join(sizes.where(F.col("n") <= BLOCK), "component").select(
        F.col("component").alias("block"), "node", F.pmod(F.xxhash64("component"), F.lit(packs)).cast("string").alias("pack")
    )
    large = stored(near.join(sizes.where(F.col("n") > BLOCK), "component"), "large_neighbourhoods")
    rows = in_order(large, min(CUT_ORDERS, orders), depth).select("component", "order", "prefix", "node")
    rows = rows.repartitionByRange("component", "order", "prefix").sortWithinPartitions("component", "order", "prefix", "node")
    cut = rows.mapInPandas(_cut, "block binary, node binary").select("block", "node", F.hex("block").alias("pack"))
    links = with_text(small.union(cut)).select("pack", "block", "node", "text").groupBy("pack").applyInPandas(compare, "a binary, b binary")
    links = stored(links, "near_links")

    joined = components(links.join(large.select(F.col("node").alias("a")), "a", "left_semi"))
    grouped = large.select("component", "node", "n", "signature").join(by_shuffle(joined.withColumnRenamed("component", "joined")), "node", "left")
    grouped = stored(grouped.withColumn("joined", F.coalesce("joined", "node")), "joined_neighbourhoods")
    largest = grouped.groupBy("component", "joined").agg(F.count("*").alias("size")).groupBy("component").agg(
        F.max_by("joined", F.struct("size", "joined")).alias("largest"), (F.sum("size") - F.max("size")).alias("n_rest")
    )
    width = BLOCK * SIGNED_BLOCKS
    every = grouped.join(largest.where("n_rest > 0"), "component").withColumns({
        "shares": F.ceil(F.col("n") / width), "rest_shares": F.ceil(F.col("n_rest") / width), "spread": F.abs(F.xxhash64("node") % 2**40),
    })
    rest = every.where("joined <> largest").withColumns({"rest_share": F.expr("spread % rest_shares"), "share": F.expr("explode(sequence(0, shares - 1))")})
    every = every.withColumns({"share": F.expr("spread % shares"), "rest_share": F.expr("explode(sequence(0, rest_shares - 1))")})
    columns = ["component", "share", "rest_share", "node", "joined", "signature"]
    meeting = rest.select(*columns, F.lit(True).alias("is_rest")).union(every.select(*columns, F.lit(False)))
    meeting = meeting.groupBy("component", "share", "rest_share").applyInPandas(
        likely, "component binary, share long, rest_share long, node binary, joined binary, is_rest boolean, block long"
    )
    meeting = stored(meeting, "likely_links")
    more = with_text(by_shuffle(meeting)).select(*meeting.columns, "text").groupBy("component", "share", "rest_share", "block").applyInPandas(compare_rest, "a binary, b binary")
    links = links.union(stored(more, "rest_links"))
    discard(near, large, grouped, meeting)
    return links
