"""Near-duplicate vectors by lattice hashing.

Several random projections take each vector to eight dimensions, where the nearest point of the E8
lattice names its cell. Similar vectors share a cell, or one is in a cell next to the other's: each
vector also stands in the neighbouring cells nearest to it. Vectors that meet are compared by cosine.

Where very many vectors are nearly the same, comparing all of them would take the square of their
number. So vectors that share their cells in the first two projections and lie within half the allowed
angle of their mean form a core: any two of them are similar, without a comparison. A core then
takes part as one vector with a radius, and its members are looked at only where the radius leaves
open whether another core or vector is similar to all of them or to none.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.llm.components import components
from tally.llm.storage import stored

# Two vectors with a cosine of 0.93 share a cell of one table with probability 0.79, unrelated ones
# with 0.003; four tables miss 2 such pairs in 1,000, and fewer of more similar ones.
TABLES, NEIGHBOURS, SCALE = 4, 4, 0.8
# Signs of random projections: vectors within the angle of a cosine of 0.93 differ in 15 on average.
SIGN_BITS = 128
# Fewest vectors worth a core, and most vectors compared at once.
CORE, BLOCK = 8, 2048
# Bounds on angles leave this much room for rounding.
MARGIN = 1e-7


def _shortest_points() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    pairs = [np.eye(8)[i] * s + np.eye(8)[j] * t for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


_NEXT = _shortest_points()
_MIX = np.random.default_rng(8).integers(1, 2**63, 9, dtype=np.uint64) | np.uint64(1)


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number point with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1) % 2)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: whole or half-odd coordinates with an even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def lattice_cells(unit: np.ndarray) -> np.ndarray:
    """(vectors, tables, 1 + neighbours): hashed names of each vector's own cell and those nearest to it."""
    projections = np.random.default_rng([8, unit.shape[1]]).standard_normal((TABLES, unit.shape[1], 8)) * SCALE
    out = np.zeros((len(unit), TABLES, 1 + NEIGHBOURS), np.uint64)
    for t, projection in enumerate(projections):
        x = unit @ projection
        own = lattice_point(x)
        near = np.argpartition((own - x) @ _NEXT.T, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        cells = np.concatenate([own[:, None], own[:, None] + _NEXT[near]], axis=1)
        out[:, t] = ((2 * cells).astype(np.int64).astype(np.uint64) * _MIX[:8]).sum(2) + np.uint64(t) * _MIX[8]
    out ^= out >> np.uint64(31)
    return out * _MIX[0]


def directions(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, unit vectors) for each length of vector in an array of lists."""
    start = column.offsets.to_numpy()
    size, flat = np.diff(start), column.values.to_numpy(zero_copy_only=False)
    for dims in np.unique(size).tolist():
        rows = np.flatnonzero(size == dims)
        vectors = flat[start[rows][:, None] + np.arange(dims)].astype(np.float64)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's home, cells and signs."""
    for batch in batches:
        home, signs = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, SIGN_BITS // 8), np.uint8)
        cells = np.zeros((batch.num_rows, TABLES * (1 + NEIGHBOURS)), np.int64)
        for rows, unit in directions(batch.column("vector")):
            found = lattice_cells(unit)
            home[rows] = (found[:, 0, 0] * _MIX[1] + found[:, 1, 0]).view(np.int64)
            cells[rows] = found.reshape(len(rows), -1).view(np.int64)
            planes = np.random.default_rng([9, unit.shape[1]]).standard_normal((unit.shape[1], SIGN_BITS))
            signs[rows] = np.packbits(unit @ planes > 0, axis=1)
        offsets = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1])
        new = [pa.array(home), pa.ListArray.from_arrays(offsets, pa.array(cells.ravel())), pa.array([s.tobytes() for s in signs], pa.binary())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "home", "cells", "signs"])


def _angle(a: str, b: str) -> Column:
    """Angle between two array columns; NULL or NaN if it has none."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda total, p: total + p)
    return F.acos(F.least(F.lit(1.0), F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))))


def _cores(placed: DataFrame, angle: float) -> tuple[DataFrame, DataFrame]:
    """Vectors close to the mean of their home: (node, core), and (core, center, radius, size).
    A core is named by its first vector."""
    home = ["label", "dims", "home"]
    dense = placed.groupBy(*home).agg(F.count("*").alias("n")).where(F.col("n") >= CORE)
    held = placed.join(dense, home, "left_semi").select("node", *home, "vector")
    means = held.select(*home, F.posexplode("vector").alias("pos", "x")).groupBy(*home, "pos").agg(F.avg("x").alias("x"))
    centers = means.groupBy(*home).agg(F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("center"))
    near = held.join(centers, home).select("node", *home, "center", _angle("vector", "center").alias("apart"))
    near = stored(near.where(F.col("apart") <= angle / 2 - MARGIN).drop("center"), "near_centers")
    cores = near.groupBy(*home).agg(F.min("node").alias("core"), F.max("apart").alias("radius"), F.count("*").alias("size")).where("size > 1")
    cores = stored(cores.join(centers, home), "vector_cores")
    return near.join(cores, home).select("node", "core"), cores.drop("home")


def _runs(meet: Callable[[pa.Table], tuple], names: list[str]):
    """Apply ``meet`` to the rows of one block after the other; rows come sorted by ``block``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rest = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            if rest is None or not len(rest):
                continue
            block = rest["block"].to_numpy()
            edges = np.append(np.flatnonzero(np.diff(block, prepend=~block[:1])), len(block))
            if batch is not None:
                edges = edges[:-1]
            found = [meet(rest.slice(a, b - a).combine_chunks()) for a, b in zip(edges.tolist(), edges[1:].tolist()) if b - a > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)
            rest = rest.slice(edges[-1])

    return run


def _may_be_similar(angle: float):
    """Pairs of a block whose signs allow a link. A core's signs are those of one of its vectors, up
    to ``angle`` away from its others."""
    share = np.minimum(np.array([1, 2, 3]) * angle / math.pi, 1)
    most = SIGN_BITS * share + 6 * np.sqrt(SIGN_BITS * share * (1 - share))

    def meet(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, core, share, other = (table[c].to_numpy() for c in ("node", "is_core", "share", "other"))
        signs = np.frombuffer(b"".join(table["signs"].to_pylist()), np.uint8).reshape(len(node), -1)
        signs = np.unpackbits(signs, axis=1).astype(np.float32) * 2 - 1
        a, b = [], []
        for first in range(0, len(node), BLOCK):
            s = slice(first, first + BLOCK)
            differ = (SIGN_BITS - signs[s] @ signs.T) / 2
            # Two shares of a cut cell meet in a block of their own, where each is not compared with itself.
            new = (share[s, None] == other[s, None]) | (share[s, None] != share[None, :])
            x, y = np.nonzero((differ <= most[core[s, None] + core[None, :]]) & new & (node[s, None] < node[None, :]))
            a.append(node[s][x])
            b.append(node[y])
        return np.concatenate(a), np.concatenate(b)

    return meet


def _candidates(standing: DataFrame, angle: float) -> DataFrame:
    """(label, dims, cell, node, is_core, signs) -> pairs (a, b) that share a cell.

    A cell with more than ``BLOCK`` rows is dealt out in shares, and each two shares meet in a task.
    """
    cell = ["label", "dims", "cell"]
    crowded = standing.groupBy(*cell).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    shares = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1))
    dealt = standing.join(crowded, cell, "left").withColumn("shares", shares).withColumn("share", F.pmod(F.xxhash64("node"), "shares"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    block = F.xxhash64(*cell, F.least("share", "other"), F.greatest("share", "other")).alias("block")
    dealt = dealt.select(block, "node", "is_core", "share", "other", "signs").repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(_runs(_may_be_similar(angle), ["a", "b"]), "a long, b long").distinct()


def _decide(cosine: float):
    """Whether the vectors that two names stand for are all similar (2), some may be (1) or none is (0)."""
    angle = math.acos(cosine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(batch.num_rows, np.int32)
            radius = batch.column("radius_a").to_numpy() + batch.column("radius_b").to_numpy()
            for (rows, a), (_, b) in zip(directions(batch.column("vector_a")), directions(batch.column("vector_b")), strict=True):
                dot, r = (a * b).sum(1), radius[rows]
                apart = np.arccos(np.clip(dot, -1, 1))
                bounds = np.where(apart + r <= angle - MARGIN, 2, np.where(apart - r > angle + MARGIN, 0, 1))
                similar[rows] = np.where(r > 0, bounds, 2 * (dot >= cosine))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar)], ["a", "b", "similar"])

    return run


def _member_links(pairs: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """For pairs (a, b, size_a, size_b) of cores or vectors: each member (node) with links to members
    of the other side, and their number n. Large cores are compared in shares."""

    def meet(table: pa.Table) -> tuple[np.ndarray, ...]:
        first = table["first"].to_numpy() > 0
        [(_, unit)] = directions(table["vector"].combine_chunks() if isinstance(table["vector"], pa.ChunkedArray) else table["vector"])
        similar = unit[first] @ unit[~first].T >= cosine
        n = np.zeros(len(first), np.int64)
        n[first], n[~first] = similar.sum(1), similar.sum(0)
        return tuple(table[c].to_numpy() for c in ("node", "a", "b")) + (n,)

    sides = []
    for own, other in (("a", "b"), ("b", "a")):
        shares = {s: F.ceil(F.col(f"size_{s}") / BLOCK) for s in (own, other)}
        rows = pairs.join(members.withColumnRenamed("name", own), own)
        rows = rows.withColumn(f"share_{own}", F.pmod(F.xxhash64("node"), shares[own]))
        rows = rows.withColumn(f"share_{other}", F.explode(F.sequence(F.lit(0).cast("long"), shares[other] - 1)))
        sides.append(rows.select(F.xxhash64("a", "b", "share_a", "share_b").alias("block"), "a", "b", "node", "vector", F.lit(int(own == "a")).alias("first")))
    dealt = sides[0].union(sides[1]).repartition("block").sortWithinPartitions("block")
    found = dealt.mapInArrow(_runs(meet, ["node", "a", "b", "n"]), "node long, a long, b long, n long")
    return found.where("n > 0")


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = 0.93
) -> DataFrame:
    """One row per vector: its id, n_links, component_id, kept.

    Vectors of the same label and length are linked if their cosine is ``cosine`` or more.
    ``n_links`` counts a vector's links, ``component_id`` is the smallest id reachable over links,
    and ``kept`` tells whether it is the vector's own. No pair below the threshold is linked; of
    those right at it about 2 in 1,000 are missed.

    Vectors without a label, NULL or empty ones, zero vectors and those with NULL or non-finite
    components are linked with nothing. Repeated rows are linked like other copies. NULL ids come
    after all others; a vector without an id is not kept in a group that has one. Other columns are
    ignored.
    """
    angle = math.acos(cosine)
    fine = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fine &= F.exists(vector_column, lambda x: x != 0) & F.col(label_column).isNotNull()
    rows = stored(vectors.select(
        F.monotonically_increasing_id().alias("node"), F.col(id_column).alias("id"), F.col(label_column).alias("label"),
        F.when(fine, F.col(vector_column)).alias("vector"),
    ), "numbered_vectors")
    placed = rows.where("vector is not null").select("node", "label", F.size("vector").alias("dims"), "vector")
    schema = StructType([*placed.schema.fields, *StructType.fromDDL("home long, cells array<long>, signs binary").fields])
    placed = stored(placed.mapInArrow(_place, schema), "placed_vectors")

    in_core, cores = _cores(placed, angle)
    in_core = stored(in_core, "core_members")
    # From here on a core's vectors go by its name, and all others by their own.
    members = placed.join(in_core, "node", "left").withColumn("name", F.coalesce("core", "node"))
    standing = members.select("label", "dims", F.explode("cells").alias("cell"), F.col("name").alias("node"), F.col("core").isNotNull().cast("int").alias("is_core"), "signs")
    standing = stored(standing.groupBy("label", "dims", "cell", "node", "is_core").agg(F.min("signs").alias("signs")), "vector_cells")

    alone = members.where("core is null").select("node", "label", "dims", F.col("vector").cast("array<double>").alias("vector"), F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("size"))
    named = stored(alone.union(cores.select("core", "label", "dims", "center", "radius", "size")), "named_vectors")
    side = lambda s: named.select(F.col("node").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in named.columns[1:]])
    pairs = _candidates(standing, angle).join(side("a"), "a").join(side("b"), "b").where("label_a = label_b and dims_a = dims_b")
    decided = pairs.select("a", "b", "vector_a", "vector_b", "radius_a", "radius_b").mapInArrow(_decide(cosine), "a long, b long, similar int")
    decided = stored(decided.where("similar > 0"), "similar_pairs")

    size = lambda s: named.select(F.col("node").alias(s), F.col("size").alias(f"size_{s}"))
    unclear = decided.where("similar = 1").select("a", "b").join(size("a"), "a").join(size("b"), "b")
    partly = stored(_member_links(unclear, members.select("name", "node", "vector"), cosine), "member_links")
    whole = decided.where("similar = 2").select("a", "b")
    of_name = whole.union(whole.select("b", "a")).join(size("b"), "b").groupBy(F.col("a").alias("name")).agg(F.sum("size_b").alias("whole"))
    of_node = partly.groupBy("node").agg(F.sum("n").alias("part"))
    groups = components(whole.union(partly.select("a", "b"))).withColumnRenamed("node", "name")
    linked = members.select("node", "name").join(size("name"), "name").join(of_name, "name", "left").join(of_node, "node", "left").join(groups, "name", "left")

    n_links = F.col("size_name") - 1 + F.coalesce("whole", F.lit(0)) + F.coalesce("part", F.lit(0))
    linked = rows.select("node", "id").join(linked.select("node", n_links.alias("n_links"), F.coalesce("component", "name").alias("component")), "node", "left")
    linked = stored(linked.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component")), "linked_vectors")
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    return linked.join(least, "component").select(
        F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
