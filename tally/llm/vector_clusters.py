"""Centroid clustering of vectors with whole-number arithmetic, from dictionaries of subvectors.

Components become integers, so neighbouring dimensions take few different values together. Vectors
are stored in chunks; in a chunk each block of ``BLOCK`` dimensions has a dictionary of its distinct
subvectors and one code per vector. A round computes the distance of every dictionary entry to every
centroid once and adds up a vector's distances by its codes. Nothing is rounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tally.llm.storage import stored

BLOCK = 2
# Vectors in a chunk; codes then fit in 16 bits.
CHUNK = 1 << 16
SLICE = 1 << 12
# Larger components could overflow the sum of squares.
LARGEST = 1 << 27


def is_finite_vector(vector: str, dims: int) -> Column:
    """Whether an array has exactly ``dims`` components, none of them NULL, NaN or infinite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == dims) & ~bad, F.lit(False))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) for every component."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise OverflowError(f"components of {LARGEST // scale} or more in size are too large to cluster exactly")
    return scaled.astype(np.int64)


def encode_blocks(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct subvectors of each block of dimensions, and the code of every vector in each."""
    dictionaries, codes = [], []
    for first in range(0, vectors.shape[1], BLOCK):
        part = np.ascontiguousarray(vectors[:, first : first + BLOCK])
        entries, code = np.unique(part, axis=0, return_inverse=True) if part.shape[1] != 2 else _unique_pairs(part)
        dictionaries.append(entries)
        codes.append(code.ravel().astype(np.uint16))
    return dictionaries, np.stack(codes)


def _unique_pairs(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``np.unique`` of rows of two numbers, through one sortable number for each."""
    key, code = np.unique(part[:, 0] * (4 * LARGEST) + part[:, 1] + LARGEST, return_inverse=True)
    first = key // (4 * LARGEST)
    return np.stack([first, key - first * (4 * LARGEST) - LARGEST], 1), code


def nearest_centroids(dictionaries: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest centroid, squared distance) of every vector; equal distances go to the smaller number."""
    tables = []
    for b, entries in enumerate(dictionaries):
        part = centroids[:, b * BLOCK : (b + 1) * BLOCK]
        tables.append(((entries[:, None, :] - part[None, :, :]) ** 2).sum(2))
    n = codes.shape[1]
    cluster, distance = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for a in range(0, n, SLICE):
        total = tables[0][codes[0, a : a + SLICE]]
        for table, code in zip(tables[1:], codes[1:], strict=True):
            total += table[code[a : a + SLICE]]
        cluster[a : a + SLICE] = total.argmin(1)
        distance[a : a + SLICE] = total.min(1)
    return cluster, distance


def _encode(dims: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            dictionaries, codes = encode_blocks(np.concatenate(vectors))
            return pa.RecordBatch.from_pydict({
                "ids": pa.ListArray.from_arrays(pa.array([0, held], pa.int32()), pa.concat_arrays(ids)),
                "codes": pa.array([codes.tobytes()], pa.binary()),
                "entries": pa.array([np.concatenate([d.ravel() for d in dictionaries]).astype(np.int32).tobytes()], pa.binary()),
                "sizes": pa.array([np.array([len(d) for d in dictionaries], np.int32).tobytes()], pa.binary()),
            })

        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            done = 0
            while done < len(flat):
                take = min(CHUNK - held, len(flat) - done)
                ids.append(batch.column("id").slice(done, take))
                vectors.append(whole_numbers(flat[done : done + take], scale))
                done, held = done + take, held + take
                if held == CHUNK:
                    yield chunk()
                    ids, vectors, held = [], [], 0
        if held:
            yield chunk()

    return run


def _chunks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """(ids, dictionaries, codes) of each stored chunk."""
    widths = [min(BLOCK, dims - first) for first in range(0, dims, BLOCK)]
    for batch in batches:
        for i in range(batch.num_rows):
            entries = np.frombuffer(batch.column("entries")[i].as_py(), np.int32).astype(np.int64)
            sizes = np.frombuffer(batch.column("sizes")[i].as_py(), np.int32)
            edges = np.cumsum([0] + [s * w for s, w in zip(sizes, widths, strict=True)])
            dictionaries = [entries[a:b].reshape(-1, w) for a, b, w in zip(edges, edges[1:], widths)]
            codes = np.frombuffer(batch.column("codes")[i].as_py(), np.uint16).reshape(len(widths), -1)
            yield batch.column("ids")[i].values, dictionaries, codes


def _sums(dims: int, centroids: np.ndarray):
    """Per task, centroid and dimension: the number of its vectors and the sum of their components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, dictionaries, codes in _chunks(batches, dims):
            cluster, _ = nearest_centroids(dictionaries, codes, centroids)
            counts += np.bincount(cluster, minlength=k)
            for b, entries in enumerate(dictionaries):
                # How often each centroid's vectors have each entry, then the entries' sum.
                times = np.bincount(cluster.astype(np.int64) * len(entries) + codes[b], minlength=k * len(entries))
                sums[:, b * BLOCK : b * BLOCK + entries.shape[1]] += times.reshape(k, -1) @ entries
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(filled, dims).astype(np.int32),
            "dim": np.tile(np.arange(dims, dtype=np.int32), len(filled)),
            "n": np.repeat(counts[filled], dims),
            "total": sums[filled].ravel(),
        })

    return run


def _assignments(dims: int, centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, dictionaries, codes in _chunks(batches, dims):
            cluster, distance = nearest_centroids(dictionaries, codes, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", dims: int = 64, k: int = 40,
    rounds: int = 5, scale: int = 256, seed: int = 2,
) -> DataFrame:
    """One row per clustered vector: its id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Clustered are vectors of exactly ``dims`` finite components x, each taken as floor(``scale`` * x);
    other rows are left out. The first centroids are the ``k`` vectors with the smallest SHA-256 of
    "``seed``:id". In each of ``rounds`` rounds every vector goes to the nearest centroid by squared
    Euclidean distance, equal ones to the smaller number, and centroids move to the floored mean of
    their vectors; one without vectors stays. ``distance`` is to the last centroids, ``inertia`` its sum.

    Vectors without an id never start a centroid unless there are too few others. Repeated rows count
    each time. With fewer than ``k`` vectors there are as many centroids; without any, no rows.
    Components of ``LARGEST`` / ``scale`` or more in size raise an error. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = vectors.where(is_finite_vector(vector_column, dims)).select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    columns = [id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    kind = kept.schema["id"].dataType
    assigned = StructType([StructField("id", kind), *StructType.fromDDL("cluster int, distance long").fields])
    if not starts:
        none = spark.createDataFrame([], StructType([*assigned.fields, *StructType.fromDDL("a long, b long, c string").fields]))
        return none.toDF(*columns)
    centroids = whole_numbers(np.array([r.vector for r in starts]), scale)

    chunk = StructType.fromDDL("codes binary, entries binary, sizes binary")
    chunks = stored(kept.mapInArrow(_encode(dims, scale), StructType([StructField("ids", ArrayType(kind)), *chunk.fields])), "vector_chunks")
    for _ in range(rounds):
        sums = chunks.mapInArrow(_sums(dims, centroids), "cluster int, dim int, n long, total long")
        centroids = centroids.copy()
        for r in sums.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            centroids[r.cluster, r.dim] = r.total // r.n
    rows = stored(chunks.mapInArrow(_assignments(dims, centroids), assigned), "vector_assignments")
    inertia = {r.cluster: r.inertia for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return rows.select(
        F.col("id").alias(id_column), "cluster", "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digest).alias("centroid_sha256"),
    )
