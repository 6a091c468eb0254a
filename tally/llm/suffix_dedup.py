"""Exact removal of byte strings that already occur in an earlier document, by suffix sorting.

All documents can't be sorted in one piece. Every string of ``MATCH`` bytes holds one or more runs of
``GRAM`` bytes, and the run with the smallest hash names the part that the string belongs to. Equal
strings so meet in one part wherever they stand. Runs that occur in one document only are left out
at once, which is most of the text. Where a run is common, with ever different text around it, each
string's own hash names its part instead, so that no part grows with one phrase.

Within a part, suffixes are sorted in two stages: those smaller than their successor directly, the
others by scanning the buckets of first bytes, where each sorted suffix puts its predecessor in
place. Neighbours with a common prefix of ``MATCH`` bytes are equal strings.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import discard, stored
from tally.llm.text_hashing import encoded, slice_hasher
from tally.session import run_folder

MATCH, GRAM = 50, 24
BATCH_BYTES, PART_BYTES = 2_500_000, 2_000_000
LONGEST_PIECE = 128
# A run is common if, on average over this many batches, it has so many different pieces in each.
LOOK_BATCHES, COMMON = 8, 16
# Stands for a missing id.
LAST = 2**63 - 1
_VALUES = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)


class Pieces:
    """A batch's texts cut into pieces: runs of match positions with the same smallest hash.

    ``start`` and ``count`` give a piece's match positions in ``data``; its bytes reach ``MATCH`` - 1
    further. Strings whose smallest hash is among the sorted ``common`` ones are named by their own
    hash. Built from the same rows, two objects are equal.
    """

    def __init__(self, texts: pd.DataFrame, common: np.ndarray):
        self.texts = texts.sort_values("row", ignore_index=True)
        raw = [encoded(t) for t in self.texts["text"]]
        self.length = np.array([len(r) for r in raw], np.int64)
        self.text_end = np.cumsum(self.length)
        self.order = self.texts["id"].to_numpy()
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        n = len(self.data)
        self.hash_slices = slice_hasher(self.data, _VALUES)
        self.name = self.start = self.count = self.doc = np.zeros(0, np.int64)
        if n < MATCH:
            return
        at = np.arange(n - GRAM + 1)
        least = self.hash_slices(at, at + GRAM)
        span, width = MATCH - GRAM + 1, 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        doc = np.repeat(np.arange(len(raw)), self.length)[: len(least)]
        inside = at[: len(least)] + MATCH <= self.text_end[doc]

        def runs() -> tuple[np.ndarray, np.ndarray]:
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
            begin = np.flatnonzero(new)
            return begin, np.diff(np.append(begin, len(least)))

        begin, size = runs()
        if len(common):
            found = common[np.minimum(np.searchsorted(common, least[begin]), len(common) - 1)] == least[begin]
            alone = np.flatnonzero(np.repeat(found, size))
            least[alone] = self.hash_slices(alone, alone + MATCH)
            begin, size = runs()
        cuts = -(-size // LONGEST_PIECE)
        part = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        start = np.repeat(begin, cuts) + part * LONGEST_PIECE
        count = np.minimum(np.repeat(size, cuts) - part * LONGEST_PIECE, LONGEST_PIECE)
        count = np.minimum(count, self.text_end[doc[start]] - MATCH + 1 - start)
        kept = inside[start]
        self.start, self.count = start[kept], count[kept]
        self.name, self.doc = least[self.start], doc[self.start]

    def choose(self, repeated: pd.DataFrame, parts: int) -> None:
        """Keep only pieces whose name is listed, and find distinct ones: ``kind`` numbers each
        piece's bytes, ``first`` has one piece per kind and ``least`` the smallest id with it."""
        part, mark = split_name(self.name, parts)
        known = [np.uint64(p) << np.uint64(32) | np.frombuffer(m, np.uint32) for p, m in zip(repeated["part"], repeated["marks"], strict=True)]
        known = np.sort(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        key = part << np.uint64(32) | mark
        kept = np.zeros(len(key), bool)
        if len(known):
            kept = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
        self.start, self.count, self.doc, self.part = self.start[kept], self.count[kept], self.doc[kept], part[kept]
        text = self.hash_slices(self.start, self.start + self.count + MATCH - 1)
        order = np.lexsort((self.order[self.doc], text, self.part))
        new = np.ones(len(order), bool)
        new[1:] = text[order][1:] != text[order][:-1]
        self.first = order[new]
        self.kind = np.zeros(len(order), np.int64)
        self.kind[order] = np.cumsum(new) - 1
        self.least = self.order[self.doc[self.first]]


def split_name(name: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A name's part and a 32-bit mark that tells it from others of that part."""
    name = name.astype(np.uint64)
    return (name & np.uint64(0xFFFFFFFF)) % np.uint64(parts), name >> np.uint64(32)


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    at = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
    return data[at]


def suffix_order(data: np.ndarray, start: np.ndarray, end: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Match positions of the strings [start, end) in order of the ``MATCH`` bytes from there on.

    ``count`` is the number of match positions of each string. A string's end counts as smaller than
    any byte. Of the positions after the last match only those are sorted that others follow from.
    """
    n = len(data)
    owner_end = np.repeat(end.astype(np.int32), end - start)
    change = np.flatnonzero(np.append(data[1:] != data[:-1], True)).astype(np.int32) + 1
    turn = np.repeat(change, np.diff(change, prepend=0))
    smaller = (turn < owner_end) & (data[np.minimum(turn, n - 1)] > data)
    rises = np.flatnonzero(smaller)
    after = np.append(rises, n)[np.searchsorted(rises, start + count)]
    stop = np.minimum(after, end)
    used = np.zeros(n + 1, np.int32)
    np.add.at(used, start, 1)
    np.add.at(used, np.minimum(stop + 1, end), -1)
    used = np.cumsum(used)[:n] > 0
    direct = np.flatnonzero(smaller & used)
    padded = np.concatenate((data, np.zeros(MATCH, np.uint8)))
    keys = np.lib.stride_tricks.sliding_window_view(padded, MATCH)[direct]
    short = np.flatnonzero(owner_end[direct] - direct < MATCH)
    keys = np.concatenate((keys, np.ones((len(keys), 1), np.uint8)), axis=1)
    keys[short] *= np.arange(MATCH + 1) < (owner_end[direct[short]] - direct[short])[:, None]
    direct = direct[np.argsort(keys.view(f"S{MATCH + 1}").ravel(), kind="stable")]
    by_byte = np.searchsorted(data[direct[np.argsort(data[direct], kind="stable")]], np.arange(257))

    larger = ~smaller & used
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def place_before(sorted_positions: np.ndarray, byte: int) -> np.ndarray:
        """Put the larger predecessors into their buckets; return those of the same byte."""
        before = sorted_positions[sorted_positions > 0] - 1
        before = before[larger[before] & (owner_end[before] > before + 1)]
        first = data[before]
        order = np.argsort(first, kind="stable")
        edges = np.searchsorted(first[order], np.arange(257))
        for b in np.flatnonzero(np.diff(edges)).tolist():
            if b != byte:
                waiting[b].append(before[order[edges[b] : edges[b + 1]]])
        return before[first == byte] if byte >= 0 else before[:0]

    ends = np.flatnonzero(larger & (owner_end == np.arange(n) + 1))
    order = np.argsort(data[ends], kind="stable")
    for b, group in zip(*np.unique(data[ends], return_index=True), strict=True):
        waiting[b].append(ends[order][np.searchsorted(data[ends][order], b) : np.searchsorted(data[ends][order], b, side="right")])
    for byte in range(256):
        now = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(now):
            out.append(now)
            now = place_before(now, byte)
        now = direct[by_byte[byte] : by_byte[byte + 1]]
        out.append(now)
        place_before(now, byte)
    order = np.concatenate(out)
    is_match = np.zeros(n + 1, np.int32)
    np.add.at(is_match, start, 1)
    np.add.at(is_match, start + count, -1)
    return order[np.cumsum(is_match)[order] > 0]


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes, up to ``MATCH``, that each position has in common with the one before it in order."""
    views = np.lib.stride_tricks.sliding_window_view(data, MATCH)
    out = np.zeros(len(order), np.int64)
    for i in range(1, len(order), 100_000):
        a, b = order[i : i + 100_000], order[i - 1 : i - 1 + 100_000][: len(order[i : i + 100_000])]
        out[i : i + len(a)] = np.cumprod(views[a] == views[b], axis=1, dtype=np.uint8).sum(1)
    return out


def _first_owner(pieces: pd.DataFrame) -> pd.DataFrame:
    """For every match position of every piece of a part: the smallest id that has the same bytes."""
    pieces = pieces.sort_values("batch", ignore_index=True)
    data = np.frombuffer(b"".join(pieces["bytes"]), np.uint8)
    counts = [np.frombuffer(c, np.int64) for c in pieces["counts"]]
    count, owner = np.concatenate(counts), np.frombuffer(b"".join(pieces["owners"]), np.int64)
    end = np.cumsum(count + MATCH - 1)
    start = end - count - MATCH + 1
    order = suffix_order(data, start, end, count)
    string = np.searchsorted(end, order, side="right")
    group = np.flatnonzero(common_prefixes(data, order) < MATCH)
    least = np.minimum.reduceat(owner[string], group)
    found = np.zeros(len(data), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(group, len(order))))
    found = _gather(found, start, count)
    edges = np.cumsum([0] + [c.sum() for c in counts])
    return pieces[["batch", "part"]].assign(owners=[found[a:b].tobytes() for a, b in zip(edges, edges[1:])])


def common_runs(texts: DataFrame, batches: int) -> np.ndarray:
    """Sorted hashes of runs that stand in many different pieces, as (batch, row, id, text) show.

    Some batches are enough to find them, and a batch has room for few, so the list stays small at any
    size. It decides only where strings meet, not which are found.
    """
    looked = min(batches, LOOK_BATCHES)

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        pieces = Pieces(pdf, np.zeros(0, np.uint64))
        text = pieces.hash_slices(pieces.start, pieces.start + pieces.count + MATCH - 1)
        order = np.lexsort((text, pieces.name))
        name, text = pieces.name[order], text[order]
        new = np.ones(len(name), bool)
        new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
        name, n = np.unique(name[new], return_counts=True)
        return pd.DataFrame({"name": name[n > 1].astype(np.uint64).view(np.int64), "n": n[n > 1]})

    counts = texts.where(F.col("batch").isin(list(range(looked)))).groupBy("batch").applyInPandas(count, "name long, n long")
    found = counts.groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON * looked).toPandas()
    return np.sort(found["name"].to_numpy(np.int64).view(np.uint64))


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, n_spans and ``kept``, the bytes left over.

    Removed is every byte inside a string of 50 bytes that also starts in a document with a smaller
    id. Texts count as UTF-8; strings are judged on the texts as given and never span documents.
    Rows that share an id don't take bytes from each other. A document with a NULL id comes after all
    others. NULL, empty and short texts are left as they are, with zero bytes for NULL. What is left
    may start or end inside a character. Other columns are ignored. ``docs`` is read twice.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("id"), F.col(text_column).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, parts = int(total // BATCH_BYTES + 1), int(total // PART_BYTES + 1)
    # Bucketed by batch, so that the three passes over the texts need no shuffle of them.
    name = f"tally_texts_{uuid.uuid4().hex}"
    texts = texts.withColumn("row", F.monotonically_increasing_id()).withColumn("batch", F.pmod(F.xxhash64("id", "row"), F.lit(batches)).cast("int"))
    texts.repartition(batches, "batch").write.option("path", run_folder(spark, "texts")).bucketBy(batches, "batch").saveAsTable(name)
    table = spark.table(name)
    grouped = table.groupBy("batch")

    common = common_runs(table, batches)

    def names(pdf: pd.DataFrame) -> pd.DataFrame:
        """Marks of the names in a batch, those of several documents apart."""
        pieces = Pieces(pdf, common)
        part, mark = split_name(pieces.name, parts)
        order = np.lexsort((pieces.order[pieces.doc], part << np.uint64(32) | mark))
        key, owner = (part << np.uint64(32) | mark)[order], pieces.order[pieces.doc][order]
        begin = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
        last = np.append(begin[1:], len(key)) - 1
        key, many = key[begin], owner[begin] != owner[last]
        edges = np.searchsorted(key >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
        filled = np.flatnonzero(np.diff(edges))
        mark = key.astype(np.uint32)
        return pd.DataFrame({
            "batch": pdf["batch"].iloc[0],
            "part": filled,
            "marks": [mark[edges[p] : edges[p + 1]].tobytes() for p in filled],
            "many": [np.packbits(many[edges[p] : edges[p + 1]]).tobytes() for p in filled],
        })

    def repeated(pdf: pd.DataFrame) -> pd.DataFrame:
        """Of each batch's marks, those found in several documents anywhere. Batches without any are left
        out, as they get no pieces and so no owners: with many parts, most have few marks in each."""
        marks = [np.frombuffer(m, np.uint32) for m in pdf["marks"]]
        many = [np.unpackbits(np.frombuffer(m, np.uint8), count=len(k)) > 0 for m, k in zip(pdf["many"], marks, strict=True)]
        every = np.sort(np.concatenate(marks))
        shared = np.concatenate([every[1:][every[1:] == every[:-1]]] + [k[m] for k, m in zip(marks, many, strict=True)])
        shared = np.append(np.sort(shared), every[-1:] if not len(shared) else shared[:0])
        kept = [k[shared[np.minimum(np.searchsorted(shared, k), len(shared) - 1)] == k] for k in marks]
        return pdf[["batch", "part"]].assign(marks=[k.tobytes() for k in kept])[[len(k) > 0 for k in kept]]

    def cut(pdf: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        """The distinct pieces with repeated names, by part."""
        if not len(pdf):
            return pd.DataFrame({"batch": [], "part": [], "bytes": [], "counts": [], "owners": []})
        pieces = Pieces(pdf, common)
        pieces.choose(marks, parts)
        start, count = pieces.start[pieces.first], pieces.count[pieces.first]
        edges = np.searchsorted(pieces.part[pieces.first], np.arange(parts + 1, dtype=np.uint64))
        rows = []
        for p in np.flatnonzero(np.diff(edges)).tolist():
            s = slice(edges[p], edges[p + 1])
            held = _gather(pieces.data, start[s], count[s] + MATCH - 1)
            rows.append((pdf["batch"].iloc[0], p, held.tobytes(), count[s].tobytes(), pieces.least[s].tobytes()))
        return pd.DataFrame(rows, columns=["batch", "part", "bytes", "counts", "owners"])

    def remove(pdf: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        """Each text without the bytes that an earlier document has."""
        if not len(pdf):
            return pd.DataFrame({"id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []})
        pieces = Pieces(pdf, common)
        pieces.choose(marks, parts)
        count = pieces.count[pieces.first]
        owners = np.frombuffer(b"".join(marks.sort_values("part")["owners"]), np.int64)
        begin = (np.cumsum(count) - count)[pieces.kind]
        position = _gather(np.arange(len(pieces.data)), pieces.start, pieces.count)
        earliest = _gather(owners, begin, pieces.count)
        taken = position[earliest < np.repeat(pieces.order[pieces.doc], pieces.count)]
        cover = np.bincount(taken, minlength=len(pieces.data) + 1) - np.bincount(taken + MATCH, minlength=len(pieces.data) + 1)
        gone = np.cumsum(cover)[:-1] > 0
        first = pieces.text_end - pieces.length
        rows = []
        for a, b in zip(first.tolist(), pieces.text_end.tolist(), strict=True):
            g = gone[a:b]
            rows.append((b - a, int(g.sum()), int((g & ~np.append(False, g[:-1])).sum()) if b > a else 0, pieces.data[a:b][~g].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(id=pieces.texts["id"])[["id", "n_bytes", "n_removed", "n_spans", "kept"]]

    marks = grouped.applyInPandas(names, "batch int, part int, marks binary, many binary")
    marks = stored(marks.groupBy("part").applyInPandas(repeated, "batch int, part int, marks binary"), "repeated_names")
    pieces = grouped.cogroup(marks.groupBy("batch")).applyInPandas(cut, "batch int, part int, bytes binary, counts binary, owners binary")
    owners = pieces.groupBy("part").applyInPandas(_first_owner, "batch int, part int, owners binary")
    known = stored(marks.join(owners, ["batch", "part"], "left"), "first_owners")
    discard(marks)
    out = grouped.cogroup(known.groupBy("batch")).applyInPandas(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    spark.sql(f"DROP TABLE {name}")
    return out.select(F.nullif("id", F.lit(LAST)).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")
