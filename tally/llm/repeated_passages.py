"""Removal of word sequences that an earlier document has, wherever lines begin and end.

Every sequence of ``PASSAGE`` words that stands in several documents is found in two steps. Of all
windows of ``WINDOW`` words those with the smallest hash among ``SPREAD`` neighbours are compared first,
so two texts with such a sequence in common compare at least one window of it. Only around windows that
several texts have are all sequences of full length compared, and each word of one that an earlier
document has as well is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.llm.storage import discard, stored
from tally.llm.text_columns import with_text_columns
from tally.llm.text_hashing import encoded, shingles, split_words, text_batches

WINDOW, SPREAD = 16, 16
PASSAGE = WINDOW + SPREAD - 1


def chosen_windows(raw: list[bytes]) -> tuple[dict, np.ndarray]:
    """Hashes of the windows to compare, each once for a text, and the text of each."""
    doc, h = shingles(split_words(raw, lower=True), WINDOW)
    at = np.zeros(0, np.int64)
    if len(h) >= SPREAD:
        least = np.arange(len(h) - SPREAD + 1) + np.lib.stride_tricks.sliding_window_view(h, SPREAD).argmin(1)
        at = np.unique(least[doc[: len(least)] == doc[SPREAD - 1 :]])
    at = at[np.lexsort((h[at], doc[at]))]
    new = np.ones(len(at), bool)
    new[1:] = (doc[at[1:]] != doc[at[:-1]]) | (h[at[1:]] != h[at[:-1]])
    return {"window": h[at[new]].view(np.int64)}, doc[at[new]]


def passages_around(raw: list[bytes], windows: np.ndarray) -> tuple[dict, np.ndarray]:
    """All sequences of ``PASSAGE`` words that hold one of the ``windows``: first word and hash."""
    words = split_words(raw, lower=True)
    first, count = words.first_and_count()
    doc, h = shingles(words, WINDOW)
    # Texts shorter than a window have one shorter sequence there, which no text of full length has.
    n = np.where(count > 0, np.maximum(count - WINDOW + 1, 1), 0)
    found = np.flatnonzero(np.isin(h.view(np.int64), windows))
    word = found - (np.cumsum(n) - n)[doc[found]] + first[doc[found]]
    size = len(words.hash) + 1
    near = np.cumsum(np.bincount(np.maximum(word - SPREAD + 1, first[doc[found]]), minlength=size) - np.bincount(word + 1, minlength=size)) > 0
    doc, h = shingles(words, PASSAGE)
    n = np.where(count > 0, np.maximum(count - PASSAGE + 1, 1), 0)
    place = np.arange(len(h)) - np.repeat(np.cumsum(n) - n, n)
    kept = near[place + first[doc]] & (count[doc] >= PASSAGE)
    return {"start": place[kept].astype(np.int32), "passage": h[kept].view(np.int64)}, doc[kept]


def without_passages(text: str, starts: list[int]) -> tuple[str, int]:
    """The text without the sequences that begin at these words, and the number of cuts."""
    raw = encoded(text)
    words = split_words([raw], lower=True)
    n, starts = len(words.hash), np.array(starts)
    cover = np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + PASSAGE, minlength=n + 1)) > 0
    edges = np.flatnonzero(np.diff(cover, prepend=False, append=False)).reshape(-1, 2)
    parts, done = [], 0
    for a, b in edges.tolist():
        before = int(words.end[a - 1]) if a else 0
        start, end = int(words.start[a]), int(words.end[b - 1])
        after = int(words.start[b]) if b < n else len(raw)
        # Of the space on both sides one stays, that with a line break if there is any.
        if b == n or b"\n" in raw[end:after] and b"\n" not in raw[before:start]:
            start, after = before, end
        parts.append(raw[done:start])
        done = max(done, after)
    return b"".join([*parts, raw[done:]]).decode("utf-8", "surrogatepass"), len(edges)


def repeated_passages(texts: DataFrame) -> DataFrame:
    """(row, id, text) -> (row, starts): the first words of all sequences of ``PASSAGE`` words that
    also stand in a document with a smaller id; rows without an id come last, equal ids go by row.

    Case, spaces and line breaks do not matter. ``texts`` is read twice.
    """
    windows = stored(with_text_columns(texts.select("row", "text"), chosen_windows, "window long"), "word_windows")
    shared = windows.groupBy("window").agg(F.min("row").alias("least"), F.max("row").alias("most")).where("least < most").select("window")
    around = windows.join(shared, "window").groupBy("row").agg(F.collect_set("window").alias("windows"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw in text_batches(batch.column("text").to_pylist()):
                part = batch.slice(first, len(raw))
                columns, doc = passages_around(raw, part.column("windows").flatten().to_numpy())
                kept = part.select(["row", "id"]).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, columns.values())], ["row", "id", *columns])

    schema = StructType([texts.schema["row"], texts.schema["id"], *StructType.fromDDL("start int, passage long").fields])
    passages = stored(texts.join(around, "row").select("row", "id", "text", "windows").mapInArrow(expand, schema), "word_passages")
    first = passages.groupBy("passage").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.min("row").alias("least"), F.max("row").alias("most"))
    later = passages.join(first.where("least < most").select("passage", "first.row").withColumnRenamed("row", "first_row"), "passage").where("row <> first_row")
    found = stored(later.groupBy("row").agg(F.collect_set("start").alias("starts")), "repeated_passages")
    discard(windows, passages)
    return found
