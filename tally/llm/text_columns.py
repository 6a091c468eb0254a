"""Apply a function on batches of texts to a DataFrame, with the other columns carried along."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.llm.text_hashing import text_batches


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_rows(docs: DataFrame) -> Column:
    """All columns in one struct, ``document``, whose fields can't clash with an operator's own columns."""
    return F.struct(*[column(c) for c in docs.columns]).alias("document")


# Takes encoded texts; returns the new columns, and the index of the text that each row belongs to
# or None if there is one row per text in order.
Compute = Callable[[list[bytes]], tuple[dict[str, Any], Any]]


def with_text_columns(texts: DataFrame, compute: Compute, new: str) -> DataFrame:
    """(text, ...) -> (..., new columns). ``new`` is their schema, all of the types that Arrow gives
    to the returned values. Other columns keep their values exactly, whatever their type."""
    others = [c for c in texts.columns if c != "text"]
    names = others + [field.split()[0] for field in new.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select(others)
            for first, raw in text_batches(batch.column("text").to_pylist()):
                columns, rows = compute(raw)
                part = kept.slice(first, len(raw))
                if rows is not None:
                    part = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns.values())], names)

    schema = StructType(texts.select(*others).schema.fields + StructType.fromDDL(new).fields)
    return texts.select(*others, "text").mapInArrow(run, schema)
