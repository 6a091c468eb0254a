"""Removal of passages that repeat across documents, found as near-duplicate paragraphs.

Paragraphs are the lines of a text. Their word shingles get MinHash signatures in bands; paragraphs
that collide in a band are compared by exact Jaccard similarity, and connected paragraphs form a
cluster of which only the first stays. Passages that repeat inside longer lines, or with other line
breaks, are then cut out of what is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.llm.components import components
from tally.llm.repeated_passages import repeated_passages, without_passages
from tally.llm.similar_sets import exact_links, signatures
from tally.llm.storage import discard, stored, stored_by

ROWS_PER_BAND = 3
# Bytes of text in a bucket; documents are dealt out by row once and joined by row without a shuffle.
BUCKET_BYTES = 16_000_000


def bands_for(similarity: float, recall: float, rows: int = ROWS_PER_BAND) -> int:
    """Fewest bands of ``rows`` MinHash values in which two paragraphs of the given similarity
    collide at least once with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _repeated_lines(texts: DataFrame, k: int, percent: int, recall: float) -> DataFrame:
    """(row, id, text) -> (row, gone): the numbers of the lines that repeat an earlier one."""
    lines = F.split("text", "\n", -1)
    bands = bands_for(percent / 100, recall)
    signed = signatures(texts.select("row", "id", F.posexplode(lines).alias("pos", "text")), k, bands, ROWS_PER_BAND, lower=True)
    signed = stored(signed.where(F.col("n_words") >= k).select("row", "id", "pos", "node", "signature"), "paragraphs")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "pos")
    nodes = stored(signed.groupBy("node").agg(F.min(place).alias("first"), F.min("signature").alias("signature"), F.count("*").alias("n")), "distinct_paragraphs")

    def with_text(candidates: DataFrame) -> DataFrame:
        """Each text is looked up once for all of its lines that are candidates."""
        others = [c for c in candidates.columns]
        found = candidates.join(nodes.select("node", "first.row", "first.pos"), "node")
        found = found.groupBy("row").agg(F.collect_list(F.struct("pos", *others)).alias("wanted"))
        found = found.join(texts.select("row", lines.alias("lines")), "row")
        return found.select("lines", F.explode("wanted").alias("x")).select("x.*", F.expr("lines[x.pos]").alias("text")).drop("pos")

    links = exact_links(nodes.select("node", "signature"), with_text, bands, ROWS_PER_BAND, ROWS_PER_BAND, k, True, percent)
    # Only paragraphs with copies or links can repeat one another.
    linked = nodes.drop("signature").join(components(links), "node", "left").where("n > 1 or component is not null")
    linked = stored(linked.select("node", "first", F.coalesce("component", "node").alias("component")), "paragraph_clusters")
    first = linked.groupBy("component").agg(F.min("first").alias("stays"))
    stays = linked.join(first, "component").select("node", F.col("stays.row").alias("first_row"), F.col("stays.pos").alias("first_pos"))
    again = signed.select("row", "pos", "node").join(stays, "node").where("row <> first_row or pos <> first_pos")
    gone = stored(again.groupBy("row").agg(F.collect_set("pos").alias("gone")), "repeated_lines")
    discard(signed, nodes, linked)
    return gone


def drop_repeated_paragraphs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", k: int = 5, percent: int = 80, recall: float = 0.995
) -> DataFrame:
    """``docs`` with repeated paragraphs taken out of the text, plus n_paragraphs and n_removed.

    Two paragraphs repeat each other if their sets of ``k``-word shingles share at least ``percent``
    percent of their union; equal sets always do, others are found with probability ``recall`` or
    more. Of each cluster the paragraph in the document with the smallest id stays, the earliest
    one within it; documents without an id come last. Paragraphs with fewer than ``k`` words are
    left alone. After that, every sequence of 31 words that an earlier document also has is cut out of its
    lines; each cut counts as one more in n_removed. All other text keeps its order and line breaks. NULL
    texts stay NULL with zero paragraphs. Rows repeated with the same id count as separate documents.
    Columns of ``docs`` named n_paragraphs or n_removed are replaced.
    """
    # Any columns of the table travel in one struct, whose name can't clash with theirs.
    others = [c for c in docs.columns if c not in (text_column, "n_paragraphs", "n_removed")]
    quoted = lambda c: F.col("`" + c.replace("`", "``") + "`")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), quoted(id_column).alias("id"), quoted(text_column).alias("text"),
        F.struct(*[quoted(c) for c in others]).alias("others"),
    )
    size = docs.agg(F.sum(F.octet_length(quoted(text_column)))).first()[0] or 0
    rows = stored_by(rows, "numbered_documents", "row", int(size // BUCKET_BYTES) + 1)
    gone = _repeated_lines(rows.select("row", "id", "text"), k, percent, recall)
    lines = F.split("text", "\n", -1)
    left = rows.join(gone, "row", "left").withColumns({
        "n_paragraphs": F.coalesce(F.size(lines), F.lit(0)),
        "n_removed": F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")),
        "text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(
            F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("gone", i)), "\n")
        ),
    }).drop("gone")
    starts = repeated_passages(left.select("row", "id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, count = batch.column("text").to_pylist(), batch.column("n_removed").to_pylist()
            for i, first in enumerate(batch.column("starts").to_pylist()):
                if first:
                    text[i], n = without_passages(text[i], first)
                    count[i] += n
            columns = [batch.column("others"), pa.array(text, pa.string()), batch.column("n_paragraphs"), pa.array(count, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["others", "text", "n_paragraphs", "n_removed"])

    left = left.select("row", "others", "text", "n_paragraphs", "n_removed").join(starts, "row", "left").drop("row")
    result = left.mapInArrow(cut, StructType([left.schema[c] for c in ("others", "text", "n_paragraphs", "n_removed")]))
    result = stored(result, "documents_without_repeats")
    discard(rows, gone, starts)
    fields = [F.col("text").alias(c) if c == text_column else F.col("others")[c].alias(c) for c in docs.columns if c not in ("n_paragraphs", "n_removed")]
    return result.select(*fields, "n_paragraphs", "n_removed")
