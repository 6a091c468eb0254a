"""Near-duplicate documents by an LSH forest over word shingles.

Each document's set of shingles gets several short MinHash signatures. Sorting the documents by one
of them puts similar documents side by side, and the common prefix of neighbours tells how similar
they are likely to be. Neighbours with a long enough common prefix are candidates; where a region is
dense, longer prefixes part it into blocks. Candidates are compared on their full sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import components
from tally.llm.similar_sets import exact_links, signatures
from tally.llm.storage import by_shuffle, discard, stored

# Two documents that share 80% of their shingles agree in the first 3 values of an order with
# probability 0.51, so 16 orders miss them once in 100,000 pairs.
ORDERS, DEPTH, SHARED = 16, 6, 3


def _grouped(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """(row, id, text) -> (row, id, n_shingles, component_id, first)."""
    signed = stored(signatures(texts, k, ORDERS, DEPTH, lower=True), "signatures")
    nodes = stored(
        signed.where("node is not null").groupBy("node").agg(F.min("row").alias("row"), F.min("signature").alias("signature")),
        "distinct_sets",
    )
    links = exact_links(
        nodes.drop("row"),
        lambda candidates: candidates.join(nodes.drop("signature"), "node").join(texts.select("row", "text"), "row"),
        ORDERS, DEPTH, SHARED, k, True, percent,
    )
    joined = signed.join(by_shuffle(components(links)), "node", "left").withColumn(
        "component", F.coalesce("component", "node", F.encode(F.concat(F.lit("row "), "row"), "utf-8"))
    ).select("row", "id", "n_shingles", "component")
    joined = stored(joined, "grouped_documents")
    first = joined.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least"))
    groups = joined.join(by_shuffle(first), "component").select(
        "row", "id", "n_shingles", F.col("least.id").alias("component_id"), (F.col("row") == F.col("least.row")).alias("first")
    )
    groups = stored(groups, "document_groups")
    discard(signed, nodes, joined)
    return groups


def _numbered(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(row, id, text, others): all columns of ``docs`` but the text travel in one struct."""
    quoted = lambda c: F.col("`" + c.replace("`", "``") + "`")
    others = F.struct(*[quoted(c) for c in docs.columns if c != text_column])
    return docs.select(F.monotonically_increasing_id().alias("row"), quoted(id_column).alias("id"), quoted(text_column).alias("text"), others.alias("others"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, n_shingles, component_id, kept.

    Documents are linked when their sets of ``k``-word shingles share at least ``percent`` percent
    of their union; letters A-Z count as lower case. ``component_id`` is the smallest id reachable
    over links and ``kept`` tells whether it is the document's own. A document with fewer than ``k``
    words has its whole sequence as one shingle. One without words, or with a NULL text, has none
    and is linked with nothing. NULL ids come after all others; a document without an id is not kept
    in a group that has one. Repeated rows are copies. Other columns are ignored.
    """
    rows = stored(_numbered(docs.select(id_column, text_column), id_column, text_column).drop("others"), "numbered_documents")
    groups = _grouped(rows, k, percent)
    discard(rows)
    kept = F.col("id").eqNullSafe(F.col("component_id"))
    return groups.select(F.col("id").alias(id_column), "n_shingles", "component_id", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id, of
    repeated rows only one. All columns are kept."""
    rows = stored(_numbered(docs, id_column, text_column), "numbered_documents")
    groups = _grouped(rows.select("row", "id", "text"), k, percent)
    kept = stored(rows.join(by_shuffle(groups.where("first").select("row")), "row", "left_semi").select("others", "text"), "distinct_documents")
    discard(rows, groups)
    return kept.select(*[F.col("text").alias(c) if c == text_column else F.col("others")[c].alias(c) for c in docs.columns])
