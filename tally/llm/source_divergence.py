"""How far the sources of each language differ in their words, in exact whole numbers.

Term counts become smoothed shares p. Two sources differ by (p - q)^2 / (p + q), floored and summed
over all terms kept for their language. Most terms are missing from most sources, so the sum starts
from what two sources without any term would give and is then corrected for the terms they have.

The term counts are cut into parts by term, each an index from term to the sources that have it.
Within a part, one source after the other goes through its terms and adds the correction of every
source listed there to an array with a place for each. Only those sums leave the task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.operators.topk import top_k

PARTS_PER_BILLION = 1_000_000_000
# Counted terms that a task holds before it passes them on, and text bytes that it splits at once.
HELD_TERMS, SPLIT_BYTES = 300_000, 1_000_000
# Entries of the term index in one part, and source pairs of terms handled at once.
PART_ENTRIES, STEP = 2_000_000, 2_000_000

# ASCII letters become lower case, all other ASCII characters separate terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time."""
    text = text.translate(_LETTERS)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) -> rows (lang, source, term, n, docs). Each source has a row without a term."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    seen = set()

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            terms = list(n)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms, pa.binary()), "n": pa.array(n.values(), pa.int64()), "docs": pa.array([docs[t] for t in terms], pa.int64()),
            })
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
            key = (lang.as_py(), source.as_py())
            if key not in held:
                held[key] = (Counter(), Counter())
            if key not in seen:
                seen.add(key)
                held[key][0][None] = 0
            n, docs = held[key]
            before, distinct = len(n), set()
            for terms in split_terms(text.as_py()):
                n.update(terms)
                distinct.update(terms)
            docs.update(distinct)
            size += len(n) - before
            if size > HELD_TERMS:
                yield from flush()
                size = 0
    yield from flush()


def share(n: Column, total: Column, vocabulary: Column) -> Column:
    """1 + floor(10^9 (n + 2) / (total + 2 vocabulary)), exact for counts of any size."""
    scaled = F.lit(PARTS_PER_BILLION).cast("decimal(19,0)") * (n + 2).cast("decimal(19,0)")
    return F.call_function("div", scaled, (total + 2 * vocabulary).cast("decimal(19,0)")) + 1


def difference(p, q):
    """floor((p - q)^2 / (p + q)) of arrays of shares."""
    return (p - q) ** 2 // (p + q)


def peer_sums(source: np.ndarray, term: np.ndarray, p: np.ndarray, base: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(source g, an array with a place for each source h) from one part of the term index.

    Entries are (source, term, share), ``base`` has each source's share of a term that it lacks. The
    sum over g and h, in either order, is the terms' difference less what missing terms would give.
    """
    order = np.lexsort((source, term))
    source, term, p = source[order], term[order], p[order]
    last = np.searchsorted(term, term, side="right")
    by_source = np.argsort(source, kind="stable")
    edges = np.searchsorted(source[by_source], np.arange(len(base) + 1))
    for g in np.flatnonzero(np.diff(edges)).tolist():
        at = by_source[edges[g] : edges[g + 1]]
        # Against all sources as if they had none of its terms; equal shares count together.
        peers = -len(at) * difference(base[g], base)
        for value, times in zip(*np.unique(p[at], return_counts=True), strict=True):
            peers += times * difference(value, base)
        # Then what changes where later sources have the term as well.
        ends = np.cumsum(last[at] - at - 1)
        for lo, hi in _steps(ends):
            some = at[lo:hi]
            length = last[some] - some - 1
            other = np.repeat(some + 1 - (np.cumsum(length) - length), length) + np.arange(length.sum())
            h, mine, theirs = source[other], np.repeat(p[some], length), p[other]
            change = difference(mine, theirs) - difference(mine, base[h]) - difference(base[g], theirs) + difference(base[g], base[h])
            np.add.at(peers, h, change)
        yield g, peers


def _steps(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a list with the running sizes ``ends`` into ranges of about ``STEP`` in all."""
    lo = 0
    while lo < len(ends):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + STEP, side="right")))
        yield lo, hi
        lo = hi


def _accumulate(entries: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums for all pairs of a language's sources from one part of its terms."""
    sources = sources.sort_by("source")
    names, base = sources["source"].combine_chunks(), sources["base"].to_numpy()
    out = {"lang": [], "source": [], "item": [], "value": []}
    lang = sources["lang"][0].as_py()

    def add(g: int, peers: np.ndarray, others: np.ndarray) -> None:
        out["source"].append(pa.DictionaryArray.from_arrays(pa.array(np.full(len(others), g)), names).cast(pa.string()))
        out["item"].append(names.take(pa.array(others)))
        out["value"].append(peers[others])

    everyone = np.arange(len(base))
    if sources["part"][0].as_py() == 0:
        # Both without any term of the language.
        vocabulary = sources["vocabulary"][0].as_py()
        for g in range(len(base) - 1):
            add(g, vocabulary * difference(base[g], base) if vocabulary else np.zeros(len(base), np.int64), everyone[g + 1 :])
    if len(entries):
        number = pa.compute.index_in(entries["source"].combine_chunks(), names).to_numpy()
        term = entries["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        for g, peers in peer_sums(number.astype(np.int64), term, entries["p"].to_numpy(), base):
            add(g, peers, everyone[everyone != g])
    if not out["source"]:
        return pa.table({c: pa.array([], t) for c, t in (("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64()))})
    value = np.concatenate(out["value"])
    return pa.table({"lang": pa.array([lang] * len(value), pa.string()), "source": pa.chunked_array(out["source"]), "item": pa.chunked_array(out["item"]), "value": value})


def source_divergence(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """Compare the sources of each language: rows lang, source, part, item, value, rank.

    Part "pair" has every other source of the language as ``item`` and their difference as
    ``value``. Part "term" has the ``top`` terms that a source uses more than its language does,
    by the difference of their shares. Larger values rank first, equal ones by ``item``.

    Terms are runs of ASCII letters, in lower case, and non-ASCII characters. A language keeps those
    in at least ``min_docs`` of its documents. Missing texts, languages and sources count as empty
    ones, and a source without terms is compared like any other. Repeated rows count each time.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")
    named = docs.select(F.coalesce(lang_column, F.lit("")).alias("lang"), F.coalesce(source_column, F.lit("")).alias("source"), text)
    found = named.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    counts = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = stored(counts, "term_counts")

    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = stored(kept.where(F.col("docs") >= min_docs).drop("docs"), "kept_terms")
    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("vocabulary"))
    used = stored(counts.where("term is not null").join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "used_terms")
    sources = counts.where("term is null").select("lang", "source").join(
        used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("terms")), ["lang", "source"], "left"
    ).join(langs, "lang", "left").na.fill(0, ["total", "terms", "vocabulary", "lang_total"])
    base = F.when(F.col("vocabulary") > 0, share(F.lit(0), F.col("total"), F.col("vocabulary"))).otherwise(1)
    sources = stored(sources.withColumn("base", base), "sources")

    sized = used.join(sources, ["lang", "source"])
    p = share(F.col("n"), F.col("total"), F.col("vocabulary"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary"))
    larger = sized.select("lang", "source", F.col("term").cast("string").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    value = F.expr("(p - q) * (p - q) div (p + q)")
    terms = top_k(larger.select("lang", "source", F.lit("term").alias("part"), "item", value.alias("value")), ["lang", "source"], [F.desc("value"), F.asc("item")], top)

    # A language has as many parts as its entries fill.
    parts = sources.groupBy("lang").agg((F.sum("terms") / PART_ENTRIES + 1).cast("int").alias("parts"))
    entries = sized.select("lang", "source", "term", p.alias("p")).join(parts, "lang")
    entries = entries.select("lang", F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part"), "source", "term", "p")
    spread = sources.join(parts, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "source", "base", "vocabulary")
    sums = entries.groupBy("lang", "part").cogroup(spread.groupBy("lang", "part")).applyInArrow(_accumulate, "lang string, source string, item string, value long")
    both = sums.select("lang", F.explode(F.array(F.struct("source", "item", "value"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), "value"))).alias("x"))
    pairs = both.select("lang", "x.*").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.alias("rank")).union(terms)
