"""Find documents that contain benchmark items, word for word or paraphrased.

Benchmark items and documents are cut into short overlapping passages with TF-IDF weights. A
randomised singular value decomposition over both gives latent coordinates. Every passage of every
document is compared with the items' passages by cosine; what is close enough is checked by the
longest common subsequence of words, and looser matches also by the item's answer. Items shorter than
a passage are also looked up by their rarest words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.llm.text_columns import whole_rows, with_text_columns
from tally.llm.text_hashing import Words, encoded, split_words, text_batches, text_keys

WINDOW, DOC_STEP, ITEM_STEP = 12, 6, 3
LATENT, EXTRA, ROUNDS = 96, 16, 2
COSINE = 0.6
BUCKETS = 1 << 16
# Rows of the decomposition's matrix that are summed over all tasks in one group.
BLOCK_ROWS = 256
# Texts multiplied at once, small enough for the processor's cache, and words of a term added at once.
FIT_BYTES, LINE = 250_000, 16
# Items searched for in one pass: about 50 MB of coordinates at most in each task.
ITEMS_PER_PASS = 10_000
COPY_SHARE, PARAPHRASE_SHARE, ANSWER_WORDS = 0.8, 0.55, 5
# Items from this many words up to a window are also searched by their rarest words.
SHORTEST = 5


def _words(raw: list[bytes]) -> Words:
    return split_words(raw, lower=True, punctuation=False)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of those with a word in each of ``BUCKETS`` hash buckets."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = np.zeros(BUCKETS + 1, np.int64), 0
        for pdf in batches:
            for _, raw in text_batches(pdf["text"]):
                words = _words(raw)
                bucket = (words.hash >> np.uint64(48)) << np.uint64(48)
                key = np.sort(text_keys(words.doc, bucket))
                key = key[np.diff(key, prepend=~key[:1]) != 0]
                held[:BUCKETS] += np.bincount(((key >> np.uint64(32)) & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
                held[BUCKETS] += len(raw)
        yield pd.DataFrame({"bucket": np.flatnonzero(held), "n": held[held > 0]})

    found = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(BUCKETS + 1, np.int64)
    held[found["bucket"]] = found["n"]
    return int(held[BUCKETS]), held[:BUCKETS]


@dataclass
class Passages:
    """Windows of words over a batch; ``own`` is the part of a window's weight on known terms."""

    doc: np.ndarray
    first: np.ndarray
    length: np.ndarray
    own: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def vectors(self, chosen: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Coordinates of the chosen windows: the sum of their terms' rows in ``basis``, whose last row
        stands for all other words."""
        place = np.arange(WINDOW)
        term = self.term[np.minimum(self.first[chosen, None] + place, len(self.term) - 1)]
        return row_sums(basis, np.where((place < self.length[chosen, None]) & (term >= 0), term, len(basis) - 1))


def row_sums(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """One sum of ``rows`` for each row of ``numbers``."""
    out = np.take(rows, numbers[:, 0], axis=0, mode="clip")
    held = np.empty_like(out)
    for j in range(1, numbers.shape[1]):
        out += np.take(rows, numbers[:, j], axis=0, mode="clip", out=held)
    return out


def exact_cosine(a: Passages, i: np.ndarray, b: Passages, j: np.ndarray) -> np.ndarray:
    """TF-IDF cosine of window i[n] of ``a`` with window j[n] of ``b``, each word counted once."""
    place = np.arange(WINDOW)

    def slots(p: Passages, of: np.ndarray, missing: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(p.first[of, None] + place, len(p.term) - 1)
        inside = place < p.length[of, None]
        term = np.where(inside & (p.term[at] >= 0), p.term[at], missing)
        return term, np.where(inside, p.weight[at], 0) ** 2

    term, square = slots(a, i, -1)
    other, other_square = slots(b, j, -2)
    shared = (square * (term[:, :, None] == other[:, None, :]).any(2)).sum(1)
    return shared / np.sqrt(square.sum(1) * other_square.sum(1) + 1e-9)


def passages(words: Words, terms: np.ndarray, idf: np.ndarray, step: int) -> Passages:
    """Windows of ``WINDOW`` words every ``step`` words and at each text's end; a shorter text is one
    window. ``terms`` are the sorted hashes of the known words."""
    first, count = words.first_and_count()
    n = np.where(count > 0, np.maximum(-(-(count - WINDOW) // step), 0) + 1, 0)
    doc = np.repeat(np.arange(words.n_docs), n)
    at = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * step
    at = np.minimum(at, np.maximum(count[doc] - WINDOW, 0))
    length = np.minimum(count[doc], WINDOW)
    at = at + first[doc]
    place = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    term = np.where(terms[place] == words.hash, place, -1)
    weight = idf[(words.hash >> np.uint64(48)).astype(np.int64)]
    square = np.concatenate(([0], np.cumsum(weight.astype(float) ** 2)))
    known = np.concatenate(([0], np.cumsum(np.where(term >= 0, weight.astype(float) ** 2, 0))))
    own = (known[at + length] - known[at]) / np.maximum(square[at + length] - square[at], 1e-9)
    return Passages(doc, at, length, own, term, weight)


def term_products(words: Words, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The passages' word counts, transposed, times the counts, times ``rows`` (one row per term and one
    of zeros).

    Passages are two neighbouring blocks of ``DOC_STEP`` words; a text's first and last block also
    stand alone. So a word of block k meets blocks k - 1, k (twice) and k + 1.
    """
    first, count = words.first_and_count()
    place = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    blocks = -(-count // DOC_STEP) + 1
    begin = np.cumsum(blocks) - blocks
    slots = np.full(blocks.sum() * DOC_STEP, len(terms), np.int64)
    slots[(begin * DOC_STEP - first)[words.doc] + np.arange(len(place))] = np.where(terms[place] == words.hash, place, len(terms))
    block = row_sums(rows, slots.reshape(-1, DOC_STEP))
    met = np.zeros((len(block) + 1, block.shape[1]), np.float32)
    met[:-1] = 2 * block
    met[:-2] += block[1:]
    met[1:-1] += block[:-1]
    # Each term's words in lines of ``LINE``, filled up with the last row of ``met``, which is zero.
    used = np.flatnonzero(slots < len(terms))
    used = used[np.argsort(slots[used].astype(np.min_scalar_type(len(terms))), kind="stable")]
    n = np.bincount(slots[used], minlength=len(terms))
    lines = -(-n // LINE)
    begin = np.cumsum(lines) - lines
    numbers = np.full(lines.sum() * LINE, len(block), np.int64)
    numbers[np.repeat(begin * LINE - np.cumsum(n) + n, n) + np.arange(len(used))] = used // DOC_STEP
    out, found = np.zeros((len(terms), rows.shape[1]), np.float32), np.flatnonzero(n)
    if len(found):
        out[found] = np.add.reduceat(row_sums(met, numbers.reshape(-1, LINE)), begin[found])
    return out


def latent_basis(texts: DataFrame, items: list[bytes], terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, one row per term, each divided
    by its singular value so that frequent words do not make all passages look alike. Rows are
    multiplied by the terms' weights; a row of zeros for other words follows.

    Randomised: a random start is multiplied by the matrix and its transpose in the tasks, which
    send their sums in blocks of rows, and made orthogonal on the driver, ``ROUNDS`` times.
    """
    width = min(LATENT + EXTRA, len(terms))
    weight = idf[(terms >> np.uint64(48)).astype(np.int64), None]
    q = np.linalg.qr(np.random.default_rng(5).standard_normal((len(terms), width)))[0].astype(np.float32)

    def weighted(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([rows * weight, np.zeros((1, rows.shape[1]))]).astype(np.float32)

    for _ in range(ROUNDS):

        def multiply(batches: Iterator[pd.DataFrame], rows: np.ndarray = weighted(q)) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(terms), width), np.float32)
            for pdf in batches:
                for _, raw in text_batches(pdf["text"], FIT_BYTES):
                    total += term_products(_words(raw), terms, rows)
            blocks = range(0, len(total), BLOCK_ROWS)
            yield pd.DataFrame({"part": list(blocks), "total": [total[i : i + BLOCK_ROWS].tobytes() for i in blocks]})

        def add(pdf: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(t, np.float32) for t in pdf["total"])
            return pd.DataFrame({"part": pdf["part"].iloc[:1], "total": [total.tobytes()]})

        parts = texts.select("text").mapInPandas(multiply, "part int, total binary").groupBy("part").applyInPandas(add, "part int, total binary").collect()
        total = term_products(_words(items), terms, weighted(q))
        for p in parts:
            total[p.part : p.part + BLOCK_ROWS] += np.frombuffer(p.total, np.float32).reshape(-1, width)
        total *= weight
        q, _ = np.linalg.qr(total)
    u, squares, _ = np.linalg.svd(q.T @ total)
    return weighted((q @ u / np.sqrt(squares + 1e-9))[:, :LATENT])


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one machine word per 64 elements of ``a``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & where.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def holds_item(item: list[int], answer: list[int], region: list[int]) -> float:
    """Share of the item's words found in order in the region, or 0 if that is no match: a copy has
    most of them; a paraphrase has more than half and the whole answer."""
    share = common_subsequence(item, region) / len(item)
    if share >= COPY_SHARE or share >= PARAPHRASE_SHARE and common_subsequence(answer, region) == len(answer):
        return share
    return 0.0


def slack_of(size: int) -> int:
    """Words by which a match of an item of ``size`` words may be longer at either end."""
    return 3 + size // 5


def least_common(size: int) -> int:
    """Fewest words of an item of ``size`` words that a match has."""
    return int(np.ceil(PARAPHRASE_SHARE * size - 1e-9))


def rare_places(item: list[int], idf: np.ndarray) -> list[int]:
    """Places of the item's rarest words, so many that every match has one of them."""
    rare_first = sorted(range(len(item)), key=lambda i: -idf[item[i] >> 48])
    return rare_first[: len(item) - least_common(len(item)) + 1]


def places_of_item(item: list[int], places: list[int], slack: int, hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where in ``hashes`` the item may start: one of the words at ``places`` stands where it should,
    and enough of the others are near. ``order`` sorts ``hashes``."""
    wanted = np.array(item, np.uint64)
    lows = []
    for i in places:
        a = np.searchsorted(hashes, wanted[i], sorter=order)
        b = np.searchsorted(hashes, wanted[i], "right", sorter=order)
        lows.append(order[a:b] - i)
    low = np.unique(np.concatenate(lows))
    near = np.arange(-slack, len(item) + slack)
    found = [low[:0]]
    for part in np.array_split(low, len(low) // 10_000 + 1):
        region = hashes[np.clip(part[:, None] + near, 0, len(hashes) - 1)]
        common = sum((region == w).any(1).astype(int) for w in wanted)
        found.append(part[common >= least_common(len(item))])
    return np.concatenate(found)


def _search(texts: DataFrame, items: pd.DataFrame, n_docs: int, frequencies: np.ndarray) -> DataFrame:
    idf = np.log((n_docs + 1) / (frequencies + 1)).astype(np.float32) + 0.05
    raw = [encoded(t) for t in items["text"]]
    item_words = _words(raw)
    starts, counts = item_words.first_and_count()
    numbers = [item_words.hash[s : s + c].tolist() for s, c in zip(starts, counts, strict=True)]
    answers = [
        _words([encoded(a)]).hash.tolist() if isinstance(a, str) else words[-ANSWER_WORDS:]
        for a, words in zip(items["answer"], numbers, strict=True)
    ]
    ids, terms = items["item_id"].to_numpy(), np.unique(item_words.hash)
    basis = latent_basis(texts, raw, terms, idf)
    wanted = passages(item_words, terms, idf, ITEM_STEP)
    offset = wanted.first - starts[wanted.doc]
    target = wanted.vectors(np.arange(len(wanted.doc)), basis)
    target /= np.maximum(np.linalg.norm(target, axis=1, keepdims=True), 1e-9)
    item_of = wanted.doc
    # The words around an item shorter than a window can hide it there, so it is searched by its words.
    short = [(i, rare_places(numbers[i], idf)) for i in np.flatnonzero((counts >= SHORTEST) & (counts < WINDOW)).tolist()]

    def search(raw: list[bytes]) -> tuple[dict, list[int]]:
        words = _words(raw)
        found = passages(words, terms, idf, DOC_STEP)
        first, count = words.first_and_count()
        # A window's TF-IDF cosine with any item is at most the root of this share.
        chosen = np.flatnonzero(found.own >= COSINE**2)
        best: dict[tuple[int, int], float] = {}

        def judge(doc: int, item: int, low: int) -> None:
            """Look for the item around the word ``low`` of a text."""
            if best.get((doc, item), 0) >= COPY_SHARE:
                return
            size = len(numbers[item])
            slack = slack_of(size)
            region = words.hash[max(first[doc], low - slack) : max(0, min(first[doc] + count[doc], low + size + slack))].tolist()
            share = holds_item(numbers[item], answers[item], region)
            if share > best.get((doc, item), 0):
                best[doc, item] = share

        for part in np.array_split(chosen, len(chosen) // 2000 + 1):
            x = found.vectors(part, basis)
            x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
            cosine = x @ target.T
            near = np.flatnonzero(cosine.max(1) >= COSINE)
            i, j = np.nonzero(cosine[near] >= COSINE)
            i = part[near[i]]
            close = exact_cosine(found, i, wanted, j) >= COSINE
            for i, j in zip(i[close].tolist(), j[close].tolist(), strict=True):
                judge(int(found.doc[i]), int(item_of[j]), int(found.first[i]) - int(offset[j]))
        order = np.argsort(words.hash, kind="stable") if short else None
        for item, places in short if len(words.hash) else []:
            size = len(numbers[item])
            for low in places_of_item(numbers[item], places, slack_of(size), words.hash, order).tolist():
                # Near a text's edge the item may start in the text before or end in the next one.
                for doc in np.unique(words.doc[np.clip([low, low + size - 1], 0, len(words.hash) - 1)]).tolist():
                    judge(doc, item, low)
        found = {"item_id": ids[[item for _, item in best]], "share": np.array(list(best.values()), float)}
        return found, [doc for doc, _ in best]

    return with_text_columns(texts, search, "item_id long, share double")


def _matches(texts: DataFrame, benchmark: DataFrame, answer_column: str | None) -> DataFrame:
    answer = F.col(answer_column) if answer_column else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).where(F.col("text").rlike("[^\\s\\p{Punct}]"))
    n_docs, frequencies = document_frequencies(texts)
    passes = -(-items.count() // ITEMS_PER_PASS)
    out = texts.drop("text").withColumns({"item_id": F.lit(0).cast("long"), "share": F.lit(0.0)}).where("false")
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).orderBy("item_id", "text").toPandas()
        if len(part):
            found = _search(texts, part, n_docs, frequencies)
            out = found if passes == 1 else out.unionByName(found)
    return out


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", answer_column: str | None = None
) -> DataFrame:
    """One row per document and benchmark item that it holds: the document's id, item_id, share.

    ``share`` is the part of the item's words found in order at one place of the document. An item
    counts as held if it is 0.8 or more, or 0.55 or more and the whole answer is there too; without
    an ``answer_column`` an item's last five words are its answer. Case and ASCII punctuation do not
    matter. Items of under five words can be missed inside longer texts. NULL and empty texts match
    nothing, nor do items without words; an empty benchmark gives no rows. Repeated rows repeat
    their matches, except that copies of an item with the same id may each give a row.
    """
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    return _matches(texts, benchmark, answer_column).withColumnRenamed("_id", id_column)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", answer_column: str | None = None) -> DataFrame:
    """The rows and columns of ``docs`` whose text holds no benchmark item."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), whole_rows(docs)), "numbered_documents")
    texts = rows.select("row", F.col("document").getField(text_column).alias("text"))
    found = stored(_matches(texts, benchmark, answer_column).select("row").distinct(), "contaminated_rows")
    return rows.join(found, "row", "left_anti").select("document.*")
