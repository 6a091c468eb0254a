"""Toxicity categories from a chain of linear classifiers.

Each category has a logistic model over words; the probabilities of earlier categories are features
of the later ones. While learning, those come from models that did not see the text, so a later
model meets the same kind of values as it does on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.label_sample import sample_labels
from tally.llm.storage import stored
from tally.llm.text_columns import with_text_columns
from tally.llm.text_hashing import Words, split_words, text_keys

MAX_ROWS, WORDS_PER_CATEGORY, FOLDS = 20_000, 200, 5


def _distinct_words(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) for every distinct word of each text, without case and punctuation."""
    words: Words = split_words(raw, lower=True, punctuation=False)
    key = np.sort(text_keys(words.doc, words.hash))
    key = key[np.diff(key, prepend=~key[:1]) != 0]
    return (key >> np.uint64(48)).astype(np.int64), (key << np.uint64(16)).view(np.int64)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model, by Newton's method; the last one belongs to a constant feature."""
    x = np.column_stack([x, np.ones(len(x), np.float32)]).astype(np.float32)
    n, w = max(len(x), 1), np.zeros(x.shape[1], np.float32)

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, (1 - 2 * y) * (x @ w)).sum() / n + penalty / 2 * (w @ w))

    now = loss(w)
    for _ in range(steps):
        p = probability(x, w)
        slope = x.T @ (y - p) / n - penalty * w
        curve = (x.T * (p * (1 - p))) @ x / n + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope).astype(np.float32)
        while (then := loss(w + step)) > now and np.abs(step).max() > 1e-4:
            step /= 2
        w, before, now = w + step, now, then
        if before - now < 1e-7:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


@dataclass
class Chain:
    """Sorted word hashes and, per category in order, the weights of its model."""

    words: np.ndarray
    weights: list[np.ndarray]

    def features(self, doc: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        x = np.zeros((n, len(self.words)), np.float32)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            known = self.words[at] == word
            x[doc[known], at[known]] = 1
        return x

    def predict(self, x: np.ndarray) -> np.ndarray:
        """(texts, categories) probabilities, each model seeing the ones before it."""
        for w in self.weights:
            x = np.column_stack([x, probability(np.column_stack([x, np.ones(len(x))]), w)])
        return x[:, x.shape[1] - len(self.weights) :]


def learn_chain(x: np.ndarray, y: np.ndarray, words: np.ndarray, folds: int = FOLDS) -> Chain:
    """Fit one model per column of ``y``. Rows must come in random order."""
    weights = []
    fold = np.arange(len(x)) % folds
    for category in y.T:
        weights.append(fit_logistic(x, category))
        unseen = np.zeros(len(x), np.float32)
        for f in range(folds):
            held = fold == f
            w = fit_logistic(x[~held], category[~held])
            unseen[held] = probability(np.column_stack([x[held], np.ones(held.sum())]), w)
        x = np.column_stack([x, unseen])
    return Chain(words, weights)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, categories: dict[str, Column], id_column: str = "doc_id", text_column: str = "text", max_rows: int = MAX_ROWS
) -> DataFrame:
    """One row per document: its id, a probability per category (p_<name>) and flagged.

    ``categories`` say how to read each category, true or false, from a row of ``labels``; their
    order is the order of the chain. ``flagged`` is true if any probability is 0.5 or more. Models
    use the words that tell most about a category, found on about ``max_rows`` labelled documents
    at most, which they are also fitted on. Labels with a NULL category are left out. NULL and empty texts
    get the probabilities of a text without any of those words; without labels nothing is flagged.
    Repeated rows are scored alike; other columns are ignored.
    """
    names = list(categories)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col("doc_id").alias("id"), *[c.cast("int").alias(f"c{i}") for i, c in enumerate(categories.values())])
    known = sample_labels(known.dropna(), max_rows).dropDuplicates(["id"])
    targets = [f"c{i}" for i in range(len(names))]

    def spread(raw: list[bytes]) -> tuple[dict, np.ndarray]:
        doc, word = _distinct_words(raw)
        return {"word": word}, doc

    sample = stored(texts.join(F.broadcast(known), "id").dropDuplicates(["id"]), "labelled_texts")
    words = stored(with_text_columns(sample, spread, "word long"), "labelled_words")
    totals = sample.agg(F.count("*"), *[F.sum(c) for c in targets]).first()
    n = F.lit(totals[0] + 1.0)
    counts = words.groupBy("word").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in targets]).where("n >= 5")
    chosen: set[int] = set()
    for c, total in zip(targets, totals[1:], strict=True):
        expected = F.col("n") * float(total or 0) / n
        gain = F.pow(F.col(c) - expected, 2) / (expected * (1 - F.col("n") / n) + 1e-9)
        chosen.update(r.word for r in counts.orderBy(gain.desc(), "word").limit(WORDS_PER_CATEGORY).collect())
    vocabulary = np.array(sorted(chosen), np.int64)

    chain = Chain(vocabulary, [])
    held = words.where(F.col("word").isin([int(w) for w in vocabulary])).groupBy("id").agg(F.collect_list("word").alias("words"))
    rows = sample.select("id", *targets).join(held, "id", "left").orderBy(F.xxhash64("id"), "id").toPandas()
    if len(rows):
        found = [w if w is not None else [] for w in rows["words"]]
        doc = np.repeat(np.arange(len(rows)), [len(w) for w in found])
        x = chain.features(doc, np.concatenate([np.asarray(w, np.int64) for w in found]), len(rows))
        chain = learn_chain(x, rows[targets].to_numpy(np.float32), vocabulary)
    else:
        chain = Chain(vocabulary, [np.append(np.zeros(len(vocabulary) + i, np.float32), np.float32(-30)) for i in range(len(names))])

    def score(raw: list[bytes]) -> tuple[dict, None]:
        p = chain.predict(chain.features(*_distinct_words(raw), len(raw))).astype(float)
        return {f"p_{name}": np.ascontiguousarray(p[:, i]) for i, name in enumerate(names)}, None

    scored = with_text_columns(texts, score, ", ".join(f"p_{name} double" for name in names))
    return scored.withColumn("flagged", F.greatest(*[f"p_{name}" for name in names], F.lit(0.0)) >= 0.5).withColumnRenamed("id", id_column)
