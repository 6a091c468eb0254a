"""Multinomial naive Bayes with add-one smoothing, fitted and applied with DataFrame operations.

For label c and word w of the vocabulary V:
log_prior(c) = ln(documents of c / all documents),
log_likelihood(c, w) = ln((occurrences of w in documents of c + 1) / (word occurrences in c + |V|)).

The model has one row per vocabulary word with the scores of all labels side by side, so applying it
costs one join row per document and word. Labels are a small set of classes; only they and their
totals come to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.counting import drop_stop_words
from tally.session import materialize


class Model(NamedTuple):
    words: DataFrame  # word, scores: one log-likelihood per label, in the order of ``priors``
    priors: dict  # label: log_prior
    label: str
    label_type: str


def label_counts(docs: DataFrame, label: str) -> DataFrame:
    """label, n_docs."""
    return docs.groupBy(label).agg(F.count(F.lit(1)).alias("n_docs"))


def fit_counts(counts: DataFrame, doc_counts: DataFrame, label: str) -> Model:
    """Fit from word counts (label, word, n) and document counts (label, n_docs)."""
    counts = materialize(counts.select(label, "word", "n"))
    words_per_label = counts.groupBy(label).agg(F.sum("n").alias("n_words"))
    labels = doc_counts.join(words_per_label, label, "left").na.fill(0, ["n_words"]).orderBy(label).collect()
    all_docs = sum(row["n_docs"] for row in labels)
    vocabulary = counts.agg(F.count_distinct("word")).first()[0]

    def log_likelihood(row) -> Column:
        occurrences = F.coalesce(F.sum(F.when(F.col(label) == row[label], F.col("n"))), F.lit(0))
        return F.ln((occurrences + 1) / (row["n_words"] + vocabulary))

    scores = F.array(*map(log_likelihood, labels)).cast("array<double>")
    priors = {row[label]: math.log(row["n_docs"] / all_docs) for row in labels}
    return Model(counts.groupBy("word").agg(scores.alias("scores")), priors, label, counts.schema[label].dataType.simpleString())


def likelihoods(model: Model) -> DataFrame:
    """label, word, log_prior, log_likelihood: one row per label and vocabulary word."""
    rows = [F.struct(F.lit(c), F.lit(prior), F.col("scores")[i]) for i, (c, prior) in enumerate(model.priors.items())]
    kind = f"array<struct<{model.label}:{model.label_type},log_prior:double,log_likelihood:double>>"
    return model.words.select("word", F.inline(F.array(*rows).cast(kind))).select(model.label, "word", "log_prior", "log_likelihood")


def doc_word_counts(docs: DataFrame, keys: Sequence[str], tokens: Column, stop_words: DataFrame) -> DataFrame:
    """*keys, word, m: occurrences of each word in each row of ``docs``, and one row with a NULL word per
    document, so that those without words are still there. Words are counted where the document is, by
    sorting its own, and not shuffled."""
    # A word begins where it differs from the one before it, and ends where the next one begins.
    begins = "filter(transform(_words, (w, i) -> if(w <=> get(_words, i - 1), null, i)), i -> i is not null)"
    counted = "transform(_begins, (at, i) -> struct(get(_words, at) as word, bigint(coalesce(get(_begins, i + 1), size(_words)) - at) as m))"
    sorted_words = docs.select(*keys, F.coalesce(F.array_sort(tokens), F.array().cast("array<string>")).alias("_words"))
    entries = sorted_words.withColumn("_begins", F.expr(begins)).select(
        *keys, F.inline(F.expr(f"concat({counted}, array(struct(string(null) as word, 1L as m)))"))
    )
    return drop_stop_words(entries, stop_words)


def predict_counts(per_doc: DataFrame, keys: Sequence[str], model: Model) -> DataFrame:
    """*keys, predicted: the label maximizing log_prior plus the summed log-likelihoods of the
    document's word occurrences (``per_doc`` as from ``doc_word_counts``); ties to the smaller label.
    A document without model words gets the label with the largest prior."""
    sums = [
        (F.coalesce(F.sum(F.col("m") * F.col("scores")[i]), F.lit(0.0)) + prior).alias(f"_s{i}")
        for i, prior in enumerate(model.priors.values())
    ]
    scored = per_doc.join(model.words, "word", "left").groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *sums)
    ranked = F.array(*[F.struct(F.col(f"_s{i}").alias("score"), F.lit(-c).alias("negative")) for i, c in enumerate(model.priors)])
    best = F.array_max(ranked.cast(f"array<struct<score:double,negative:{model.label_type}>>"))
    return scored.select(*keys, (-best["negative"]).alias("predicted"))
