"""Quality scores from a Bradley-Terry model of preferences between documents.

Each pair of a good and a bad labelled text is a preference. Logistic loss on the difference of
their features gives one weight per feature; a text's strength is the weighted sum.

All labelled texts are learned from, and all pairs of them. In each step Spark sums the features of
texts with nearly the same strength; pairs of such groups stand for the pairs of their texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.llm.text_statistics import ratios, text_statistics

THRESHOLD = 0.7
# Strengths up to this far from the mean are told apart, in so many groups for each unit.
REACH, GROUPS = 16, 32


def minimum(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], n: int, steps: int = 25) -> np.ndarray:
    """Where ``loss``, which also returns its gradient, is about least (BFGS from zero)."""
    w, inverse = np.zeros(n), np.eye(n)
    value, slope = loss(w)
    for _ in range(steps):
        if np.abs(slope).max() < 1e-3:
            break
        step = -inverse @ slope
        new_value, new_slope = loss(w + step)
        while new_value > value + 1e-4 * (slope @ step) and np.abs(step).max() > 1e-4:
            step = step / 4
            new_value, new_slope = loss(w + step)
        turn = new_slope - slope
        if step @ turn > 1e-12:
            left = np.eye(n) - np.outer(step, turn) / (step @ turn)
            inverse = left @ inverse @ left.T + np.outer(step, step) / (step @ turn)
        w, value, slope = w + step, new_value, new_slope
    return w


def pair_loss(good: np.ndarray, bad: np.ndarray, w: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a bad text, and its gradient. Rows are groups of
    texts: their number, then the sums of their features."""
    (n, x), (m, y) = ((side[:, 0] / side[:, 0].sum(), side[:, 1:] / side[:, :1]) for side in (good, bad))
    ahead = (x @ w)[:, None] - (y @ w)[None, :]
    lost = n[:, None] * m[None, :] / (1 + np.exp(np.clip(ahead, -500, 500)))
    value = n @ np.logaddexp(0, -ahead) @ m + penalty / 2 * w @ w
    return float(value), lost.sum(0) @ y - lost.sum(1) @ x + penalty * w


def weighted_sum(names: list[str], w: np.ndarray) -> Column:
    return reduce(add, [F.col(name) * float(v) for name, v in zip(names, w, strict=True)])


def learn_strengths(known: DataFrame, names: list[str], mean: np.ndarray, scale: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of the features ``names`` that rank good rows of ``known`` above bad ones."""

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        strength = weighted_sum(names, w / scale) - float(mean @ (w / scale))
        group = F.floor(F.greatest(F.lit(-REACH), F.least(F.lit(REACH), strength)) * GROUPS)
        sums = known.groupBy("good", group.alias("group")).agg(F.count("*").cast("double"), *[F.sum(name) for name in names])
        rows = np.array([tuple(r) for r in sums.collect()], float)
        rows[:, 3:] = (rows[:, 3:] - rows[:, 2:3] * mean) / scale
        return pair_loss(rows[rows[:, 0] == 1, 2:], rows[rows[:, 0] == 0, 2:], w, penalty)

    return minimum(loss, len(names)) / scale


def features() -> dict[str, Column]:
    """Text ratios and their square roots, which tell small shares apart."""
    plain = ratios()
    return plain | {f"root_{name}": F.sqrt(column) for name, column in plain.items()}


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, score (0 to 1) and predicted (1 if score >= 0.7, else 0).

    Learns from (doc_id, quality) in ``labels``, on all labelled documents. The score reaches 0.7 at
    the quantile of strengths below which the share of bad labels lies, so as many labelled texts
    pass as are labelled good. NULL and empty texts are scored by their zero counts. If only one
    label occurs, every text gets the same score, on that label's side. Rows repeated in ``docs`` are
    scored alike; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = list(features())
    counted = stored(text_statistics(texts), "text_statistics").select("id", *[c.alias(name) for name, c in features().items()])
    labels = labels.where("quality is not null").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).cast("int").alias("good"))
    known = stored(counted.join(labels.distinct(), "id").distinct(), "labelled_statistics")
    n, share, *moments = known.agg(F.count("*"), F.avg("good"), *[f(name) for f in (F.avg, F.stddev_pop) for name in names]).first()
    w, cut, spread = np.zeros(len(names)), 0.0, 1.0
    if n and 0 < share < 1:
        mean, deviation = np.array(moments, float).reshape(2, -1)
        w = learn_strengths(known, names, mean, deviation + 1e-6)
        strength = weighted_sum(names, w)
        below, deviation = known.agg(F.percentile_approx(strength, 1 - share, 100_000), F.stddev_pop(strength)).first()
        above = known.where(strength > below).agg(F.min(strength)).first()[0]
        cut, spread = (below + (below if above is None else above)) / 2, deviation + 1e-6
    centre = np.log(THRESHOLD / (1 - THRESHOLD)) + (-2.0 if n and share == 0 else 0.0)
    score = 1 / (1 + F.exp(-((weighted_sum(names, w) - cut) * 2 / spread + float(centre))))
    return counted.select(F.col("id").alias(id_column), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
