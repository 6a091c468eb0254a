"""Quality filter as an ordered list of readable rules, learned from labelled text statistics.

Sequential covering finds one rule at a time: a conjunction of thresholds is grown until it covers
few good texts, pruned on rows set aside, and the rows it covers are taken out before the next one.
The result is an ordinary Spark condition.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.label_sample import sample_labels
from tally.llm.text_columns import column, whole_rows
from tally.llm.text_statistics import ratios, text_statistics

# A condition is (feature, "<=" or ">", threshold); a rule is a list of them that must all hold.
Rule = list[tuple[str, str, float]]

MAX_ROWS = 20_000


def _holds(x: pd.DataFrame, rule: Rule) -> np.ndarray:
    out = np.ones(len(x), bool)
    for feature, sign, threshold in rule:
        out &= (x[feature] <= threshold if sign == "<=" else x[feature] > threshold).to_numpy()
    return out


def _grow(x: pd.DataFrame, bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the best information gain until only bad rows are covered."""
    rule, covered = [], np.ones(len(x), bool)
    while len(rule) < max_conditions and (~bad & covered).any():
        p, n = (bad & covered).sum(), (~bad & covered).sum()
        best, gain = None, 1e-9
        for feature in x.columns:
            values = x[feature].to_numpy()
            cuts = np.unique(values[bad & covered])
            if len(cuts) > 64:
                cuts = np.quantile(cuts, np.linspace(0, 1, 64))
            order = np.sort(values[bad & covered]), np.sort(values[~bad & covered])
            below = [np.searchsorted(v, cuts, side="right") for v in order]
            for sign, kept in (("<=", below), (">", [p - below[0], n - below[1]])):
                share = np.log2((kept[0] + 1e-9) / (kept[0] + kept[1] + 1e-9)) - np.log2(p / (p + n))
                i = int(np.argmax(kept[0] * share))
                if kept[0][i] * share[i] > gain:
                    best, gain = (feature, sign, float(cuts[i])), kept[0][i] * share[i]
        if best is None:
            break
        rule.append(best)
        covered = _holds(x, rule)
    return rule


def learn_rules(x: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.9, max_rules: int = 12, max_conditions: int = 4) -> list[Rule]:
    """Rules that cover the ``bad`` rows of ``x``, each at least ``min_precision`` pure on rows that
    it was not grown on. Rows must come in random order."""
    rules: list[Rule] = []
    while len(rules) < max_rules and bad.sum() >= 5:
        aside = np.arange(len(x)) % 3 == 0
        rule = _grow(x[~aside], bad[~aside], max_conditions)
        worth = []
        for size in range(1, len(rule) + 1):
            hit = _holds(x[aside], rule[:size])
            p, n = (hit & bad[aside]).sum(), (hit & ~bad[aside]).sum()
            worth.append(((p - n) / (p + n + 1), p / max(p + n, 1), size))
        if not worth or max(worth)[1] < min_precision:
            break
        rule = rule[: max(worth, key=lambda w: (w[0], -w[2]))[2]]
        rules.append(rule)
        left = ~_holds(x, rule)
        x, bad = x[left], bad[left]
    return rules


def rules_condition(rules: list[Rule]) -> Column:
    """The ordered rules as one conditional expression over the feature columns: true if kept."""
    out = F.lit(True)
    for rule in reversed(rules):
        held = reduce(Column.__and__, [F.col(f) <= t if sign == "<=" else F.col(f) > t for f, sign, t in rule])
        out = F.when(held, F.lit(False)).otherwise(out)
    return out


def _learned(texts: DataFrame, labels: DataFrame, max_rows: int) -> Column:
    """Whether the rules learned from labelled (id, text) keep a row of text statistics."""
    labels = labels.where("quality is not null").select(F.col("doc_id").alias("id"), "quality")
    known = text_statistics(texts.join(F.broadcast(sample_labels(labels, max_rows)), "id").select("id", "quality", "text"))
    known = known.select(F.xxhash64("id").alias("place"), "quality", *[c.alias(name) for name, c in ratios().items()]).toPandas()
    known = known.sort_values(list(known.columns), ignore_index=True)
    rules = learn_rules(known[list(ratios())], known["quality"].to_numpy() == 0)
    return rules_condition(rules)


def _judged(texts: DataFrame, kept_by_rules: Column) -> DataFrame:
    """(text, ...) -> (..., counts, ratios, base_failed, kept)."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_statistics(texts).withColumns(ratios()).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & kept_by_rules)


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_rows: int = MAX_ROWS) -> DataFrame:
    """One row per document: its id, the counts of its text, base_failed, kept.

    ``base_failed`` marks texts of under ten words or with over a fifth of their words in repeated
    runs. ``kept`` is false for those and for texts that a learned rule rejects. Rules are learned
    from (doc_id, quality) in ``labels``, 0 for a bad text, on about ``max_rows`` labelled documents at
    most; with no bad ones among them there are no rules. NULL and empty texts have zero words and
    fail. Repeated rows are judged alike; other columns are ignored.
    """
    texts = docs.select(column(id_column).alias("id"), column(text_column).alias("text"))
    return _judged(texts, _learned(texts, labels, max_rows)).drop(*ratios()).withColumnRenamed("id", id_column)


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_rows: int = MAX_ROWS) -> DataFrame:
    """The rows and columns of ``docs`` that ``judge_quality`` keeps, in one pass after learning."""
    texts = docs.select(column(id_column).alias("id"), column(text_column).alias("text"))
    judged = _judged(docs.select(whole_rows(docs), column(text_column).alias("text")), _learned(texts, labels, max_rows))
    return judged.where("kept").select("document.*")
