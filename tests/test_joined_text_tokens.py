"""Token counts of joined group texts equal a brute-force join-and-split, also when a group's rows
span many tasks and texts are empty, blank or have no spaces."""

import random
from collections import Counter

import pytest

from tally.operators import joined_text_tokens
from tally.operators.joined_text_tokens import joined_text_token_counts

PY_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def brute_force(rows):
    groups = {}
    for g, order, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        groups.setdefault(g, []).append(text)
    out = Counter()
    for g, texts in groups.items():
        for token in ",".join(texts).strip(PY_WS).split(" "):
            out[(g, token)] += 1
    return out


def made_up_rows(seed, n):
    rng = random.Random(seed)
    pieces = ["a", "b", "c", "", " ", "  ", "\t", "\n", " ", "xy", "é"]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 6)))
        group = rng.choice(["g1", "g1", "g1", "g2", None])
        rows.append((group, f"{rng.randint(0, 10**6):07d}-{i}", text))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 7])
@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, partitions, seed):
    rows = made_up_rows(seed, 400)
    df = spark.createDataFrame(rows, "g string, o string, t string")
    got = Counter({(r.g, r.word): r.n for r in joined_text_token_counts(df, ["g"], ["o", "t"], "t", partitions).collect()})
    assert got == brute_force(rows)


def test_single_rows_and_fusion(spark):
    rows = [("x", "1", "good food"), ("x", "2", "good tea"), ("y", "1", "  solo  "), ("z", "1", "a"), ("z", "2", ""), ("z", "3", "b c")]
    df = spark.createDataFrame(rows, "g string, o string, t string")
    got = Counter({(r.g, r.word): r.n for r in joined_text_token_counts(df, ["g"], ["o", "t"], "t", 2).collect()})
    assert got == Counter({("x", "good"): 1, ("x", "food,good"): 1, ("x", "tea"): 1, ("y", "solo"): 1, ("z", "a,,b"): 1, ("z", "c"): 1})


def test_texts_stay_in_spark(spark, monkeypatch):
    """A task's texts and counts would all be held in the memory of its Python worker."""
    plans, store = [], joined_text_tokens.stored
    monkeypatch.setattr(joined_text_tokens, "stored", lambda df, name: plans.append(df) or store(df, name))
    df = spark.createDataFrame([("x", "1", "good food"), ("x", "2", "good tea")], "g string, o string, t string")
    plans.append(joined_text_tokens.joined_text_token_counts(df, ["g"], ["o", "t"], "t"))
    assert len(plans) == 2 and not any("InPandas" in p._jdf.queryExecution().executedPlan().toString() for p in plans)
