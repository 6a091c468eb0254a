"""Vector deduplication and clustering, and source differences, against brute force on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tally.llm import vector_dedup
from tally.llm.source_divergence import source_divergence
from tally.llm.vector_clusters import cluster_vectors
from tally.llm.vector_dedup import lattice_point, near_duplicate_vectors

ODD = [
    (None, None, 1), (1, None, 1), (2, [], 1), (3, [0.0] * 8, 1), (4, [1.0, None], 1), (5, [float("nan")] * 3, 1),
    (6, [1.0] * 8, None), (7, [float("inf")] * 2, 2), (8, [1.0, 2.0], 1), (9, [2.0, 4.0], 1), (9, [2.0, 4.0], 2),
]
SCHEMA = "vec_id long, embedding array<float>, label int, node string, a int"


def made_up_vectors() -> list[tuple]:
    """Groups around random directions, from equal vectors to some at the edge of being similar."""
    rng = np.random.default_rng(3)
    rows = list(ODD)
    for group, (size, noise) in enumerate([(60, 0.06), (60, 0.15), (40, 0.3), (40, 0.0), (150, 0.18)]):
        center = rng.standard_normal(64)
        for i in range(size):
            vector = (center + noise * rng.standard_normal(64)).astype(np.float32).tolist()
            rows.append((None if i == 5 else 1000 - len(rows), vector, group % 3))
    return rows + rows[-4:]


def linked_vectors(rows: list[tuple], cosine: float) -> list[tuple]:
    same, links, group = defaultdict(list), [0] * len(rows), list(range(len(rows)))
    for i, (_, vector, label) in enumerate(rows):
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            same[label, len(vector)].append(i)
    for members in same.values():
        unit = np.array([rows[i][1] for i in members], float)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= cosine, 1))):
            i, j = members[a], members[b]
            links[i] += 1
            links[j] += 1
            if group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], n, least[g], r[0] == least[g]) for r, n, g in zip(rows, links, group)), key=str)


@pytest.mark.parametrize("block", [vector_dedup.BLOCK, 16])
def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch, block):
    """Once with blocks so small that cells and cores are compared in shares."""
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, near_duplicate_vectors(table).collect()), key=str) == linked_vectors(rows, 0.93)


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(0, 2, (200, 8))
    found = lattice_point(x)
    assert np.isin(found % 1, [0]).all(1).sum() + np.isin(found % 1, [0.5]).all(1).sum() == 200
    assert (found.sum(1) % 2 == 0).all()
    own = ((x - found) ** 2).sum(1)
    for step in vector_dedup._NEXT:
        assert (own <= ((x - found - step) ** 2).sum(1) + 1e-9).all()


def clustered(rows: list[tuple], dims: int, k: int, rounds: int) -> list[tuple]:
    """Clustering in whole numbers of any size."""
    rows = [(i, [int(np.floor(float(x) * 256)) for x in v]) for i, v, _ in rows if v and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centers = [v for _, v in sorted(rows, key=lambda r: (r[0] is None, digest(f"2:{r[0]}")))[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in rows:
            groups[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centers)]
    out = [(i, *nearest(v)[::-1]) for i, v in rows]
    inertia = Counter()
    for _, j, d in out:
        inertia[j] += d
    return sorted(((i, j, d, inertia[j], sum(inertia.values()), digest(",".join(map(str, centers[j])))) for i, j, d in out), key=str)


@pytest.mark.parametrize(("dims", "k"), [(64, 12), (2, 4), (8, 3), (5, 3)])
def test_clusters_equal_brute_force(spark, dims, k):
    rows = [r for r in made_up_vectors() if r[0] is not None]
    rows += [(5000 + i, [0.5, -0.25, i / 7, 1.0, 2.0], 1) for i in range(20)]
    found = cluster_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), dims=dims, k=k, rounds=3)
    assert sorted(map(tuple, found.collect()), key=str) == clustered(rows, dims, k, 3)


def compared_sources(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        langs[lang].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in langs:
        kept = [t for t in langs[lang] if docs[lang][t] >= min_docs]
        shares = lambda n: {t: 1 + 10**9 * (n[t] + 2) // (sum(n[t] for t in kept) + 2 * len(kept)) for t in kept}
        p, q = {s: shares(n) for (other, s), n in counts.items() if other == lang}, shares(langs[lang])
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in p:
            pairs = [(-sum(apart(p[s][t], p[h][t]) for t in kept), h.encode()) for h in p if h != s]
            terms = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_source_differences_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    words = ["Été", "straße", "word", "WORD", "it's", "a1b", "日本", "x"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(None, None, None), ("", "en", "empty"), (None, "xx", "alone"), (None, "xx", "two"), ("rare words only", "yy", "one")]
    for i in range(150):
        some = rng.choice(words[i % 5 :], rng.integers(0, 40))
        rows.append((" ".join(some), ["en", "de", None][i % 3], ["a", "b", "Ü", "c", None][i % 5]))
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[-3:]], "text string, lang string, source string, part string, n int")
    found = source_divergence(table, min_docs=4, top=3).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == compared_sources(rows + rows[-3:], 4, 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == 0
    assert cluster_vectors(none).count() == 0
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
