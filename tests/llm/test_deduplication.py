"""Duplicate removal against brute force on small made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tally.llm import near_dedup, similar_sets, suffix_dedup
from tally.llm.components import components
from tally.llm.near_dedup import drop_near_duplicates, near_duplicates
from tally.llm.similar_sets import links_in_block
from tally.llm.substring_dedup import bands_for, drop_repeated_paragraphs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node string, row int"


def made_up_texts(seed: int) -> list[tuple]:
    """Copies and near copies of a few random texts; ids repeat or are missing, the last two columns
    clash with names used inside the operators."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(400)]
    rows = [(None, "no id here but a text", "x", 1), (1, None, "x", 1), (2, "", None, 1), (3, " \n\t", "x", 1), (4, "Short one", "x", 1), (5, "short ONE", "x", 1)]
    for group in range(8):
        base = rng.choices(words, k=rng.randint(40, 120))
        for copy in range(rng.randint(1, 12)):
            text = [rng.choice(words) if rng.random() < 0.01 * (copy % 5) else w for w in base]
            rows.append((100 * copy + group, " ".join(text), "x", 1))
    return rows + rows[-3:]


def shingle_set(text, k):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + k]) for i in range(max(len(w) - k + 1, 1))} if w else set()


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_texts(1)
    sets = [shingle_set(r[1], 4) for r in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted(((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group)), key=str)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, near_duplicates(docs, k=4).collect()), key=str) == expected
    left = drop_near_duplicates(docs, k=4)
    assert left.columns == docs.columns
    assert left.count() == len(set(group))


def test_large_neighbourhoods_are_cut_and_still_joined(spark):
    """More near copies than are compared at once, made up so that each differs from the base."""
    rng = random.Random(2)
    base = [str(rng.random()) for _ in range(150)]
    texts = [" ".join([*base[:-1], f"end{i}"]) for i in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates(docs, k=4).select("component_id").distinct().count() == 1


def test_pairs_among_many_texts_of_one_template(spark, monkeypatch):
    """Made-up pages that share 79% of their shingles, and 85% with one partner, in neighbourhoods far
    larger than what is compared at once."""
    monkeypatch.setattr(similar_sets, "BLOCK", 32)
    template = " ".join(f"t{i}" for i in range(172))
    texts = []
    for pair in range(150):
        shared = " ".join(f"o{pair}x{i}" for i in range(7))
        texts += [" ".join([template, shared, *(f"p{pair}y{c}z{i}" for i in range(16))]) for c in range(2)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), k=4).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(300)}


def test_texts_of_one_template_are_told_apart_by_signatures(spark, monkeypatch):
    """Made-up pages that share 30% of their shingles: neighbours, but not similar. Each text is read a few
    times at most, however many there are."""
    monkeypatch.setattr(similar_sets, "BLOCK", 16)
    template = " ".join(f"t{i}" for i in range(60))
    texts = [(i, " ".join([template, *(f"p{i}z{j}" for j in range(66))])) for i in range(400)]
    signed = similar_sets.signatures(spark.createDataFrame(texts, "row long, text string"), 4, 16, 6, True).cache()
    read = []

    def with_text(candidates):
        read.append(candidates.count())
        return candidates.join(signed.select("node", "row"), "node").join(spark.createDataFrame(texts, "row long, text string"), "row")

    links = similar_sets.exact_links(signed.select("node", "signature"), with_text, 16, 6, 3, 4, True, 80)
    assert links.count() == 0
    assert 400 <= sum(read) <= 4 * 400


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"{i:03}".encode(), f"{i + 1:03}".encode()) for i in range(60)] + [(b"x", b"x"), (b"y", b"z")], "a binary, b binary")
    found = {bytes(r.node): bytes(r.component) for r in components(links).collect()}
    assert found == {f"{i:03}".encode(): b"000" for i in range(61)} | {b"y": b"y", b"z": b"y"}


def test_links_in_block_joins_chains():
    a, b, c, d = range(10), range(1, 11), range(2, 12), range(50, 60)
    doc = np.repeat(np.arange(4), 10)
    h = np.concatenate([np.array(list(x), np.uint64) for x in (a, b, c, d)])
    assert links_in_block(doc, h, 4, 80).tolist() == [0, 0, 0, 3]


def test_paragraphs_keep_their_first_occurrence(spark):
    long = " ".join(f"word{i}" for i in range(60))
    changed = long.replace("word59", "other")
    docs = [
        (3, f"only here in three\n{long}\nshort line", "x", 1),
        (1, f"first\n{long}\n\nand the end of it", "x", 1),
        (2, f"{changed}\nsomething of its own here\nshort line", "x", 1),
        (4, None, "x", 1), (5, "", "x", 1), (None, long, "x", 1),
    ]
    left = drop_repeated_paragraphs(spark.createDataFrame(docs, SCHEMA))
    assert left.columns == ["doc_id", "text", "node", "row", "n_paragraphs", "n_removed"]
    assert {r.doc_id: (r.text, r.n_removed) for r in left.collect()} == {
        1: (docs[1][1], 0), 2: ("something of its own here\nshort line", 1), 3: ("only here in three\nshort line", 1),
        4: (None, 0), 5: ("", 0), None: ("", 1),
    }


def test_passages_inside_longer_lines_are_cut_out(spark):
    """A made-up passage of 60 words in the middle of long lines, once with other line breaks."""
    own = [" ".join(f"own{d}x{i}" for i in range(160)) for d in range(6)]
    passage = [f"Word{i}" for i in range(60)]
    wrapped = "\n".join(" ".join(passage[i : i + 7]) for i in range(0, 60, 7))
    docs = [(2, f"{own[0]} {' '.join(passage)} {own[1]}"), (1, f"{own[2]} {' '.join(passage).lower()} {own[3]}"), (3, f"{own[4]}\n{wrapped}\n{own[5]}"), (4, " ".join(passage[:20]) + " é")]
    left = drop_repeated_paragraphs(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in left.collect()} == {
        1: (docs[1][1], 0), 2: (f"{own[0]} {own[1]}", 1), 3: (f"{own[4]}\n{own[5]}", 1), 4: (docs[3][1], 0),
    }


def test_every_repeated_sequence_is_cut_and_nothing_else(spark):
    """Made-up texts from a pool of passages, some with a part of another's passage; each word of a
    sequence of 31 that an earlier text has must go."""
    rng = random.Random(6)
    pool = [[f"p{p}w{i}" for i in range(60)] for p in range(12)]
    rows = []
    for i in range(60):
        words = [f"own{i}a{j}" for j in range(rng.randint(0, 40))]
        for p in rng.sample(pool, 2):
            at = rng.randint(0, 35)
            words += [*p[at : at + rng.randint(20, 60)], *(f"own{i}b{j}x{at}" for j in range(rng.randint(0, 3)))]
        rows.append((i, " ".join(words + [f"end{i}x{j}" for j in range(150)])))
    seen, expected = {}, {}
    for i, text in rows:
        words = text.split()
        sequences = [tuple(words[j : j + 31]) for j in range(len(words) - 30)]
        gone = {j + step for j, s in enumerate(sequences) if s in seen for step in range(31)}
        seen |= dict.fromkeys(sequences)
        expected[i] = " ".join(w for j, w in enumerate(words) if j not in gone)
    left = drop_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == expected


def test_any_column_names_are_kept(spark):
    names = ["row", "_row", "id", "others", "text 1", "a.b", "doc_id", "text"]
    rows = [tuple(range(6)) + (i, f"the same seven words in every text {'x' * (i // 2)}") for i in range(4)]
    table = spark.createDataFrame(rows, names)
    left = drop_near_duplicates(table)
    assert left.columns == names
    assert sorted(map(tuple, left.collect())) == [rows[0], rows[2]]
    assert drop_repeated_paragraphs(table).select("`a.b`", "_row", "others").distinct().collect() == [(5, 1, 3)]


def test_bands_reach_the_recall():
    n = bands_for(0.8, 0.995)
    assert 1 - (1 - 0.8**3) ** n >= 0.995 > 1 - (1 - 0.8**3) ** (n - 1)


def without_earlier_bytes(rows):
    """What is left of every (id, text), by looking at each string of 50 bytes."""
    last, first, expected = 2**63 - 1, {}, []
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first[raw[p : p + 50]] = min(first.get(raw[p : p + 50], last), last if i is None else i)
    for i, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for p in range(len(raw) - 49):
            if first[raw[p : p + 50]] < (last if i is None else i):
                gone[p : p + 50] = True
        expected.append((i, len(raw), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), bytes(b for b, g in zip(raw, gone) if not g)))
    return expected


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh \0é"])
def test_repeated_bytes_equal_brute_force(spark, letters):
    rng = random.Random(4)
    pool = ["".join(rng.choices(letters, k=rng.randint(30, 200))) for _ in range(12)]
    rows = [(None, ""), (7, None)]
    for i in range(40):
        rows.append((rng.choice([i, i, i - 1, None]), "".join(rng.choice(pool)[rng.randint(0, 20) :] for _ in range(rng.randint(1, 4)))))
    found = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in found), key=str) == sorted(without_earlier_bytes(rows), key=str)


@pytest.mark.parametrize("size", [30, 45, 70])
def test_bytes_around_a_common_phrase(spark, size):
    rng = random.Random(size)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnop", k=n))

    phrase, ends = letters(size), [letters(60) for _ in range(20)]
    rows = [(i, letters(rng.randint(0, 60)) + phrase + (rng.choice(ends) if i % 3 else letters(60))) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    batch = docs.selectExpr("0 as batch", "doc_id as row", "doc_id as id", "text")
    assert len(suffix_dedup.common_runs(batch, 1))
    found = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == sorted(without_earlier_bytes(rows))


def test_repeated_bytes_with_more_parts_than_repeats(spark, monkeypatch):
    """Most parts have nothing of a batch that repeats, as with many batches and parts of a large table."""
    monkeypatch.setattr(suffix_dedup, "BATCH_BYTES", 3000)
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 600)
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices("abcdefghijklmnop", k=200))) for i in range(60)]
    rows += [(100 + i, rows[7 * i][1][20:120] + "x" * i) for i in range(4)]
    found = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == sorted(without_earlier_bytes(rows))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0
    assert drop_repeated_paragraphs(none).count() == 0
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0


def test_tables_of_documents_are_not_broadcast(spark, monkeypatch):
    """Their files are small, but all their rows would pass through the driver."""
    plans, store = {}, near_dedup.stored

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(near_dedup, "stored", watched)
    drop_near_duplicates(spark.createDataFrame(made_up_texts(4), SCHEMA))
    for name in ("grouped_documents", "document_groups", "distinct_documents"):
        assert "Join" in plans[name] and "Broadcast" not in plans[name]
