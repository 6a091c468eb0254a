"""Statistics, models, search, mixing and archives on small made-up data."""

import base64
import hashlib
import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import decontamination, jobs, language_id, quality_ranking, quality_rules, source_mixing, text_statistics, toxicity, warc
from tally.llm.label_sample import sample_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words, seen, repeated_lines, windows = WORD.findall(text), set(), 0, {}
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_text_statistics_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "one", "é ü x ß", "a b c d e a b c d e", "x\ny\nx\n\n\n x\nx", "a " * 3000]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "&", "é", "\t", "\r"], k=rng.randint(1, 80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    found = text_statistics.text_statistics(docs).select("row", *text_statistics.COUNTS[:5]).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: counts(t) for i, t in enumerate(texts)}


def labelled(spark, n=400):
    """Made-up good texts, and bad ones with a symbol after every third word."""
    rng = random.Random(5)
    rows, labels = [(None, None), (-1, ""), (-2, None)], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
        bad = i % 4 == 0
        rows.append((i, " ".join(w + "%" * (bad and j % 3 == 0) for j, w in enumerate(words)) + (" awful" if i % 8 < 2 else "")))
        labels.append((i, int(not bad), int(i % 8 < 2)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_models_on_held_out_texts(spark):
    docs, labels = labelled(spark)
    known = labels.where("doc_id % 5 <> 0")
    verdicts = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, known).collect()}
    scores = {r.doc_id: r.predicted for r in quality_ranking.score_quality(docs, known).collect()}
    held_out = range(0, 400, 5)
    assert sum(verdicts[i] == (i % 4 != 0) for i in held_out) >= 78
    assert sum(scores[i] == (i % 4 != 0) for i in held_out) >= 76
    assert not verdicts[None] and not verdicts[-1]
    assert quality_rules.drop_low_quality(docs, known).columns == docs.columns
    assert quality_ranking.score_quality(docs, labels.limit(0)).count() == docs.count()


def test_quality_scores_learn_from_every_label(spark, monkeypatch):
    """Made-up short texts; more labels than one process would learn from."""
    learned, learn = [], quality_ranking.learn_strengths
    monkeypatch.setattr(quality_ranking, "learn_strengths", lambda known, *rest: learned.append(known.count()) or learn(known, *rest))
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('text ', id, if(id % 4 = 0, ' %%', ' of words')) as text")
    scores = quality_ranking.score_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 4 <> 0) as quality"))
    assert learned == [30_000]
    assert scores.where("predicted <> int(doc_id % 4 <> 0)").count() == 0


def test_pair_loss_equals_that_of_single_pairs():
    rng = np.random.default_rng(1)
    good, bad, w = rng.normal(size=(5, 3)), rng.normal(size=(4, 3)), rng.normal(size=3)
    alone = lambda x: np.column_stack((np.ones(len(x)), x))
    value = lambda w: np.mean([np.log1p(np.exp(-(a - b) @ w)) for a in good for b in bad]) + 0.05 * w @ w
    found, slope = quality_ranking.pair_loss(alone(good), alone(bad), w, 0.1)
    assert np.isclose(found, value(w))
    assert np.allclose(slope, [(value(w + d) - value(w - d)) / 2e-5 for d in np.eye(3) * 1e-5], atol=1e-6)


def test_toxicity_chain(spark):
    docs, labels = labelled(spark)
    categories = {"toxic": F.col("toxic") == 1, "junk": (F.col("toxic") == 1) & (F.col("quality") == 0)}
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels.where("doc_id % 5 <> 0"), categories).collect()}
    assert sum(found[i].flagged == (i % 8 < 2) for i in range(0, 400, 5)) >= 78
    assert not found[None].flagged
    assert not any(r.flagged for r in toxicity.score_toxicity(docs, labels.limit(0), categories).collect())


def test_language_is_recognised(spark):
    rng = random.Random(6)
    parts = {"xx": ["ba", "do", "ki", "lu"], "yy": ["sch", "ung", "ei", "lich"]}
    rows = [(i, lang, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))) for i in range(40) for lang in parts]
    docs = spark.createDataFrame([*rows, (98, "xx", None), (99, None, "12 %")], "doc_id long, lang string, text string")
    found = language_id.identify_language(docs, language_id.learn_prototypes(docs.where("doc_id < 20"))).collect()
    assert all(r.lang_pred == ("und" if r.doc_id > 90 else r.lang) and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language_id.identify_language(docs, {}).collect()} == {"und"}


def test_letter_runs_are_summed_alike_in_slices(monkeypatch):
    rng = random.Random(5)
    texts = ["".join(chr(rng.randint(0x4E00, 0x4F00)) for _ in range(300)) for _ in range(4)]
    owner, index, runs = language_id.letter_runs(texts)
    whole = language_id.bundle_runs(owner, index, runs, 4, 64)
    monkeypatch.setattr(language_id, "SLICE_RUNS", 50)
    assert (language_id.bundle_runs(owner, index, runs, 4, 64) == whole).all()
    letters = [np.stack([language_id.letter_vector(int(c), 64) for c in run]) for run in runs]
    bound = np.stack([np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in letters]).astype(int)
    expected = np.zeros((4, 64), int)
    np.add.at(expected, owner, bound[index])
    assert (whole == expected).all()


def test_label_sample_is_bounded(spark):
    labels = spark.range(20_000).selectExpr("id", "id % 2 as quality")
    assert 1_700 < sample_labels(labels, 2_000).count() < 2_300
    assert sample_labels(labels.unionByName(labels), 50_000).count() == 20_000
    assert sample_labels(labels.limit(0), 10).count() == 0


def test_benchmark_items_are_found(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(20)]
    docs = []
    for i in range(60):
        text = rng.choices(words, k=200)
        if i < 20:
            item = items[i][1].split()
            if i % 2:
                item[3:20:5] = rng.choices(words, k=4)
            text[50:50] = [item[0].upper() + ",", *item[1:]]
        docs.append((i, " ".join(text)))
    docs = spark.createDataFrame([*docs, (None, None), (61, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (30, None), (31, "?!")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()} == {(i, i) for i in range(20)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == 42
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_among_rare_words(spark):
    """Made-up questions of 5 to 11 common words, each inside a text of words found nowhere else."""
    rng = random.Random(8)
    common = ["".join(rng.choices("abcde", k=4)) for _ in range(60)]
    items = [(i, " ".join(rng.sample(common, 5 + i % 7))) for i in range(21)]
    docs = [(i, " ".join([*(f"rare{i}x{j}" for j in range(43)), text, *(f"rare{i}y{j}" for j in range(40))])) for i, text in items]
    docs += [(100 + i, " ".join(rng.choice(common) + f" only{i}x{j} of{i}x{j} its{i}x{j} own{i}x{j}" for j in range(20))) for i in range(100)]
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.share) for r in found.collect()} == {(i, i, 1.0) for i in range(21)}


def test_latent_basis_equals_one_matrix_over_all_texts(spark):
    """Made-up texts of several passages, with words in several blocks of the matrix."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join(rng.choices(words, k=24)) for _ in range(3000)]
    items = [" ".join(words).encode()]
    terms = np.unique(decontamination._words(items).hash)
    idf = np.random.default_rng(9).uniform(1, 3, decontamination.BUCKETS).astype(np.float32)
    found = decontamination.latent_basis(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5), items, terms, idf)
    place = {w: int(np.searchsorted(terms, decontamination._words([w.encode()]).hash[0])) for w in words}
    rows = [[place[w] for w in t[max(i, 0) : i + 12]] for t in [*map(str.split, texts), words] for i in range(-6, len(t), 6)]
    matrix = np.zeros((len(rows), len(terms)))
    np.add.at(matrix, (np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)), 1)
    weight = idf[(terms >> np.uint64(48)).astype(np.int64)]
    matrix *= weight
    width = decontamination.LATENT + decontamination.EXTRA
    q = np.linalg.qr(np.random.default_rng(5).standard_normal((len(terms), width)))[0]
    for _ in range(decontamination.ROUNDS):
        total = matrix.T @ (matrix @ q)
        q, _ = np.linalg.qr(total)
    u, squares, _ = np.linalg.svd(q.T @ total)
    expected = (q @ u / np.sqrt(squares + 1e-9))[:, : decontamination.LATENT] * weight[:, None]
    found = found[:-1]
    assert np.allclose(found @ found.T, expected @ expected.T, atol=1e-4)


def test_decomposition_is_fitted_on_all_texts(spark, monkeypatch):
    fitted, fit = [], decontamination.latent_basis
    monkeypatch.setattr(decontamination, "latent_basis", lambda texts, *rest: fitted.append(texts.count()) or fit(texts, *rest))
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('text ', id) as text")
    decontamination.benchmark_matches(docs, spark.createDataFrame([(1, "text one")], "item_id long, text string"))
    assert fitted == [9000]


def test_common_subsequence():
    assert decontamination.common_subsequence([1, 2, 3, 2, 4], [2, 3, 9, 4, 2]) == 3
    assert decontamination.common_subsequence([1], []) == 0


def test_largest_source_is_the_crawl(spark, tmp_path):
    """Made up: the largest source has any name, and some texts have a rare language or none."""
    rows = [(i, "t " * 10, "en", "web") for i in range(700)] + [(1000 + i, "t " * 10, "en", "books") for i in range(400)]
    rows += [(2000 + i, "t " * 10, lang, "books") for i in range(100) for lang in ("xx", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    taken = {}
    for r in jobs.training_mix(spark, str(tmp_path)).collect():
        assert r.domain == ("crawl" if r.source == "web" else "curated")
        taken[r.domain, r.lang] = taken.get((r.domain, r.lang), 0) + 1
    expected = {("crawl", "en"): 325, ("curated", "en"): 825, ("curated", "xx"): 75, ("curated", "unknown"): 75}
    assert taken.keys() == expected.keys() and all(abs(taken[k] - n) <= 1 for k, n in expected.items())


def test_mix_redistributes_to_siblings_first(spark):
    """Made up: source b can't fill its share, so c of the same domain takes over, not domain y."""
    rows = [(i, "t " * 10, *at) for i, at in enumerate([("x", "b")] * 5 + [("x", "c")] * 200 + [("y", "d")] * 200 + [(None, None)] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    mix = source_mixing.mix_sources(docs, levels, {"domain": {"unknown": 0.0}}, budget_share=0.5, max_epochs=2)
    taken = {(r.domain, r.source): r["count"] for r in mix.groupBy("domain", "source").count().collect()}
    assert taken == {("x", "b"): 10, ("x", "c"): 92, ("y", "d"): 102}
    again = source_mixing.mix_sources(docs.repartition(7), levels, {"domain": {"unknown": 0.0}}, budget_share=0.5, max_epochs=2)
    assert mix.exceptAll(again).isEmpty()
    assert source_mixing.mix_sources(docs.limit(0), levels, {}).count() == 0


@pytest.mark.parametrize("split", [7, 100, 5000, 10**6])
def test_every_archive_record_is_read_once(split):
    """Records of made-up pages, one of which holds a gzip member, cut at any place."""
    nested = warc.zlib.compress(b"WARC/1.1 not a record", wbits=31)
    payloads = [b"", b"x" * 3000, nested, os.urandom(4000), b"end"]
    members = []
    for i, p in enumerate(payloads):
        record = warc.record_bytes("response", f"urn:page:{i}", "http://a", p, None, "2024-01-01T00:00:00Z")
        packer = warc.zlib.compressobj(0 if i == 2 else 6, wbits=31)
        members.append(packer.compress(record) + packer.flush())
    data = b"".join(members)
    file = pa.PythonFile(io.BytesIO(data), "r")
    found = [warc.parse_record(r) for at in range(0, len(data), split) for r in warc.records_in_range(file, len(data), at, min(at + split, len(data)))]
    assert [f["payload"] for f in found] == payloads


def test_archived_pages_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "own"}
    spark.createDataFrame([(i, "http://x y", h) for i, h in html.items()], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in jobs.archive_pages(spark, str(tmp_path)).collect()}
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    refers = {1: 3, 2: 4}
    assert found == {i: (len((h or "").encode()), digest(h), "revisit" if i in refers else "response", refers.get(i)) for i, h in html.items()}


def test_any_column_names_pass_through_filters_and_mixing(spark):
    """Made-up rows whose columns are named like those that operators add."""
    names = ["row", "_row", "id", "stop", "full", "rest", "document", "kept", "quality", "a.b", "doc_id", "text"]
    rows = [tuple(range(10)) + (i, " ".join(f"word{i}x{j}" for j in range(20))) for i in range(6)]
    docs = spark.createDataFrame(rows, names)
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, rows[3][-1])], "item_id long, text string")
    assert sorted(map(tuple, quality_rules.drop_low_quality(docs, labels).collect())) == rows
    assert sorted(map(tuple, decontamination.drop_contaminated(docs, benchmark).collect())) == rows[:3] + rows[4:]
    mixed = source_mixing.mix_sources(docs, {"source": F.lit("one")}, {})
    assert sorted(tuple(r)[: len(names)] for r in mixed.collect()) == rows
