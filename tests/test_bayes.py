"""The naive Bayes model and its predictions equal a brute-force Python computation."""

import math
import os
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from tally.operators.bayes import doc_word_counts
from tally.plans import review_words

COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "text", "useful", "funny", "cool"]
PUNCT = {ord(c): None for c in string.punctuation}


def brute_force(folder):
    reviews = pq.read_table(os.path.join(folder, "place_reviews.parquet")).to_pylist()
    stop = {r["word"] for r in pq.read_table(os.path.join(folder, "stop_words.parquet")).to_pylist()}
    rows = [r for r in reviews if all(r[c] is not None for c in COLUMNS)]
    docs = [(r["review_id"], r["stars"], [w for w in r["text"].translate(PUNCT).lower().split() if w not in stop]) for r in rows]
    n_docs = Counter(s for _, s, _ in docs)
    counts = defaultdict(Counter)
    for _, s, ws in docs:
        counts[s].update(ws)
    vocab = set().union(*counts.values()) if counts else set()
    total = sum(n_docs.values())
    model = {}
    for c in n_docs:
        n_words = sum(counts[c].values())
        for w in vocab:
            model[(c, w)] = (math.log(n_docs[c] / total), math.log((counts[c][w] + 1) / (n_words + len(vocab))))
    preds = []
    for rid, s, ws in docs:
        scores = {c: model[(c, next(iter(vocab)))][0] if vocab else 0.0 for c in n_docs}
        for c in n_docs:
            scores[c] = math.log(n_docs[c] / total) + sum(model[(c, w)][1] for w in ws)
        preds.append((rid, s, scores))
    return model, preds


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_model_and_predictions(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    model, preds = brute_force(folder)
    got = {(r.stars, r.word): (r.log_prior, r.log_likelihood) for r in review_words.naive_bayes_star_model(spark, folder).collect()}
    assert set(got) == set(model)
    for key, (prior, like) in model.items():
        assert got[key][0] == pytest.approx(prior, rel=1e-12)
        assert got[key][1] == pytest.approx(like, rel=1e-12)

    predicted = Counter((r.review_id, r.stars, r.predicted) for r in review_words.predict_review_stars(spark, folder).collect())
    expected_exact = Counter()
    for rid, s, scores in preds:
        best = max(scores.values())
        winners = sorted(c for c, v in scores.items() if abs(v - best) <= 1e-9 * abs(best))
        matching = [c for c in winners if predicted[(rid, s, c)] > 0]
        assert matching, (rid, s, scores)
        expected_exact[(rid, s, matching[0])] += 1
    assert sum(predicted.values()) == len(preds)
    assert predicted == expected_exact


def test_words_are_counted_where_the_document_is(spark):
    texts = [(1, "b a b the"), (2, ""), (3, None), (4, "the the"), (5, "c")]
    docs = spark.createDataFrame(texts, "id int, text string")
    words = F.filter(F.split("text", " "), lambda w: w != "")
    counted = doc_word_counts(docs, ["id"], words, spark.createDataFrame([("the",)], "word string"))
    found = sorted(((r.id, r.word or "", r.m) for r in counted.collect()))
    assert found == [(1, "", 1), (1, "a", 1), (1, "b", 2), (2, "", 1), (3, "", 1), (4, "", 1), (5, "", 1), (5, "c", 1)]
    assert "Aggregate" not in counted._jdf.queryExecution().optimizedPlan().toString()
