"""Approximate results stay within their stated error bounds against exact brute-force values."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tally.plans import place_reviews, product_reviews, review_words, trips
from tally.plans.reference_sql import reference_sql

from .compare import duckdb_rows


def rank_ok(values, answer, q, slack=0.01):
    n = len(values)
    smaller = sum(1 for v in values if v < answer)
    not_larger = sum(1 for v in values if v <= answer)
    return answer in values and smaller <= (q + slack) * n and not_larger >= (q - slack) * n


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_approx_median_age(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    years = []
    for r in pq.read_table(os.path.join(folder, "bike_trips.parquet"), columns=["birth_year"]).to_pylist():
        text = (r["birth_year"] or "").strip()
        if text.lstrip("+-").isdigit():
            years.append(int(text))
    rows = trips.approx_median_age(spark, folder).collect()
    assert len(rows) == 1
    assert rank_ok(years, 2018 - rows[0].median_age, 0.5)


def test_review_length_quantiles(spark, sf001):
    exact = defaultdict(list)
    for rating, length, n in duckdb_rows(sf001, reference_sql("review_length_histogram_by_rating")):
        exact[rating].extend([length] * n)
    rows = product_reviews.approx_review_length_quantiles_by_rating(spark, sf001).collect()
    assert len(rows) == 5 * len(exact)
    for r in rows:
        assert rank_ok(exact[r.rating], r.review_length, r.q), r


def test_duration_quantiles(spark, sf001):
    exact = defaultdict(list)
    for r in pq.read_table(os.path.join(sf001, "bike_trips.parquet"), columns=["usertype", "tripduration"]).to_pylist():
        exact[r["usertype"]].append(r["tripduration"])
    for r in trips.trip_duration_quantiles_by_usertype(spark, sf001).collect():
        assert rank_ok(exact[r.usertype], r.tripduration, r.q), r


def close_count(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_distinct_estimates(spark, request, folder_name):
    """Both plans: places broadcast, and per-place sketches merged after a shuffled join."""
    folder = request.getfixturevalue(folder_name)
    exact = {r.state: r.n_reviewers for r in place_reviews.distinct_reviewers_by_state(spark, folder).collect()}
    approx = {
        r.state: r.n_reviewers
        for r in place_reviews.approx_distinct_reviewers_by_state(spark, folder).collect()
    }
    assert set(exact) == set(approx)
    assert all(close_count(approx[s], exact[s]) for s in exact)
    words = {r.sector: len(r.counts) for r in review_words.word_count_map_by_sector(spark, folder).collect()}
    estimates = {
        r.sector: r.n_words for r in review_words.approx_distinct_words_by_sector(spark, folder).collect()
    }
    assert set(words) == set(estimates)
    assert all(close_count(estimates[s], words[s]) for s in words)


def test_approx_top_words(spark, sf001):
    maps = {r.sector: r.counts for r in review_words.word_count_map_by_sector(spark, sf001).collect()}
    got = defaultdict(dict)
    for r in review_words.approx_top_words_by_sector(spark, sf001).collect():
        got[r.sector][r.word] = r.est
    for sector, counts in maps.items():
        total = sum(counts.values())
        kept = got[sector]
        assert len(kept) <= 50
        for word, est in kept.items():
            assert abs(est - counts[word]) <= 0.001 * total
        fiftieth = sorted(counts.values(), reverse=True)[min(49, len(counts) - 1)]
        for word, n in counts.items():
            if n > fiftieth + 0.002 * total:
                assert word in kept
