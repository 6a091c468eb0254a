"""Corrected place stars against a dense solver."""

import numpy as np
import pytest

from tally.plans.place_reviews import complete
from tally.plans.review_corrections import merge_copies, star_shifts


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_adjusted_stars_equal_a_dense_solver(spark, request, folder_name):
    reviews = complete(spark.read.parquet(f"{request.getfixturevalue(folder_name)}/place_reviews.parquet"))
    rows = reviews.select("user_id", "business_id", "stars").collect()
    users, places = ({v: i for i, v in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    design = np.zeros((len(rows), len(users) + len(places)))
    for i, r in enumerate(rows):
        design[i, users[r.user_id]] = design[i, len(users) + places[r.business_id]] = 1
    stars = np.array([r.stars for r in rows], float)
    shifts = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    found = {r.business_id: r for r in star_shifts(reviews).collect()}
    assert found.keys() == places.keys()
    for name, i in places.items():
        assert found[name].adjusted_stars == pytest.approx(stars.mean() + shifts[len(users) + i], abs=1e-8)


def test_equal_stars_stay(spark):
    rows = [(f"u{i % 3}", f"b{i % 4}", 4) for i in range(20)]
    found = star_shifts(spark.createDataFrame(rows, "user_id string, business_id string, stars int")).collect()
    assert {(r.n_reviews, r.mean_stars, r.adjusted_stars) for r in found} == {(5, 4.0, 4.0)}
    assert star_shifts(spark.createDataFrame([], "user_id string, business_id string, stars int")).count() == 0


def test_merging_again_changes_nothing(spark, odd):
    once = merge_copies(spark.read.parquet(f"{odd}/place_reviews.parquet"))
    assert merge_copies(once).exceptAll(once).isEmpty() and once.exceptAll(merge_copies(once)).isEmpty()
