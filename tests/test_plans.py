"""Physical plans keep the properties the jobs are designed for."""

import contextlib
import io
import re

import pytest

from tally.plans import place_reviews, product_reviews, review_words, trips


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "job",
    [
        product_reviews.avg_length_by_rating,
        product_reviews.top_words_by_rating,
        review_words.top_words_by_sector_stars,
        review_words.word_count_map_by_sector,
        place_reviews.stars_by_state_sector,
        place_reviews.category_to_sector,
        trips.median_age,
        trips.first_ride_per_day,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [product_reviews.top_words_by_rating, review_words.top_words_by_city, place_reviews.top_places_by_state])
def test_top_k_is_cut_before_the_shuffle(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_average_length_scans_once(spark, sf001):
    text = plan_text(product_reviews.avg_length_by_rating(spark, sf001))
    scans = [line for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1


def test_state_report_joins_once(spark, sf001):
    report = place_reviews.star_report(place_reviews.load_master(spark, sf001))
    text = plan_text(report)
    joins = text.count("BroadcastHashJoin Inner") + text.count("SortMergeJoin Inner") + text.count("ShuffledHashJoin Inner")
    assert joins == 1
    assert "Expand" in text


def test_completeness_reaches_the_scan(spark, sf001):
    text = plan_text(place_reviews.complete_reviews(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    for column in ("review_id", "user_id", "business_id", "stars", "date", "text", "useful", "funny", "cool"):
        assert f"IsNotNull({column})" in pushed


def test_word_jobs_read_only_needed_place_columns(spark, sf001):
    text = plan_text(review_words.top_words_by_sector(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert any("struct<business_id:string,sector:string>" in schema for schema in schemas)
