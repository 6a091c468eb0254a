"""Results do not depend on which join Spark chooses."""

import pytest

from tally.plans import place_reviews, review_words

from .compare import assert_same_rows, spark_rows

JOBS = [
    review_words.top_words_by_sector_stars,
    review_words.approx_distinct_words_by_sector,
    place_reviews.review_business_master,
    place_reviews.avg_review_stars_by_place,
    place_reviews.top_places_by_state,
    place_reviews.approx_distinct_reviewers_by_state,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_same_rows_without_broadcasts(spark, odd, job):
    broadcast = spark_rows(job(spark, odd))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same_rows(spark_rows(job(spark, odd)), broadcast)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [place_reviews.avg_review_stars_by_place, place_reviews.top_places_by_state])
def test_reviews_are_counted_before_the_join(spark, odd, job):
    plan = job(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.index("Join Inner") :]
    assert below_join.count("Aggregate") == 2
