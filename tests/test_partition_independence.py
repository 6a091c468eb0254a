"""Results do not depend on how many shuffle partitions Spark uses."""

import pytest

from tally.plans import place_reviews, product_reviews, review_words, trips

from .compare import assert_same_rows, spark_rows


@pytest.mark.parametrize(
    "job",
    [product_reviews.top_words_by_rating, review_words.top_words_by_city, place_reviews.state_sector_star_report,
     trips.first_ride_per_day, trips.median_age_by_gender, review_words.top_words_concat_compat],
)
def test_same_rows_for_any_partition_count(spark, odd, job):
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(spark_rows(job(spark, odd)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(results[0], results[1])
