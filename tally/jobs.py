"""Catalog of the analyses by name, for the command line and for tests.

Each job takes ``(spark, folder)``, where ``folder`` holds the input tables as parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tally.plans import place_reviews as pr
from tally.plans import product_reviews as prod
from tally.plans import review_corrections as fix
from tally.plans import review_phrases as phrases
from tally.plans import review_words as rw
from tally.plans import trip_flows as flow
from tally.plans import trips as tr
from tally.streaming.jobs import STREAM_JOBS

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    # product reviews
    "parse_product_review_lines": prod.parse_product_review_lines,
    "rejected_product_lines": prod.rejected_product_lines,
    "avg_length_by_rating": prod.avg_length_by_rating,
    "avg_length_report_lines": prod.avg_length_report_lines,
    "review_length_histogram_by_rating": prod.review_length_histogram_by_rating,
    "top_words_by_rating": prod.top_words_by_rating,
    "top_words_report_lines": prod.top_words_report_lines,
    "top_words_by_product": prod.top_words_by_product,
    "distinctive_words_by_rating": prod.distinctive_words_by_rating,
    "approx_review_length_quantiles_by_rating": prod.approx_review_length_quantiles_by_rating,
    # place reviews: validation and master table
    "complete_reviews": pr.complete_reviews,
    "review_null_counts": pr.review_null_counts,
    "orphan_reviews": pr.orphan_reviews,
    "duplicate_review_ids": pr.duplicate_review_ids,
    "place_columns_renamed": pr.place_columns_renamed,
    "review_derived_columns": pr.review_derived_columns,
    "review_ids_over_35_chars": pr.review_ids_over_35_chars,
    "place_review_count_check": pr.place_review_count_check,
    "review_business_master": pr.review_business_master,
    "distinct_states": pr.distinct_states,
    # place reviews: star reports
    "reviews_by_month_stars": pr.reviews_by_month_stars,
    "five_star_by_year_sector": pr.five_star_by_year_sector,
    "stars_by_state": pr.stars_by_state,
    "stars_by_state_sector": pr.stars_by_state_sector,
    "state_sector_star_report": pr.state_sector_star_report,
    "reviews_in_state_sector": pr.reviews_in_state_sector,
    "reviews_in_listed_states": pr.reviews_in_listed_states,
    "category_to_sector": pr.category_to_sector,
    "stars_by_state_mapped_sector": pr.stars_by_state_mapped_sector,
    "monthly_star_share": pr.monthly_star_share,
    "avg_review_stars_by_place": pr.avg_review_stars_by_place,
    "top_places_by_state": pr.top_places_by_state,
    "distinct_reviewers_by_state": pr.distinct_reviewers_by_state,
    "approx_distinct_reviewers_by_state": pr.approx_distinct_reviewers_by_state,
    # place reviews: words
    "top_words_by_city": rw.top_words_by_city,
    "top_words_by_sector": rw.top_words_by_sector,
    "top_words_by_state": rw.top_words_by_state,
    "top_words_by_sector_stars": rw.top_words_by_sector_stars,
    "top_words_by_year": rw.top_words_by_year,
    "top_words_nested_by_sector_stars": rw.top_words_nested_by_sector_stars,
    "top_words_preview": rw.top_words_preview,
    "word_count_map_by_sector": rw.word_count_map_by_sector,
    "review_tokens": rw.review_tokens,
    "approx_distinct_words_by_sector": rw.approx_distinct_words_by_sector,
    "approx_top_words_by_sector": rw.approx_top_words_by_sector,
    "five_vs_one_star_words": rw.five_vs_one_star_words,
    "top_words_concat_compat": rw.top_words_concat_compat,
    "naive_bayes_star_model": rw.naive_bayes_star_model,
    "predict_review_stars": rw.predict_review_stars,
    # bike trips
    "median_age": tr.median_age,
    "median_age_by_gender": tr.median_age_by_gender,
    "approx_median_age": tr.approx_median_age,
    "age_histogram": tr.age_histogram,
    "gender_counts": tr.gender_counts,
    "gender_counts_by_usertype": tr.gender_counts_by_usertype,
    "birth_year_counts": tr.birth_year_counts,
    "birth_year_cumulative": tr.birth_year_cumulative,
    "non_blank_birth_years": tr.non_blank_birth_years,
    "split_start_times": tr.split_start_times,
    "first_ride_per_day": tr.first_ride_per_day,
    "first_ride_per_day_by_station": tr.first_ride_per_day_by_station,
    "trips_per_day": tr.trips_per_day,
    "trips_by_start_hour": tr.trips_by_start_hour,
    "trip_duration_quantiles_by_usertype": tr.trip_duration_quantiles_by_usertype,
    "review_votes_by_stars": pr.review_votes_by_stars,
    "reviewer_activity_histogram": pr.reviewer_activity_histogram,
    # corrected reviews and phrases
    "current_reviews": fix.current_reviews,
    "adjusted_place_stars": fix.adjusted_place_stars,
    "place_star_shifts": fix.place_star_shifts,
    "review_phrases": phrases.review_phrases,
    # bikes moving through stations
    "peak_bikes_in_use": flow.peak_bikes_in_use,
    "station_bike_balance": flow.station_bike_balance,
    "station_opening_stock": flow.station_opening_stock,
    "station_first_rides_by_usertype": flow.station_first_rides_by_usertype,
}

# Jobs whose rows come back in a defined order.
ORDERED = {
    "avg_length_report_lines",
    "top_words_report_lines",
    "reviews_by_month_stars",
    "five_star_by_year_sector",
    "birth_year_cumulative",
    "first_ride_per_day",
    "top_words_preview",
}


def all_jobs() -> dict[str, Job]:
    return BATCH_JOBS | STREAM_JOBS
