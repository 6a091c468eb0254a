"""tally: review-text and bike-trip analytics as Spark DataFrame jobs.

Three families of analyses are built from Spark's own operators:

* product reviews (``plans.product_reviews``): word counts, lengths and top words per rating;
* place reviews (``plans.place_reviews``, ``plans.review_words``): validation, the review and
  place master table, word distributions and star reports by place, sector and time;
* bike trips (``plans.trips``): rider ages, gender counts and each day's first ride.

``streaming`` runs the same aggregations incrementally with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
