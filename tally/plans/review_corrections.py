"""Place reviews put right before they are used: repeated copies merged into one, and stars corrected
for how harsh or lenient a place's reviewers are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.place_reviews import complete
from tally.session import materialize
from tally.sources.tables import PLACE_REVIEWS, REVIEW_COLUMNS, read_table

# Copies with equally many values are compared by these columns in turn; the greater value wins.
COPY_ORDER = ("date", "useful", "funny", "cool", "stars", "text", "user_id", "business_id")


def merge_copies(reviews: DataFrame) -> DataFrame:
    """One whole row per review_id: the copy with the fewest NULLs, then the greatest in ``COPY_ORDER``.

    A maximum of structs, in which NULL is below every value, so it combines map-side and merging
    merged reviews with more copies gives the same as merging all at once.
    """
    filled = sum((F.col(c).isNotNull().cast("int") for c in COPY_ORDER), F.lit(0))
    best = reviews.groupBy("review_id").agg(F.max(F.struct(filled.alias("filled"), *COPY_ORDER)).alias("best"))
    return best.select(*[F.col(c) if c == "review_id" else F.col(f"best.{c}") for c in REVIEW_COLUMNS])


def star_shifts(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9) -> DataFrame:
    """(user_id, business_id, stars) -> business_id, n_reviews, mean_stars, adjusted_stars.

    Every user and every place has a shift; together they minimise the squared errors of mean + user
    shift + place shift, plus ``penalty`` times all squared shifts. Given the places' shifts the users'
    follow, which leaves one linear equation per place. Conjugate gradients solve them with two joins
    and sums a step, until no shift is off by more than ``tolerance``.
    """
    pairs = ratings.groupBy("user_id", "business_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
    pairs = materialize(pairs)
    total = pairs.agg(F.sum("stars").alias("stars"), F.sum("n").alias("n")).first()
    mean = total.stars / total.n if total.n else 0.0
    above = F.col("stars") - mean * F.col("n")
    users = materialize(pairs.groupBy("user_id").agg((F.sum("n") + penalty).alias("weight"), F.sum(above).alias("above")))

    def felt_by_places(of_users: DataFrame) -> DataFrame:
        """(user_id, shift) -> (business_id, felt): the users' shifts summed over each place's reviews."""
        return pairs.join(of_users, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("shift")).alias("felt"))

    places = pairs.groupBy("business_id").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    places = places.join(felt_by_places(users.select("user_id", (F.col("above") / F.col("weight")).alias("shift"))), "business_id")
    weight = F.col("n") + penalty
    rest = above - F.col("felt")
    places = materialize(places.select("business_id", "n", "stars", F.lit(0.0).alias("shift"), rest.alias("rest"), (rest / weight).alias("step")))
    left = places.agg(F.sum(F.col("rest") ** 2).alias("squares"), F.sum(F.col("rest") ** 2 / weight).alias("scaled")).first()
    # No equation's smallest eigenvalue is below the penalty, which bounds the error.
    while left.squares and left.squares**0.5 > penalty * tolerance:
        answer = pairs.join(places.select("business_id", "step"), "business_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col("step")).alias("sum"))
        answer = answer.join(users, "user_id").select("user_id", (F.col("sum") / F.col("weight")).alias("shift"))
        moved = materialize(places.join(felt_by_places(answer), "business_id").withColumn("moved", weight * F.col("step") - F.col("felt")).drop("felt"))
        length = left.scaled / moved.agg(F.sum(F.col("step") * F.col("moved"))).first()[0]
        nearer = materialize(moved.withColumns({"shift": F.col("shift") + length * F.col("step"), "rest": F.col("rest") - length * F.col("moved")}).drop("moved"))
        before = left.scaled
        left = nearer.agg(F.sum(F.col("rest") ** 2).alias("squares"), F.sum(F.col("rest") ** 2 / weight).alias("scaled")).first()
        places = nearer.withColumn("step", F.col("rest") / weight + left.scaled / before * F.col("step"))
    return places.select("business_id", F.col("n").alias("n_reviews"), (F.col("stars") / F.col("n")).alias("mean_stars"), (mean + F.col("shift")).alias("adjusted_stars"))


def largest_shifts(ratings: DataFrame) -> DataFrame:
    """(business_id, date, stars) -> per place the day that parts its reviews into the two most
    different halves: business_id, shift_day, n_before, n_after, stars_before, stars_after, gain."""
    days = ratings.groupBy("business_id", F.substring("date", 1, 10).alias("shift_day")).agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
    before = Window.partitionBy("business_id").orderBy("shift_day").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("business_id")
    split = days.select(
        "business_id", "shift_day", F.sum("n").over(before).alias("n_before"), F.sum("stars").over(before).alias("sum_before"),
        F.sum("n").over(every).alias("n_all"), F.sum("stars").over(every).alias("sum_all"),
    ).where("n_before is not null").withColumns({
        "n_after": F.col("n_all") - F.col("n_before"),
        "stars_before": F.col("sum_before") / F.col("n_before"),
        "stars_after": (F.col("sum_all") - F.col("sum_before")) / (F.col("n_all") - F.col("n_before")),
    })
    gain = F.col("n_before") * F.col("n_after") / F.col("n_all") * (F.col("stars_after") - F.col("stars_before")) ** 2
    split = split.withColumn("gain", gain).where(F.round("gain", 9) > 0)
    columns = ["n_before", "n_after", "stars_before", "stars_after", "gain"]
    best = split.groupBy("business_id").agg(F.min(F.struct((-F.round("gain", 9)).alias("less"), "shift_day", *columns)).alias("best"))
    return best.select("business_id", "best.shift_day", *[f"best.{c}" for c in columns])


def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per review, so that repeated and re-collected copies don't inflate any count."""
    return merge_copies(read_table(spark, folder, PLACE_REVIEWS))


def adjusted_place_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's mean stars next to its stars corrected for its reviewers' habits elsewhere."""
    return star_shifts(complete(read_table(spark, folder, PLACE_REVIEWS)))


def place_star_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The day from which each place's stars changed most, to spot places that became better or worse."""
    return largest_shifts(complete(read_table(spark, folder, PLACE_REVIEWS)))
