"""Place review analyses: validation, the review-place master table and star reports.

A review is complete when none of its nine columns is NULL (empty text counts as present). The
master table pairs each complete review with every places row of equal business_id, so reviews
without a place drop out and repeated rows multiply. Reports count master rows.

The join is left to the optimizer: the places side is broadcast when its measured size is under the
broadcast threshold (adaptive execution re-checks it at run time) and shuffled otherwise, with
skewed partitions split when one place holds a large share of the reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import split_single_space, strip_punctuation, strip_whitespace
from tally.operators.sketches import approx_distinct
from tally.operators.topk import top_k
from tally.session import materialize, run_folder
from tally.sources.sinks import write_partitioned_csv
from tally.sources.tables import CATEGORY_SECTORS, PLACE_REVIEWS, PLACES, REVIEW_COLUMNS, read_table

# The eleven states and provinces the star report covers.
LISTED_STATES = ("AZ", "PA", "OH", "NV", "NC", "SC", "WI", "IL", "ON", "QC", "AB")

# The eleven main sectors the star report breaks each state into.
LISTED_SECTORS = (
    "Restaurants",
    "Health & Medical",
    "Beauty & Spas",
    "Education",
    "Local Services",
    "Shopping",
    "Hotels & Travel",
    "Public Services & Government",
    "Active Life",
    "Nightlife",
    "Arts & Entertainment",
)

# Sector of a place whose categories match no mapped category.
OTHER_SECTOR = "Other"

PLACE_COLUMNS = (
    "bus_business_id",
    "name",
    "neighborhood",
    "city",
    "state",
    "postal_code",
    "business_stars",
    "review_count",
    "is_open",
    "sector",
)


# --- transforms -------------------------------------------------------------------------------


def is_complete() -> Column:
    """True when none of the nine review columns is NULL."""
    condition = F.lit(True)
    for c in REVIEW_COLUMNS:
        condition = condition & F.col(c).isNotNull()
    return condition


def complete(reviews: DataFrame) -> DataFrame:
    """Reviews with none of the nine review columns NULL. Written as a conjunction of NOT NULL
    tests so every test reaches the parquet scan as a pushed filter."""
    return reviews.select(*REVIEW_COLUMNS).filter(is_complete())


def rename_place_columns(places: DataFrame) -> DataFrame:
    """The place columns the analyses use, renamed where they clash with review columns."""
    return places.select(
        F.col("business_id").alias("bus_business_id"),
        "name",
        "neighborhood",
        "city",
        "state",
        "postal_code",
        F.col("stars").alias("business_stars"),
        "review_count",
        "is_open",
        "sector",
    )


def date_year(date: Column | str = "date") -> Column:
    """Calendar year of a 'yyyy-MM-dd...' text (its first ten characters)."""
    c = F.col(date) if isinstance(date, str) else date
    return F.substring(c, 1, 4).try_cast("int")


def date_month(date: Column | str = "date") -> Column:
    c = F.col(date) if isinstance(date, str) else date
    return F.substring(c, 6, 2).try_cast("int")


def derived_columns(df: DataFrame) -> DataFrame:
    """Adds text_cleaned, review_words (split at single spaces, empty strings kept),
    review_length, year and month."""
    cleaned = strip_punctuation("text")
    return df.withColumns(
        {
            "review_words": split_single_space(cleaned),
            "review_length": F.size(split_single_space(cleaned)),
            "year": date_year(),
            "month": date_month(),
            "text_cleaned": cleaned,
        }
    )


def join_places(reviews: DataFrame, places: DataFrame) -> DataFrame:
    """Inner join of reviews with renamed place columns on business_id. Spark chooses the join from
    measured sizes; in a shuffled one adaptive execution splits the partition of a place that holds
    a large share of the reviews."""
    renamed = rename_place_columns(places)
    return reviews.join(renamed, reviews["business_id"] == renamed["bus_business_id"], "inner")


def master_rows(reviews: DataFrame, places: DataFrame) -> DataFrame:
    """Complete reviews joined to places, without derived columns (the base of every report)."""
    return join_places(complete(reviews), places)


def master_table(reviews: DataFrame, places: DataFrame) -> DataFrame:
    """The 24-column master table."""
    return derived_columns(master_rows(reviews, places))


def load_master(spark: SparkSession, folder: str, spread_rows: bool = False) -> DataFrame:
    """Master rows from the tables in ``folder``; ``spread_rows`` before per-row text work."""
    reviews = read_table(spark, folder, PLACE_REVIEWS, spread_rows=spread_rows)
    return master_rows(reviews, read_table(spark, folder, PLACES))


def map_categories(places: DataFrame, category_sectors: DataFrame) -> DataFrame:
    """business_id, sector: the sector of the first ';'-separated category that has one, else
    'Other'. Pieces are trimmed of Unicode white space and empty ones ignored."""
    pieces = (
        places.select("business_id", "categories")
        .dropDuplicates(["business_id"])
        .select("business_id", F.posexplode_outer(F.split("categories", ";", -1)).alias("pos", "piece"))
        .withColumn("piece", strip_whitespace("piece"))
    )
    mapping = category_sectors.select(F.col("category").alias("piece"), F.col("sector").alias("_mapped"))
    matched = pieces.join(mapping, "piece", "left")
    first = F.min(F.when(F.col("_mapped").isNotNull(), F.struct("pos", "_mapped")))
    return matched.groupBy("business_id").agg(
        F.coalesce(first["_mapped"], F.lit(OTHER_SECTOR)).alias("sector")
    )


def month_star_counts(master: DataFrame) -> DataFrame:
    """month, stars, n: master rows per calendar month (years pooled) and stars."""
    return master.groupBy(date_month().alias("month"), "stars").agg(F.count(F.lit(1)).alias("n"))


def five_stars_by_year(master: DataFrame, stars: int = 5) -> DataFrame:
    """year, sector, n: master rows with that many stars, ordered by year then sector (NULL first)."""
    counts = master.filter(F.col("stars") == stars).groupBy(date_year().alias("year"), "sector").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("year").asc_nulls_first(), F.col("sector").asc_nulls_first())


def in_listed_states(master: DataFrame, states=LISTED_STATES) -> DataFrame:
    return master.filter(F.col("state").isin(list(states)))


def star_report(master: DataFrame, states=LISTED_STATES, sectors=LISTED_SECTORS) -> DataFrame:
    """State totals and per-sector star histograms in one aggregation (grouping sets)."""
    base = in_listed_states(master, states).select("state", "sector", "stars")
    grouped = base.groupingSets([["state", "stars"], ["state", "sector", "stars"]], "state", "sector", "stars").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("sector").alias("_g")
    )
    is_total = F.col("_g") == 1
    kept = grouped.filter(is_total | F.col("sector").isin(list(sectors)))
    return kept.select(
        "state",
        F.when(~is_total, F.col("sector")).alias("sector"),
        "stars",
        is_total.alias("is_total"),
        "n",
    )


# --- jobs: validation -------------------------------------------------------------------------


def complete_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews in which every one of the nine review columns is present."""
    return complete(read_table(spark, folder, PLACE_REVIEWS))


def review_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per review column, rows with at least one NULL ('*'), and the row count; one scan."""
    reviews = read_table(spark, folder, PLACE_REVIEWS)
    any_null = F.lit(False)
    aggs = []
    for c in REVIEW_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(c))
        any_null = any_null | F.col(c).isNull()
    aggs.append(F.count_if(any_null).alias("*"))
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    counts = reviews.agg(*aggs)
    names = list(REVIEW_COLUMNS) + ["*"]
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n_null")) for c in names])
    )
    return counts.select(stacked, F.col("_rows").alias("n_rows"))


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews naming a place absent from the places file (NULL ids are not orphans)."""
    reviews = read_table(spark, folder, PLACE_REVIEWS).filter(F.col("business_id").isNotNull())
    places = read_table(spark, folder, PLACES)
    ids = places.select(F.col("business_id").alias("_id"))
    return reviews.join(ids, reviews["business_id"] == ids["_id"], "left_anti").select("review_id", "business_id")


def duplicate_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids on more than one row, with the number of distinct versions among those rows.

    Only ids already known to repeat have their full rows compared. The repeated ids are
    materialized, so Spark knows their size when it plans the semi-join with the full rows.
    """
    reviews = read_table(spark, folder, PLACE_REVIEWS).select(*REVIEW_COLUMNS)
    repeated = materialize(
        reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    )
    ids = repeated.select("review_id")
    rows = reviews.join(ids, "review_id", "left_semi")
    versions = rows.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("review_id").agg(F.count(F.lit(1)).alias("n_versions"))
    return repeated.join(per_id, "review_id").select("review_id", "n_rows", "n_versions")


def place_columns_renamed(spark: SparkSession, folder: str) -> DataFrame:
    """Place columns used by the analyses, renamed where they clash with review columns."""
    return rename_place_columns(read_table(spark, folder, PLACES))


def review_derived_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text, literal word list, length, year and month per complete review."""
    derived = derived_columns(complete(read_table(spark, folder, PLACE_REVIEWS, spread_rows=True)))
    return derived.select("review_id", "text_cleaned", "review_words", "review_length", "year", "month")


def review_ids_over_35_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows whose id is longer than 35 characters (a guard against malformed rows)."""
    reviews = read_table(spark, folder, PLACE_REVIEWS).select(*REVIEW_COLUMNS)
    return reviews.filter(F.length("review_id") > 35)


def place_review_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's published review count against the review rows naming it."""
    places = read_table(spark, folder, PLACES).groupBy("business_id").agg(F.max("review_count").alias("review_count"))
    reviews = read_table(spark, folder, PLACE_REVIEWS)
    counts = reviews.filter(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_review_rows"), F.count_if(is_complete()).alias("n_complete")
    )
    joined = places.join(counts, "business_id", "left")
    return joined.select(
        "business_id",
        "review_count",
        F.coalesce("n_review_rows", F.lit(0)).alias("n_review_rows"),
        F.coalesce("n_complete", F.lit(0)).alias("n_complete"),
    )


# --- jobs: master table and star reports ------------------------------------------------------


def review_business_master(spark: SparkSession, folder: str) -> DataFrame:
    """The master table behind every place-review analysis, written as parquet under the shared
    folder and returned from there (which also cuts the lineage for later use)."""
    master = master_table(read_table(spark, folder, PLACE_REVIEWS, spread_rows=True), read_table(spark, folder, PLACES))
    out = run_folder(spark, "review_business_master")
    master.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct state values among master rows, compared exactly."""
    return load_master(spark, folder).select("state").distinct()


def reviews_by_month_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows per calendar month (years pooled) and stars, ordered by month."""
    return month_star_counts(load_master(spark, folder)).orderBy("month", "stars")


def five_star_by_year_sector(spark: SparkSession, folder: str, stars: int = 5) -> DataFrame:
    """Five-star master rows per year and sector, ordered by year then sector (NULL first)."""
    return five_stars_by_year(load_master(spark, folder), stars)


def stars_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Review-star histogram per listed state over all sectors."""
    master = in_listed_states(load_master(spark, folder))
    return master.groupBy("state", "stars").agg(F.count(F.lit(1)).alias("n"))


def stars_by_state_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Review-star histogram per listed state and listed sector."""
    master = in_listed_states(load_master(spark, folder)).filter(F.col("sector").isin(list(LISTED_SECTORS)))
    return master.groupBy("state", "sector", "stars").agg(F.count(F.lit(1)).alias("n"))


def state_sector_star_report(spark: SparkSession, folder: str) -> DataFrame:
    """State totals plus per-sector histograms in one aggregation, written as one CSV report per
    sector (totals under sector=ALL) split by state, and returned as a table."""
    report = star_report(load_master(spark, folder))
    out = run_folder(spark, "state_sector_star_report")
    report.write.mode("error").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    files = table.withColumn("sector", F.when(F.col("is_total"), F.lit("ALL")).otherwise(F.col("sector")))
    write_partitioned_csv(files.select("sector", "state", "stars", "n"), f"{out}/reports", ["sector", "state"])
    return table


def reviews_in_state_sector(spark: SparkSession, folder: str, state: str = "AZ", sector: str = "Restaurants") -> DataFrame:
    """Master rows of one state and one sector: the filter behind one report cell."""
    master = load_master(spark, folder).filter((F.col("state") == state) & (F.col("sector") == sector))
    return master.select("review_id", "business_id", "stars", "date")


def reviews_in_listed_states(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows of places in the listed states."""
    return in_listed_states(load_master(spark, folder)).select("review_id", "business_id", "state", "stars")


def category_to_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's main sector derived from its detailed categories."""
    return map_categories(read_table(spark, folder, PLACES), read_table(spark, folder, CATEGORY_SECTORS))


def stars_by_state_mapped_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Star histogram per state and sector derived from categories, over all states. Reviews are
    counted per place before the one join, so a place with very many reviews is one small row."""
    places = read_table(spark, folder, PLACES)
    mapped = map_categories(places, read_table(spark, folder, CATEGORY_SECTORS)).withColumnRenamed("sector", "mapped_sector")
    listed = places.select("business_id", "state").join(mapped, "business_id")
    per_place = complete(read_table(spark, folder, PLACE_REVIEWS)).groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))
    return per_place.join(listed, "business_id").groupBy("state", "mapped_sector", "stars").agg(F.sum("n").alias("n"))


def monthly_star_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each star level within each calendar month. The month total is a window over the
    aggregated counts (at most five rows per month), not over raw rows."""
    master = load_master(spark, folder)
    counts = master.groupBy(date_year().alias("year"), date_month().alias("month"), "stars").agg(
        F.count(F.lit(1)).alias("n")
    )
    month = Window.partitionBy("year", "month")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(month))


def avg_review_stars_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review stars per place next to its published rating. Both sides are summed per place
    before the join; a place listed on several rows counts its reviews once for each."""
    reviews = complete(read_table(spark, folder, PLACE_REVIEWS)).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")
    )
    places = read_table(spark, folder, PLACES).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("stars").alias("business_stars")
    )
    n = (F.col("reviews") * F.col("rows")).alias("n")
    return reviews.join(places, "business_id").select("business_id", n, "avg_stars", "business_stars")


def top_places_by_state(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most reviewed places per state, ties to the smaller business_id. Reviews are counted
    per place before the join; a place listed on several rows counts them once for each."""
    reviews = complete(read_table(spark, folder, PLACE_REVIEWS)).groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    places = read_table(spark, folder, PLACES).groupBy("state", "business_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("name").alias("name")
    )
    counts = reviews.join(places, "business_id").withColumn("n", F.col("reviews") * F.col("rows"))
    ranked = top_k(counts, ["state"], [F.col("n").desc(), F.col("business_id").asc()], k)
    return ranked.select("state", "business_id", "name", "n", "rank")


def distinct_reviewers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct reviewers per state (a two-level aggregate: state and user, then state)."""
    master = load_master(spark, folder)
    return master.groupBy("state").agg(F.count_distinct("user_id").alias("n_reviewers"))


def approx_distinct_reviewers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per state from HyperLogLog sketches merged across tasks."""
    return approx_distinct(load_master(spark, folder), ["state"], "user_id", "n_reviewers")


def review_votes_by_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Useful, funny and cool votes summed per review star level over master rows."""
    master = load_master(spark, folder)
    return master.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("useful").cast("bigint").alias("useful"),
        F.sum("funny").cast("bigint").alias("funny"),
        F.sum("cool").cast("bigint").alias("cool"),
    )


def reviewer_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many reviewers wrote each number of complete reviews (repeated rows counted each time):
    a per-user count, then a count of users per review count; both aggregates combine map-side,
    so a reviewer with very many reviews does not gather in one task."""
    reviews = complete(read_table(spark, folder, PLACE_REVIEWS))
    per_user = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    return per_user.groupBy("n_reviews").agg(F.count(F.lit(1)).alias("n_reviewers"))
