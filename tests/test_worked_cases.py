"""Jobs on small made-up tables, each built to hit one rule: floored means, tie orders, stop
words after punctuation, state totals across sectors, category order, lower medians, gender
codes and first-ride ties."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tally.plans import place_reviews, product_reviews, review_words, trips

REVIEW_SCHEMA = pa.schema(
    [("review_id", pa.string()), ("user_id", pa.string()), ("business_id", pa.string()), ("stars", pa.int32()),
     ("date", pa.string()), ("text", pa.string()), ("useful", pa.int32()), ("funny", pa.int32()), ("cool", pa.int32())]
)
PLACE_SCHEMA = pa.schema(
    [("business_id", pa.string()), ("name", pa.string()), ("neighborhood", pa.string()), ("city", pa.string()),
     ("state", pa.string()), ("postal_code", pa.string()), ("stars", pa.float64()), ("review_count", pa.int32()),
     ("is_open", pa.int32()), ("categories", pa.string()), ("sector", pa.string())]
)


def tables(**named):
    folder = tempfile.mkdtemp(prefix="tally-cases-")
    defaults = {
        "stop_words": pa.table({"word": ["the", "a", "don't"]}),
        "category_sectors": pa.table({"category": ["Brand#1", "Brand#2", "ECONOMY", "PROMO"], "sector": ["Nightlife", "Education", "Restaurants", "Shopping"]}),
    }
    defaults.update(named)
    for name, table in defaults.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def lines_table(lines):
    return pa.table({"line_no": list(range(1, len(lines) + 1)), "line": lines})


def review(rid, business, stars, text, date="2016-05-01"):
    return {"review_id": rid, "user_id": "u", "business_id": business, "stars": stars, "date": date, "text": text, "useful": 0, "funny": 0, "cool": 0}


def place(bid, state, sector, city="Town", categories=None):
    return {"business_id": bid, "name": "n", "neighborhood": "", "city": city, "state": state, "postal_code": "1",
            "stars": 4.0, "review_count": 1, "is_open": 1, "categories": categories, "sector": sector}


def test_average_is_floored_and_counts_wordless_reviews(spark):
    folder = tables(product_review_lines=lines_table(["1^1^t^d^v^ a b c^5.00", "1^2^t^d^v^d e^5.00", "1^3^t^d^v^!!!^5.00", "1^4^t^d^v^x^5.0", "broken line"]))
    rows = {r.rating: tuple(r) for r in product_reviews.avg_length_by_rating(spark, folder).collect()}
    assert rows == {"5.00": ("5.00", 3, 5, 1), "5.0": ("5.0", 1, 1, 1)}
    rejected = [tuple(r) for r in product_reviews.rejected_product_lines(spark, folder).collect()]
    assert rejected == [(5, "broken line")]


def test_product_ranking_breaks_ties_to_the_greater_word(spark):
    folder = tables(product_review_lines=lines_table(["1^1^t^d^v^b b a Z é^4.00"]))
    rows = [(r.word, r.n) for r in product_reviews.top_words_by_rating(spark, folder, k=3).orderBy("rank").collect()]
    assert rows == [("b", 2), ("é", 1), ("a", 1)]


def test_stop_words_apply_after_punctuation(spark):
    folder = tables(
        place_reviews=pa.Table.from_pylist([review("r1", "b1", 5, "The soup, don't")], REVIEW_SCHEMA),
        places=pa.Table.from_pylist([place("b1", "AZ", "Restaurants")], PLACE_SCHEMA),
    )
    words = sorted(r.word for r in review_words.top_words_by_city(spark, folder).collect())
    assert words == ["dont", "soup"]


def test_state_totals_cover_every_sector(spark):
    folder = tables(
        place_reviews=pa.Table.from_pylist(
            [review("r1", "b1", 5, "x"), review("r2", "b2", 5, "y"), review("r3", "b3", 5, "z"), review("r4", "b1", None, "w")],
            REVIEW_SCHEMA,
        ),
        places=pa.Table.from_pylist(
            [place("b1", "AZ", "Restaurants"), place("b2", "AZ", "Real Estate"), place("b3", "AZ", None), place("b3", "AZ", None)],
            PLACE_SCHEMA,
        ),
    )
    totals = [tuple(r) for r in place_reviews.stars_by_state(spark, folder).collect()]
    assert totals == [("AZ", 5, 4)]
    detail = [tuple(r) for r in place_reviews.stars_by_state_sector(spark, folder).collect()]
    assert detail == [("AZ", "Restaurants", 5, 1)]
    report = sorted((tuple(r) for r in place_reviews.state_sector_star_report(spark, folder).collect()), key=lambda r: r[3], reverse=True)
    assert report == [("AZ", None, 5, True, 4), ("AZ", "Restaurants", 5, False, 1)]


def test_first_mapped_category_wins(spark):
    folder = tables(
        places=pa.Table.from_pylist(
            [place("b1", "AZ", None, categories="x; PROMO;ECONOMY"), place("b2", "AZ", None, categories="x;"), place("b3", "AZ", None)],
            PLACE_SCHEMA,
        ),
    )
    rows = dict((r.business_id, r.sector) for r in place_reviews.category_to_sector(spark, folder).collect())
    assert rows == {"b1": "Shopping", "b2": "Other", "b3": "Other"}


def trips_table(rows):
    return pa.table({
        "seq": [r[0] for r in rows], "starttime": [r[1] for r in rows], "birth_year": [r[2] for r in rows],
        "gender": [r[3] for r in rows], "usertype": ["Subscriber"] * len(rows), "start_station_id": [1] * len(rows),
    })


def test_median_is_the_older_middle_rider(spark):
    folder = tables(bike_trips=trips_table([
        (1, "2018-01-01 08:00:00+00", "1970", "1"), (2, "2018-01-01 09:00:00+00", "1980", "1.0"),
        (3, "2018-01-01 10:00:00+00", "1990", "2"), (4, "2018-01-01 11:00:00+00", "2000", "0"),
        (5, "2018-01-01 12:00:00+00", "", ""),
    ]))
    assert [tuple(r) for r in trips.median_age(spark, folder).collect()] == [(38,)]
    assert [tuple(r) for r in trips.gender_counts(spark, folder).collect()] == [(2, 1)]


def test_no_usable_year_gives_no_median_row(spark):
    folder = tables(bike_trips=trips_table([(1, "2018-01-01 08:00:00+00", "", "1")]))
    assert trips.median_age(spark, folder).collect() == []
    assert [tuple(r) for r in trips.gender_counts(spark, folder).collect()] == [(1, 0)]


def test_first_ride_ties_go_to_file_order(spark):
    folder = tables(bike_trips=trips_table([
        (1, "2018-02-01 09:00:00+00", "1990", "1"), (2, "2018-02-01 08:00:00+00", "", "1"),
        (3, "2018-02-01 08:00:00+05", "1980", "1"),
    ]))
    assert [tuple(r) for r in trips.first_ride_per_day(spark, folder).collect()] == [("2018-02-01", "08:00:00", None)]


def test_report_lines_list_each_ratings_top_words_in_rank_order(spark, sf001):
    ranked = {}
    for r in product_reviews.top_words_by_rating(spark, sf001).collect():
        ranked.setdefault(r.rating, []).append((r.rank, r.n, r.word))
    lines = [tuple(r) for r in product_reviews.top_words_report_lines(spark, sf001).collect()]
    assert [rating for rating, _ in lines] == sorted(ranked)
    for rating, line in lines:
        pairs = ", ".join(f"({n}, '{w}')" for _, n, w in sorted(ranked[rating]))
        assert line == f"{rating} star rating :  [{pairs}]"


def test_partitioned_report_round_trips_sector_names(spark):
    from tally.sources.sinks import write_partitioned_csv

    out = os.path.join(tempfile.mkdtemp(prefix="tally-report-"), "report")
    rows = [("Beauty & Spas", "AZ", 5, 3), ("ALL", "AZ", 5, 4), ("Public Services & Government", "QC", 1, 1)]
    df = spark.createDataFrame(rows, "sector string, state string, stars int, n bigint")
    write_partitioned_csv(df, out, ["sector", "state"])
    back = spark.read.option("header", True).option("inferSchema", True).csv(out)
    got = sorted((r.sector, r.state, r.stars, r.n) for r in back.collect())
    assert got == sorted(rows)


def test_literal_review_length_counts_single_space_tokens(spark):
    folder = tables(
        place_reviews=pa.Table.from_pylist(
            [review("r1", "b1", 4, "a - b"), review("r2", "b1", 4, "!"), review("r3", "b1", 4, "x\ty  z")], REVIEW_SCHEMA
        ),
    )
    rows = {r.review_id: (r.review_length, r.review_words) for r in place_reviews.review_derived_columns(spark, folder).collect()}
    assert rows == {"r1": (3, ["a", "", "b"]), "r2": (1, [""]), "r3": (3, ["x\ty", "", "z"])}


def test_multi_line_records_stay_whole(spark):
    from tally.sources.csv_files import read_csv_inferred, read_csv_strings

    folder = tempfile.mkdtemp(prefix="tally-csv-")
    path = os.path.join(folder, "reviews.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('review_id,text,stars\n1,"first line\nsecond line",5\n')
    assert [tuple(r) for r in read_csv_inferred(spark, path).collect()] == [(1, "first line\nsecond line", 5)]
    rows = read_csv_strings(spark, path).collect()
    assert [tuple(r) for r in rows] == [("1", "first line\nsecond line", "5")]
