"""Column expressions agree with Python's string methods and with worked cases."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from tally.functions.text import field_from_end, split_single_space, split_whitespace, strip_punctuation, strip_whitespace
from tally.functions.trips import gender_code, gender_value, start_day, start_time_of_day, usable_year

PUNCT = {ord(c): None for c in string.punctuation}
WHITESPACE_CHARS = [chr(c) for c in range(0x110000) if chr(c).isspace()]
TEXT = st.text(
    alphabet=st.one_of(st.sampled_from(WHITESPACE_CHARS + list(string.punctuation) + ["a", "B", "é", "«", "😀"]), st.characters()),
    max_size=30,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokenizers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        strip_punctuation("t").alias("p"),
        split_whitespace(strip_punctuation("t")).alias("w"),
        strip_whitespace("t").alias("s"),
        split_single_space("t").alias("sp"),
    ).collect()
    for t, r in zip(texts, rows):
        assert r.p == t.translate(PUNCT)
        assert r.w == t.translate(PUNCT).split()
        assert r.s == t.strip()
        assert r.sp == t.split(" ")


def test_worked_text_cases(spark):
    df = spark.createDataFrame([(" on/off\tisn't «ok» - ",)], "t string")
    row = df.select(split_whitespace(strip_punctuation("t")).alias("w")).first()
    assert row.w == ["onoff", "isnt", "«ok»"]


def test_fields_counted_from_the_end(spark):
    # Made-up review lines: a caret in the content keeps only its tail.
    df = spark.createDataFrame(
        [('1^1^a^b^2016-01-01^false^"hi there^5.00',), ("1^2^t^2016-01-01^false^head^tail^4.00",), ("no caret",)],
        "line string",
    )
    rows = df.select(field_from_end("line", "^", -2).alias("c"), field_from_end("line", "^", -1).alias("r")).collect()
    assert [(r.c, r.r) for r in rows] == [('"hi there', "5.00"), ("tail", "4.00"), (None, "no caret")]


def test_trip_fields(spark):
    df = spark.createDataFrame(
        [("2015-02-03 01:00:00+05", " 1990 ", "1.0"), ("2018-01-01 08:15:27.4340+00", "", "2"), ("2018-01-02 09:00:00", "abc", "01"), ("nospace", None, "1.5")],
        "s string, y string, g string",
    )
    rows = df.select(
        start_day("s").alias("d"), start_time_of_day("s").alias("t"), usable_year("y").alias("y"),
        gender_value("g").alias("gv"), gender_code("g").alias("gc"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("2015-02-03", "01:00:00", 1990, 1.0, 1),
        ("2018-01-01", "08:15:27.4340", None, 2.0, 2),
        ("2018-01-02", "09:00:00", None, 1.0, 1),
        ("nospace", "", None, 1.5, None),
    ]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(1880, 2010)), min_size=1, max_size=60))
def test_lower_median_matches_statistics(spark, rows):
    import statistics

    from tally.operators.stats import lower_median

    df = spark.createDataFrame(rows, "g int, y int")
    got = {r.g: int(r.m) for r in df.groupBy("g").agg(lower_median("y").alias("m")).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        expected[g] = statistics.median_low([y for gg, y in rows if gg == g])
    assert got == expected
