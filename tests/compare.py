"""Helpers that compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("product_review_lines", "places", "place_reviews", "bike_trips", "category_sectors", "stop_words")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            return tuple(sorted((normalize(k), normalize(v)) for k, v in zip(value["key"], value["value"])))
        if all(isinstance(k, str) for k in value) and not _looks_like_map(value):
            return tuple(normalize(v) for v in value.values())
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _looks_like_map(value: dict) -> bool:
    return not set(value) <= {"word", "n", "k", "v"}


def spark_rows(df):
    return [normalize(tuple(r)) for r in df.collect()]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [normalize(tuple(r)) for r in rows]


def assert_same_rows(actual, expected, ordered=False):
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert a == e, f"{len(actual)} vs {len(expected)} rows; missing {missing}; extra {extra}"
