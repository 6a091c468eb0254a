"""Files with line breaks in quoted fields, read in many ranges."""

import os
import random
import tempfile

from tally.sources.quoted_records import read_quoted_csv


def test_every_range_finds_its_records(spark):
    """Made-up records with line breaks, quotes, separators and carriage returns, some longer than a range."""
    rng = random.Random(1)
    rows = [(i, rng.choice([None, "", " x ", "".join(rng.choices('ab\n\n"^\r,', k=rng.randint(1, 60))), 'long "\n' * 300]), rng.choice([None, 2.5])) for i in range(400)]
    quoted = lambda text: "" if text is None else '"' + text.replace('"', '""') + '"'
    path = os.path.join(tempfile.mkdtemp(prefix="tally-records-"), "file.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("id^text^more^value\n" + "".join(f"{i}^{quoted(t)}^ignored^{'' if v is None else v}\n" for i, t, v in rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        table = read_quoted_csv(spark, path, {"id": "int", "value": "double", "text": "string"}, "^")
        assert spark.read.text(path).rdd.getNumPartitions() > 50
        assert sorted(map(tuple, table.collect())) == [(i, v, t) for i, t, v in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
