"""The command line runs an analysis by name and writes its result as parquet."""

import os
import tempfile

from tally.__main__ import main
from tally.plans import trips

from .compare import assert_same_rows, spark_rows


def test_writes_the_named_analysis(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="tally-cli-"), "result")
    main(["gender_counts_by_usertype", sf001, "--out", out])
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(trips.gender_counts_by_usertype(spark, sf001)))
