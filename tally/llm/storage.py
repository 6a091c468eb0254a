"""Intermediate tables on shared storage."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame

from tally.session import run_folder

# Folders that hold the tables made here, by table.
_folders: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
MOST_BUCKETS = 10_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the cluster's shared folder and read it back.

    Later steps start from the files: nothing is computed twice, columns are pruned, and losing an
    executor never reaches back beyond the written table.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path, None
    return table


def stored_by(df: DataFrame, name: str, column: str, buckets: int) -> DataFrame:
    """Like ``stored``, dealt out by ``column``, so that joins and groups by it need no shuffle."""
    spark = df.sparkSession
    path, table_name = run_folder(spark, name), f"tally_{name}_{uuid.uuid4().hex}"
    buckets = max(1, min(buckets, MOST_BUCKETS))
    dealt = df.repartition(buckets, column).write.option("path", path).bucketBy(buckets, column).sortBy(column)
    dealt.saveAsTable(table_name)
    table = spark.table(table_name)
    _folders[table] = path, table_name
    return table


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` to be joined by a shuffle, for tables with a row per document or link.

    Stored rows take several times the size of their files in memory. Going by the files, Spark
    would gather such a table on the driver to broadcast it.
    """
    return df.hint("merge")


def discard(*tables: DataFrame) -> None:
    """Delete tables made by ``stored`` or ``stored_by``, when all that was derived from them is written."""
    for table in tables:
        path, name = _folders.pop(table)
        spark = table.sparkSession
        if name:
            spark.sql(f"DROP TABLE {name}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
