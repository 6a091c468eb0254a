"""Running a streaming query until the available input is drained.

Outputs and checkpoints live in one run folder under the shared root (``spark.checkpoint.dir``).
Calling a job again with the same run folder resumes from the checkpoint and only reads new files.
Nothing already written is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import run_folder


def resolve_folder(spark: SparkSession, name: str, folder: str | None) -> str:
    return folder.rstrip("/") if folder else run_folder(spark, name)


def drain_append(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append rows to a parquet table; the file sink's log makes each row appear exactly once."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def drain_complete(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run an aggregate in complete mode. After each micro-batch the whole current result
    (optionally reshaped by ``finish``) is written to a new folder ``epoch=<id>/attempt=<uuid>``
    under ``out``; nothing is overwritten or deleted. A replayed batch writes another attempt with
    the same rows, and readers take the latest epoch (``read_complete_result``)."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("error").parquet(f"{out}/epoch={epoch_id}/attempt={uuid.uuid4().hex}")

    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def drain_updates(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Run an aggregate in update mode: each micro-batch adds the rows that it changed to ``out``. A
    replayed batch adds the same rows again, so readers must take the last or best row of each key."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(out)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_if_written(spark: SparkSession, out: str, schema: str) -> DataFrame | None:
    """The table at ``out``, or None if there is none yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(out)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_result(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """An appended output table, or an empty one of ``schema`` when nothing was written yet."""
    written = _read_if_written(spark, out, schema)
    return spark.createDataFrame([], schema) if written is None else written


def read_complete_result(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The result of the latest micro-batch written by ``drain_complete``: the highest epoch, and
    of its committed attempts (uncommitted ones hold no visible files) the first by name."""
    written = _read_if_written(spark, out, f"{schema}, epoch bigint, attempt string")
    if written is None:
        return spark.createDataFrame([], schema)
    latest = written.agg(F.max("epoch")).scalar()
    in_latest = written.filter(F.col("epoch") == latest)
    first = in_latest.agg(F.min("attempt")).scalar()
    columns = [field.split()[0] for field in schema.split(",")]
    return in_latest.filter(F.col("attempt") == first).select(*columns)
