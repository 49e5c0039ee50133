"""Idempotent per-batch sink for update-mode streaming aggregates."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch to a new folder
    ``folder/batch_id=<id>/attempt=<unique>``; a replayed batch adds an
    attempt holding the same rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(
            f"{folder}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}")

    return write


def stream_reader(spark: SparkSession, schema, path: str, files_per_batch: int | None = None):
    """A Parquet stream over ``path``: a folder where files arrive, or one
    file (streamed from its folder, filtered to its name)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
    return reader.parquet(path)


def latest_per_key(spark: SparkSession, folder: str, keys: list[str], values: list[str]) -> DataFrame:
    """The row of each key from the latest batch that changed it (attempts
    of one batch hold the same rows, so any of them will do)."""
    updates = spark.read.parquet(folder)
    latest = F.max_by(F.struct(*values), F.struct("batch_id", "attempt")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
