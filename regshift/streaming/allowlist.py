"""The per-MAC allow-list kept current while feed lines arrive.

Lines are parsed as they arrive; lines that cannot be parsed go to a
quarantine sink. Per MAC the state holds the hostname of the line with the
largest (file name, line number) seen so far, whatever the arrival order,
and the number of accepted lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift import schemas
from regshift.operators import feed as feed_ops
from regshift.streaming.sinks import batch_writer, latest_per_key, stream_reader


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return stream_reader(spark, schemas.FEED_LINE, source, files_per_batch)


def allowlist_state(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: mac, hostname (of the largest position), n_lines."""
    return (
        feed_ops.accepted_lines(lines)
        .groupBy("mac")
        .agg(F.max_by("hostname", feed_ops.line_position()).alias("hostname"),
             F.count("*").alias("n_lines"))
    )


def run_allowlist_stream(spark: SparkSession, source: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Process every feed line available under ``source`` (then stop) and
    return the current allow-list. ``root`` holds checkpoints, the quarantine
    and the per-batch updates; rerunning with the same ``root`` resumes."""
    lines = read_feed_stream(spark, source, files_per_batch)
    quarantine = (
        feed_ops.rejected_lines(lines).writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
        .trigger(availableNow=True).start()
    )
    state = (
        allowlist_state(lines).writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{root}/updates"))
        .option("checkpointLocation", f"{root}/_checkpoints/allowlist")
        .trigger(availableNow=True).start()
    )
    quarantine.awaitTermination()
    state.awaitTermination()
    return current_allowlist(spark, root)


def current_allowlist(spark: SparkSession, root: str) -> DataFrame:
    if not _has_updates(spark, f"{root}/updates"):
        return spark.createDataFrame([], "mac string, hostname string, n_lines bigint")
    return latest_per_key(spark, f"{root}/updates", ["mac"], ["hostname", "n_lines"])


def _has_updates(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))
