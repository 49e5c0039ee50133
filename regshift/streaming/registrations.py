"""Newly registered MACs that the allow-list lacks, flagged as they arrive.

Registrations stream in; the allow-list is a fixed table joined to every
micro-batch. State is kept per (MAC, serial) so that both the row count and
the number of distinct serials per MAC stay exact under any batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift import schemas
from regshift.streaming.allowlist import _has_updates
from regshift.streaming.sinks import batch_writer, latest_per_key, stream_reader


def unlisted_registrations(macs: DataFrame, listed: DataFrame) -> DataFrame:
    """Streaming aggregate (mac, serial, n) of registrations whose MAC the
    feed does not list exactly."""
    flags = listed.select("mac").distinct().withColumn("_listed", F.lit(True))
    rows = macs.where(F.col("mac").isNotNull()).join(flags, "mac", "left").where(F.col("_listed").isNull())
    return rows.groupBy("mac", "serial").agg(F.count("*").alias("n"))


def run_registration_check(spark: SparkSession, source: str, listed: DataFrame, root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Process every registration available under ``source`` and return
    (mac, n_rows, n_serials) per unlisted MAC; reruns over ``root`` resume."""
    macs = stream_reader(spark, schemas.MACS, source, files_per_batch)
    query = (
        unlisted_registrations(macs, listed).writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{root}/updates"))
        .option("checkpointLocation", f"{root}/_checkpoints/registrations")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not _has_updates(spark, f"{root}/updates"):
        return spark.createDataFrame([], "mac string, n_rows bigint, n_serials bigint")
    per_serial = latest_per_key(spark, f"{root}/updates", ["mac", "serial"], ["n"])
    return per_serial.groupBy("mac").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count("*").alias("n_serials"))
