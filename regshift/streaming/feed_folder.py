"""The per-MAC allow-list kept current while allow-list files arrive in a folder.

Each file is read once, whole, in the batch after its arrival, and its lines are
numbered there. A batch writes one row per MAC: how often its files list it, and
its last line. Those rows add up to the same result in any order of arrival, so the
stream needs no state of its own. Files must be moved into the folder complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.operators import feed as feed_ops
from regshift.sources.feed_files import line_columns, number_lines
from regshift.streaming.allowlist import _has_updates
from regshift.streaming.sinks import batch_writer


def run_feed_folder_stream(spark: SparkSession, folder: str, root: str, glob: str | None = "*.csv",
                           name_from_folder: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Take in all files of ``folder`` that have arrived since the last run (then stop); return the allow-list.

    ``root`` holds the checkpoint and the batches, and a run over the same ``root`` goes on
    where the last one stopped. Files are named as in ``scan_feed_files``.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    write = batch_writer(f"{root}/updates")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        accepted = feed_ops.accepted_lines(number_lines(batch))
        last = F.max(F.struct("file_name", "line_no", "hostname")).alias("last")
        write(accepted.groupBy("mac").agg(last, F.count("*").alias("n_lines")), batch_id)

    reader.text(folder).select(*line_columns(name_from_folder)).writeStream.foreachBatch(take_in) \
        .option("checkpointLocation", f"{root}/_checkpoints/files").trigger(availableNow=True).start().awaitTermination()
    return listed_so_far(spark, root)


def listed_so_far(spark: SparkSession, root: str) -> DataFrame:
    """(mac, hostname, n_lines) over all batches: the hostname of the last line by file name and line number."""
    if not _has_updates(spark, f"{root}/updates"):
        return spark.createDataFrame([], "mac string, hostname string, n_lines bigint")
    # A batch that was repeated after a failure has written the same rows twice.
    once = spark.read.parquet(f"{root}/updates").groupBy("batch_id", "mac") \
        .agg(F.max("last").alias("last"), F.max("n_lines").alias("n_lines"))
    return once.groupBy("mac").agg(F.max("last").alias("last"), F.sum("n_lines").alias("n_lines")) \
        .select("mac", "last.hostname", "n_lines")
