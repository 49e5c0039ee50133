"""Helpers shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regshift.session import apply_runtime_settings, fresh_folder
from regshift.sources.tables import Snapshot


def open_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    apply_runtime_settings(spark)
    return Snapshot(spark, data_dir)


class RunFolder:
    """Output folder of one job run; ``path(name)`` names one output inside it."""

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else fresh_folder(spark, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_parquet(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it read back (this also cuts its lineage)."""
        target = self.path(name)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)
