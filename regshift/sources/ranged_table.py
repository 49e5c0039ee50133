"""A target table kept in ranges of a key, so that deletions rewrite only the ranges they touch.

Rows lie in ``rows/attempt=<unique>/<range>/``; the small ``log`` says which of those
folders make up each range. A deletion writes the rows that stay in the touched ranges
to new folders and then adds one entry to the log, which publishes all of them at once.
Earlier files are never changed, so whoever reads the table meanwhile sees the state
it had, and a write that fails leaves no trace in the table. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regshift.operators.joins import skew_join
from regshift.session import saved
from regshift.sources.target_store import _fs_exists

#: Key values in one range.
DEFAULT_SPAN = 1_000_000

LOG_SCHEMA = "version long, attempt string, id_range long, n_rows long, replaces boolean"


class RangedTable:
    """Rows of ``schema`` under ``root``, in ranges of ``span`` values of the integer column ``key``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "id", span: int = DEFAULT_SPAN):
        self.spark, self.root, self.schema, self.key, self.span = spark, root.rstrip("/"), schema, key, span

    def _range(self):
        """Range of a row; rows without a key share range -1 with the first negative keys."""
        return F.coalesce(F.floor(F.col(self.key) / self.span), F.lit(-1)).cast("long").alias("id_range")

    def _log(self) -> DataFrame:
        if not _fs_exists(self.spark, f"{self.root}/log"):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")

    def _files(self, *attempt: str) -> DataFrame:
        columns = [*self.schema, T.StructField("attempt", T.StringType()), T.StructField("id_range", T.LongType())]
        return self.spark.read.schema(T.StructType(columns)).option("basePath", f"{self.root}/rows") \
            .parquet("/".join([self.root, "rows", *attempt]))

    def _rows(self, ranges: DataFrame | None = None) -> DataFrame:
        """The table's rows with their ``id_range``, of the given ranges only if there are any given."""
        if not _fs_exists(self.spark, f"{self.root}/rows"):
            return self.spark.createDataFrame([], self.schema).withColumn("id_range", F.lit(None).cast("long"))
        replaced = F.max(F.when(F.col("replaces"), F.col("version"))).over(Window.partitionBy("id_range"))
        current = self._log().withColumn("since", F.coalesce(replaced, F.lit(0))).where("version >= since AND n_rows > 0")
        if ranges is not None:
            current = current.join(ranges, "id_range", "left_semi")
        # The log is filtered and small, so its folders prune the scan at run time.
        return self._files().join(current.select("attempt", "id_range"), ["attempt", "id_range"], "left_semi").drop("attempt")

    def read(self) -> DataFrame:
        return self._rows().drop("id_range")

    def append(self, rows: DataFrame) -> None:
        """Add rows, cast to the table's schema; no existing range is rewritten."""
        typed = rows.select(*(F.col(f.name).cast(f.dataType) for f in self.schema))
        self._publish(typed.withColumn("id_range", self._range()))

    def delete(self, keys: DataFrame) -> DataFrame:
        """Delete the rows whose value is among those of the one column of ``keys``, and return them.

        Nulls match nothing. By the table's own key, only the ranges of ``keys`` are searched.
        """
        [column] = keys.columns
        keys = saved(keys.where(F.col(column).isNotNull()).distinct())
        searched = keys.select(self._range()).distinct() if column == self.key else None
        removed = saved(skew_join(self._rows(searched), keys, column, "left_semi"))
        touched = saved(removed.select("id_range").distinct())
        if not touched.isEmpty():
            self._publish(skew_join(self._rows(touched), keys, column, "left_anti"), touched)
        return removed.select(*self.schema.names)

    def _publish(self, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Write rows to folders of their own, then enter them in the log, instead of what ``replaced`` ranges held."""
        attempt = f"w{uuid.uuid4().hex}"
        # Rebalancing gives each range few files and still splits a range that holds very many rows.
        rows.select(*self.schema.names, "id_range").hint("rebalance", "id_range") \
            .write.partitionBy("id_range").parquet(f"{self.root}/rows/attempt={attempt}")
        entries = self._files(f"attempt={attempt}").groupBy("id_range").agg(F.count("*").alias("n_rows"))
        if replaced is not None:
            entries = replaced.join(entries, "id_range", "left")
        version = (self._log().agg(F.max("version")).first()[0] or 0) + 1
        entries.select(F.lit(version).cast("long").alias("version"), F.lit(attempt).alias("attempt"), "id_range",
                       F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), F.lit(replaced is not None).alias("replaces")) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/log")
