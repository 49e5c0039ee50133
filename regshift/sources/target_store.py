"""The target database as a folder of Parquet tables.

Tables are only ever appended to, parents before children, and each write
is one atomic job commit: a failed append leaves no rows behind, and
nothing already in a table is rewritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift import schemas

# Rows per Parquet file when appending (one batch of a bulk load).
DEFAULT_BATCH_ROWS = 1_000_000


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class TargetStore:
    """Append-only target tables under ``root``, one Parquet folder each."""

    def __init__(self, spark: SparkSession, root: str, batch_rows: int = DEFAULT_BATCH_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batch_rows = batch_rows

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return _fs_exists(self.spark, self.path(table))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` (cast to the table's declared schema) and return the
        table as it then stands."""
        schema = schemas.TARGET_TABLES.get(table)
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema]) if schema else df
        rows.write.mode("append").option("compression", "zstd").option("maxRecordsPerFile", self.batch_rows).parquet(self.path(table))
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        schema = schemas.TARGET_TABLES.get(table)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(table))

    # Dimension tables.

    def dimension_labels(self, table: str) -> DataFrame:
        """(id, label) rows a target dimension table holds; none when it does
        not exist yet."""
        from regshift.operators.dimensions import LABEL_COLUMN

        if not self.exists(table):
            return self.spark.createDataFrame([], "id bigint, label string")
        return self.read(table).select("id", F.col(LABEL_COLUMN[table]).alias("label"))

    def append_dimensions(self, rows: DataFrame) -> DataFrame:
        """Append (table_name, id, label, nombre) rows to the five dimension
        tables and return what they then hold, in the same shape."""
        from regshift.operators.dimensions import LABEL_COLUMN, TARGET_DIMENSIONS

        out = None
        for table in TARGET_DIMENSIONS:
            part = rows.where(F.col("table_name") == table)
            label = LABEL_COLUMN[table]
            cols = [F.col("id"), F.col("label").alias(label)]
            if label == "descripcion":
                cols.append(F.col("nombre"))
            back = self.append(table, part.select(*cols))
            shaped = back.select(
                F.lit(table).alias("table_name"), "id", F.col(label).alias("label"),
                (F.col("nombre") if label == "descripcion" else F.lit(None).cast("string")).alias("nombre"),
            )
            out = shaped if out is None else out.unionByName(shaped)
        return out

    def extend_dimensions(self, legacy: dict[str, DataFrame]) -> DataFrame:
        """Add the legacy labels each dimension table lacks, numbered after
        its largest id, and return what the tables then hold. Running it
        again over the same legacy tables appends nothing."""
        from regshift.operators.dimensions import TARGET_DIMENSIONS, extend_dimensions

        held = {table: self.dimension_labels(table) for table in TARGET_DIMENSIONS}
        rows = extend_dimensions(legacy, held)
        return self.append_dimensions(rows)
