"""Relational databases over JDBC: parallel range scans and batched appends.

A scan is split into ``num_partitions`` ranges of a numeric column whose
bounds are read from the database first, so each executor reads one range
and no single connection streams the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses covering every value of ``column`` (NULLs in the first)."""
    if upper < lower or num_partitions <= 1:
        return ["1 = 1"]
    step = max(1, -(-(upper - lower + 1) // num_partitions))
    preds = []
    start = lower
    while start <= upper:
        end = start + step
        preds.append(f"{column} >= {start} AND {column} < {end}")
        start = end
    preds[0] = f"({preds[0]}) OR {column} IS NULL OR {column} < {lower}"
    preds[-1] = f"({preds[-1]}) OR {column} >= {upper}"
    return preds


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              split_column: str | None = None, num_partitions: int = 1,
              schema: T.StructType | None = None) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) q`` subquery) in parallel ranges of
    ``split_column``; columns are cast to ``schema`` when given."""
    if split_column and num_partitions > 1:
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
                            properties=properties).first()
        )
        lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
        if lo is not None:
            df = spark.read.jdbc(url, table, predicates=range_predicates(split_column, int(lo), int(hi),
                                                                         num_partitions),
                                 properties=properties)
        else:
            df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])
    return df


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_rows: int = 10_000) -> None:
    """Append ``df`` in batched inserts; one transaction per partition."""
    (df.write.mode("append")
     .option("batchsize", str(batch_rows))
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=properties))
