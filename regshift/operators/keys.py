"""Dense, deterministic surrogate keys for tables of any size.

A global ``row_number`` would sort every row in one task. Instead rows are
range-partitioned on the ordering columns and sorted within partitions; the
result is checkpointed so that the sampled range boundaries cannot change on
re-evaluation; a running sum over the partitions' row counts gives each its
offset, and a row's id is that offset plus its position in the partition. The number of
ranges starts at ``spark.sql.shuffle.partitions`` and adaptive execution
merges small neighbours, so on a cluster that setting should be sized for
the largest keyed table (about its bytes / 128 MB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regshift.operators.joins import skew_join
from regshift.session import checkpoint_root


def assign_dense_ids(df: DataFrame, order: list[Column | str], id_col: str = "id",
                     start: int = 1, num_partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows ``start, start+1, ...`` in ``order``.

    Ties in ``order`` are broken by the row's other columns so that ids do
    not depend on how the input is split. With ``distinct``, equal rows count once;
    they share a range, so dropping repeats costs no shuffle of its own.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    named = {o for o in order if isinstance(o, str)}
    full_order = list(order) + [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    # Without a fixed count, adaptive execution merges adjacent small ranges
    # (order is kept); offsets below come from the partitions as written.
    ranged = df.repartitionByRange(num_partitions, *full_order) if num_partitions else \
        df.repartitionByRange(*full_order)
    if distinct:
        ranged = ranged.distinct()
    ranged = ranged.sortWithinPartitions(*full_order).checkpoint(eager=True)
    tagged = ranged.withColumn("_kpid", F.spark_partition_id()).withColumn(
        "_kpos", F.monotonically_increasing_id()
    )
    # One row for each partition, whatever the table's size, so every task can hold it.
    earlier = Window.orderBy("_kpid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_kpid").count().select(
        "_kpid", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_koffset"))
    position = F.col("_kpos") - F.shiftleft(F.col("_kpid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_kpid").withColumn(
        id_col, (F.lit(start) + F.col("_koffset") + position).cast("long")
    ).drop("_kpid", "_kpos", "_koffset")


def number_within(df: DataFrame, group: str, order: list[Column | str], number: str = "position") -> DataFrame:
    """``df`` with the rows of each ``group`` numbered from 1 in ``order``; rows without a group are left out.

    All rows are numbered in one go and each group's first number is taken off, so
    a group of any size is spread over tasks, unlike in a window.
    """
    keyed = assign_dense_ids(df.where(F.col(group).isNotNull()), [F.col(group), *order], "_kid")
    first = keyed.groupBy(group).agg(F.min("_kid").alias("_kfirst"))
    return skew_join(keyed, first, group).withColumn(number, F.col("_kid") - F.col("_kfirst") + 1).drop("_kid", "_kfirst")
