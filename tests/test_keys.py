"""Dense ids and positions within groups."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from regshift.operators.keys import assign_dense_ids, number_within


def test_ids_do_not_depend_on_partitions(spark):
    rows = spark.range(500).select((F.col("id") * 7 % 500).alias("n"), (F.col("id") % 3).alias("kind"))
    for partitions in (1, 3, 40):
        got = assign_dense_ids(rows.repartition(5), ["n"], start=11, num_partitions=partitions)
        assert {(row.n, row.id) for row in got.collect()} == {(n, n + 11) for n in range(500)}
    assert assign_dense_ids(rows.limit(0), ["n"]).collect() == []


def test_plan_does_not_grow_with_partitions(spark):
    def size(partitions: int) -> int:
        plan = assign_dense_ids(spark.range(1000), ["id"], "n", num_partitions=partitions)._jdf.queryExecution().optimizedPlan().toString()
        return len(re.sub(r"\d+", "", plan))

    assert size(2) == size(200)


def test_positions_in_groups_of_any_size(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(300)] + [("a", 5), ("a", None), ("b", 1), (None, 2)], "g string, v int")
    got = number_within(rows.repartition(6), "g", [F.asc_nulls_first("v")])
    assert {tuple(row) for row in got.collect()} == {("hot", i, i + 1) for i in range(300)} | {("a", None, 1), ("a", 5, 2), ("b", 1, 1)}


def test_equal_rows_get_one_id_when_distinct(spark):
    rows = spark.createDataFrame([(3, None), (1, "b"), (1, "a"), (3, None), (1, "a"), (2, "c")], "n int, t string").repartition(4)
    for partitions in (None, 3):
        got = assign_dense_ids(rows, ["n", "t"], num_partitions=partitions, distinct=True).collect()
        assert sorted((r["id"], r["n"], r["t"]) for r in got) == [(1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, None)]
