"""Tables in key ranges: deletions in place, failed writes, and reconciliation of a whole target."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regshift.plans import in_place
from regshift.sources.ranged_table import RangedTable
from tests.conftest import assert_same

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def _files(root: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/rows") for name in names if name.endswith(".parquet")}


@pytest.fixture
def table(spark):
    made = RangedTable(spark, tempfile.mkdtemp(prefix="ranged-"), SCHEMA, span=100)
    made.append(spark.range(400).withColumn("name", F.concat(F.lit("n"), F.col("id") % 7)))
    return made


def _ids(df) -> list[int]:
    return sorted(r["id"] for r in df.select("id").collect())


def test_deletion_writes_only_the_touched_ranges(spark, table):
    before = _files(table.root)
    removed = table.delete(spark.createDataFrame([(5,), (150,), (151,), (None,), (9999,)], "id long"))
    assert _ids(removed) == [5, 150, 151]
    written = _files(table.root) - before
    assert before <= _files(table.root)
    assert {path.split("id_range=")[1].split("/")[0] for path in written} == {"0", "1"}
    assert _ids(table.read()) == [i for i in range(400) if i not in (5, 150, 151)]


def test_emptied_range_and_later_rows(spark, table):
    table.delete(spark.range(100, 200))
    assert _ids(table.read()) == [*range(100), *range(200, 400)]
    table.append(spark.createDataFrame([(120, "again"), (None, "no id"), (120, "again")], SCHEMA))
    assert [r["name"] for r in table.read().where("id = 120").collect()] == ["again", "again"]
    table.delete(spark.createDataFrame([("n3",)], "name string"))
    assert table.read().where("name = 'n3'").isEmpty()
    assert table.read().where("id IS NULL").count() == 1


def test_nothing_to_delete_writes_nothing(spark, table):
    before = _files(table.root)
    assert table.delete(spark.range(1000, 1010)).isEmpty()
    assert _files(table.root) == before


def test_failed_write_leaves_the_table_as_it_was(spark, table):
    failing = spark.range(500, 600).withColumn("name", F.when(F.col("id") == 599, F.raise_error(F.lit("lost"))).otherwise("x"))
    with pytest.raises(Exception, match="lost"):
        table.append(failing)
    assert _ids(table.read()) == list(range(400))


def test_only_needed_ranges_are_read(spark, table):
    plan = table._rows(spark.createDataFrame([(2,)], "id_range long"))._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan.lower()


def test_empty_table(spark):
    empty = RangedTable(spark, tempfile.mkdtemp(prefix="ranged-"), SCHEMA)
    assert empty.read().isEmpty()
    assert empty.delete(spark.range(3)).isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reconciled_target(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(in_place.reconcile_target_in_place(spark, data_dir), in_place.RECONCILE_TARGET_IN_PLACE_SQL, data_dir, ["table_name", "id"])
