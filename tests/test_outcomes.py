"""What became of each MAC, against SQL and a registry small enough to check by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from regshift import schemas
from regshift.operators import outcomes
from regshift.plans import outcomes as jobs
from regshift.plans import target
from tests.conftest import assert_same, rows_of

CASES = [
    (jobs.mac_migration_outcome, jobs.MAC_MIGRATION_OUTCOME_SQL, ["mac", "serial", "id_tipo_int", "outcome"]),
    (jobs.migration_manifest_check, jobs.MIGRATION_MANIFEST_CHECK_SQL, ["table_name", "loaded", "expected", "difference"]),
    (target.cascade_cleanup, target.CASCADE_CLEANUP_SQL, ["table_name", "id", "reason"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, columns):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, columns)


def test_each_outcome_once(spark):
    # Invented registry: one device per outcome; owner 5 is in a role that does not migrate.
    usuario = spark.createDataFrame([("7", 1), ("5", 9)], "rut string, id_tipo_us bigint")
    devices = spark.createDataFrame([
        ("good", "7", 1, 1, 1), ("bad", "7", 99, 1, 1), ("other", "5", 1, 1, 1), ("full", "7", None, 1, 1), ("lent", "0", 1, 1, 1),
    ], schemas.DISPOSITIVO_USUARIO)
    macs = spark.createDataFrame([
        ("m1", "good", 1), ("m2", "good", 1), (None, "good", 1), ("m1", "bad", 1), ("m1", "other", 1), ("m1", "none", 1),
        ("m1", "full", 1), ("m1", "full", 1), ("m3", "full", 1), ("m2", "full", 1), ("m1", "lent", 1),
    ], schemas.MACS)
    one = spark.createDataFrame([(1, "x")], "id bigint, nombre string")
    owners = outcomes.migrating_owners(usuario, devices, macs)
    checked = outcomes.checked_devices(devices, {"estado": one, "marca": one, "tipo_dispositivo": one})
    flagged = outcomes.flag_listed(macs, spark.createDataFrame([("m1",), ("m3",)], "mac string"))

    def of(owners):
        rows = outcomes.mac_outcomes(flagged, checked, outcomes.migrating_devices(checked, owners)).collect()
        return sorted((r["serial"], r["mac"] or "", r["outcome"]) for r in rows)

    want = [
        ("bad", "m1", "unknown_reference"),
        ("full", "m1", "conflicting_device"), ("full", "m1", "conflicting_device"), ("full", "m2", "unlisted"), ("full", "m3", "conflicting_device"),
        ("good", "", "unlisted"), ("good", "m1", "migrated"), ("good", "m2", "unlisted"),
        ("lent", "m1", "owner_not_migrated"), ("none", "m1", "no_device"), ("other", "m1", "owner_not_migrated"),
    ]
    assert of(owners) == want
    want[8] = ("lent", "m1", "migrated")
    assert of(outcomes.with_catch_all(owners)) == want


def test_rows_without_a_mac_are_flagged_in_one_scan(spark, tmp_path):
    # Made-up rows: NULL and odd texts on both sides, and a row that comes twice.
    rows = [(None, "a", 1), (None, "a", 1), (None, None, None), ("m1", "a", 1), ("m1", "a", 1), ("", "b", 2), (",0", "b", 2), ("M1", "b", None)]
    spark.createDataFrame(rows, schemas.MACS).write.parquet(f"{tmp_path}/macs")
    flagged = outcomes.flag_listed(spark.read.parquet(f"{tmp_path}/macs"), spark.createDataFrame([("m1",), ("",), (None,)], "mac string"))
    assert flagged.columns == [*schemas.MACS.names, "listed"]
    assert rows_of(flagged) == Counter((*row, row[0] in ("m1", "")) for row in rows)
    assert flagged._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count("parquet") == 1


def test_facts_of_serials_need_one_join(spark):
    # Made-up tables with missing, repeated and unmatched serials.
    flagged = spark.createDataFrame([("m", None, 1, True), ("m", "a", 1, True), ("m", "a", 1, False), ("m", "z", 1, True)], "mac string, serial string, id_tipo_int long, listed boolean")
    checked = spark.createDataFrame([("a", False), ("a", True), (None, True)], "serial string, known boolean")
    found = outcomes.mac_outcomes(flagged, checked, spark.createDataFrame([("a",), ("a",)], "serial string"))
    assert sorted(row.outcome for row in found.collect()) == ["migrated", "no_device", "no_device", "unlisted"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
