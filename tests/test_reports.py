"""The statistics report: one scan of each table, odd rows and empty tables."""

from __future__ import annotations

from regshift.operators.reports import statistics_report
from regshift.plans.target import MIGRATION_STATISTICS_REPORT_SQL
from regshift.sources.tables import Snapshot
from tests.conftest import assert_same


def _tables(spark, data_dir):
    snap = Snapshot(spark, data_dir)
    return snap.target_usuario, snap.target_usuariosequipos, snap.target_macs


def test_report_scans_each_table_once(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        report = statistics_report(*_tables(spark, data_dir))
        assert_same(report, MIGRATION_STATISTICS_REPORT_SQL, data_dir, ["section", "label", "n"])
        assert report._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 3


def test_links_without_user_or_device_and_users_without_role(spark):
    users = spark.createDataFrame([(1, 2, None), (2, None, None), (3, 2, None)], "id long, idtipousuario long, fechatermino date")
    links = spark.createDataFrame([(1, 10), (1, 11), (1, 0), (9, 10), (None, 12), (2, None)], "idusuario long, idequipo long")
    macs = spark.createDataFrame([], "tipointerfaz string")
    got = {(r["section"], r["label"]): r["n"] for r in statistics_report(users, links, macs).collect()}
    assert got == {
        ("totals", "users"): 3, ("totals", "devices"): 4, ("totals", "macs"): 0,
        ("users_by_role", "2"): 2, ("users_by_role", None): 1,
        ("devices_by_role", "2"): 3, ("devices_by_role", None): 1,
        ("exceptions", "expired"): 0, ("exceptions", "over_limit"): 1,
    }


def test_empty_target_has_all_totals(spark, small_dir):
    report = statistics_report(*(table.limit(0) for table in _tables(spark, small_dir)))
    assert sorted((r["section"], r["label"], r["n"]) for r in report.collect()) == [
        ("exceptions", "expired", 0), ("exceptions", "over_limit", 0),
        ("totals", "devices", 0), ("totals", "macs", 0), ("totals", "users", 0)]
