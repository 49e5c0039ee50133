"""The unlisted-MAC owner report against its SQL statement, including the
salted path of the skewed serial join."""

from __future__ import annotations

import re

import pytest

from regshift.operators import feed as feed_ops
from regshift.operators.owners import unlisted_mac_owners
from regshift.plans import owners
from regshift.sources.tables import Snapshot
from tests.conftest import assert_same

COLUMNS = ["mac", "rut", "nom1", "nom2", "apep", "apem", "fecha_ini", "fecha_fin", "id_tipo_us", "serial"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = owners.unlisted_mac_owner_report(spark, data_dir)
    assert_same(df, owners.UNLISTED_MAC_OWNER_REPORT_SQL, data_dir, COLUMNS)


def test_salted_hot_serial_gives_same_rows(spark, odd_dir):
    spark.conf.set("regshift.skew.hotRows", "50")
    spark.conf.set("regshift.skew.sampleFraction", "1.0")
    try:
        snap = Snapshot(spark, odd_dir)
        df = unlisted_mac_owners(snap.macs, snap.dispositivo_usuario, snap.usuario,
                                 feed_ops.feed_macs(snap.feed_line))
        assert "_skew_salt" in df._jdf.queryExecution().analyzed().toString()
        assert_same(df, owners.UNLISTED_MAC_OWNER_REPORT_SQL, odd_dir, COLUMNS)
    finally:
        spark.conf.unset("regshift.skew.hotRows")
        spark.conf.unset("regshift.skew.sampleFraction")


def test_names_of_owners_stay_out_of_the_steps_on_macs(spark, small_dir):
    snap = Snapshot(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = unlisted_mac_owners(snap.macs, snap.dispositivo_usuario, snap.usuario, feed_ops.feed_macs(snap.feed_line))
        shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffles and not [s for s in shuffles if "mac#" in s and "nom1#" in s]
