"""Invariants of the whole migration and of resuming it after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from regshift.functions.rut import canonical_rut
from regshift.operators import feed as feed_ops
from regshift.operators import reconcile, registry
from regshift.plans import migration
from regshift.sources.delimited import read_report
from regshift.sources.tables import Snapshot


@pytest.fixture(scope="module")
def migrated(spark, odd_dir):
    m = migration.Migration(spark, odd_dir)
    manifest = m.run()
    return m, manifest


def _dense(df, col="id"):
    stats = df.agg(F.count("*"), F.count_distinct(col), F.min(col), F.max(col)).first()
    return stats[0] == stats[1] and (stats[0] == 0 or (stats[2] >= 1 and stats[3] >= stats[0]))


def test_every_stage_ran(migrated):
    _, manifest = migrated
    assert {r["stage"] for r in manifest.collect()} == set(migration.STAGES)


def test_ids_unique_and_positive(migrated):
    m, _ = migrated
    for table in ("usuario", "equipo", "usuariosequipos", "macs"):
        assert _dense(m.target(table)), table


def test_no_dangling_foreign_keys(migrated):
    m, _ = migrated
    users, devices = m.target("usuario"), m.target("equipo")
    links, macs = m.target("usuariosequipos"), m.target("macs")
    assert links.join(users.select(F.col("id").alias("idusuario")), "idusuario", "left_anti").count() == 0
    assert links.join(devices.select(F.col("id").alias("idequipo")), "idequipo", "left_anti").count() == 0
    assert macs.join(devices.select(F.col("id").alias("iddispositivo")), "iddispositivo", "left_anti").count() == 0
    for table, column in (("tipodispositivo", "idtipodispositivo"), ("estadodispositivo", "idestado"),
                          ("marca", "idmarca")):
        dim = m.target(table).select(F.col("id").alias(column))
        assert devices.where(F.col(column).isNotNull()).join(dim, column, "left_anti").count() == 0


def test_final_macs_are_listed_and_limited(spark, migrated, odd_dir):
    m, _ = migrated
    macs = m.target("macs")
    listed = feed_ops.feed_macs(Snapshot(spark, odd_dir).feed_line)
    assert macs.join(listed, "mac", "left_anti").count() == 0
    assert macs.groupBy("iddispositivo").count().where("count > 2").count() == 0


def test_kept_plus_removed_is_input(migrated):
    m, _ = migrated
    staged = m.out("macs", "macs").count()
    assert m.out("reconcile", "kept_listed").count() + m.out("reconcile", "removed_unlisted").count() == staged


def test_long_lists_are_compressed_and_whole(spark, migrated):
    m, _ = migrated
    for stage, name, rows in (("reconcile", "macs_eliminadas.txt", m.out("reconcile", "removed_unlisted")),
                              ("reconcile", "list_equipos_conflictivos.txt", m.out("reconcile", "conflict_report")),
                              ("unlisted", "list_equipos_usuarios_not_file.txt", m.out("unlisted", "unlisted_owners"))):
        folder = m._path(stage, name)
        parts = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert parts and all(f.endswith(".gz") for f in parts), name
        assert read_report(spark, folder).count() == rows.count() > 0, name


def test_conflict_report_gives_device_and_legacy_serial(spark):
    macs = spark.createDataFrame([(1, "AA"), (1, "bb"), (1, "cc"), (2, "dd")], "iddispositivo bigint, mac string")
    legacy = spark.createDataFrame([("aa", "s2"), ("aa", "s1"), ("bb", "s3")], "mac string, serial string")
    checked = reconcile.flag_conflicting(macs, spark.createDataFrame([(1,)], "iddispositivo bigint"))
    assert {r["mac"] for r in checked.where("conflicting").collect()} == {"AA", "bb", "cc"} and checked.count() == 4
    rows = reconcile.with_legacy_serial(checked.where("conflicting"), legacy)
    users = spark.createDataFrame([(7, 100, None, None)], "id bigint, rut bigint, fechainicio date, fechatermino date")
    links = spark.createDataFrame([(1, 7), (1, 8), (2, 7)], "idequipo bigint, idusuario bigint")
    devices = spark.createDataFrame([(1, "pc")], "iddispositivo bigint, nombreequipo string")
    report = reconcile.conflict_report(rows, devices, links, users, ["nombreequipo"], ["mac", "serial"])
    assert sorted((r["rut"], r["nombreequipo"], r["mac"], r["serial"]) for r in report.collect()) == [
        (100, "pc", "AA", "s1"), (100, "pc", "bb", "s3"), (100, "pc", "cc", "")]


def test_cleanup_removes_placeholders_and_k_earliest_rows(migrated):
    m, _ = migrated
    users, loaded = m.target("usuario"), m.out("users", "loaded")
    assert users.where(F.col("rut").isin(44444444, 22222222)).count() == 0
    audit = m.out("users", "rejected_users")
    removed = audit.where(F.col("reason").isin("placeholder", "duplicate")).count()
    assert loaded.count() - users.count() == removed
    real = loaded.where(~F.col("rut").isin(44444444, 22222222))
    groups = real.groupBy("rut", "idtipousuario").count().where("count > 1").groupBy("rut").count()
    dropped = audit.where(F.col("reason") == "duplicate").groupBy("rut").count()
    assert groups.exceptAll(dropped.select(F.col("rut").cast("bigint"), "count")).count() == 0


def test_resume_loads_every_row_once(spark, odd_dir, migrated):
    full, _ = migrated
    first = migration.Migration(spark, odd_dir)
    first.run(stop_after="users")
    resumed = migration.Migration(spark, odd_dir, root=first.root)
    manifest = {r["stage"]: r["ran"] for r in resumed.run().collect()}
    assert manifest["feed"] is False and manifest["users"] is False and manifest["macs"] is True
    for table in ("usuario", "equipo", "usuariosequipos", "macs"):
        a, b = full.target(table), resumed.target(table)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_interrupted_stage_is_redone_without_touching_its_leftovers(spark, odd_dir, migrated):
    full, _ = migrated
    first = migration.Migration(spark, odd_dir)
    first.run(stop_after="devices")
    # A made-up half-written attempt of the next stage: MAC rows without a commit marker.
    leftover = f"{first.root}/macs/attempt-interrupted/macs"
    full.out("macs", "macs").limit(5).write.parquet(leftover)
    resumed = migration.Migration(spark, odd_dir, root=first.root)
    resumed.run()
    assert spark.read.parquet(leftover).count() == 5
    for table in ("equipo", "usuariosequipos", "macs"):
        a, b = full.target(table), resumed.target(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_every_equipped_user_is_loaded_or_audited(spark, migrated, odd_dir):
    m, _ = migrated
    snap = Snapshot(spark, odd_dir)
    equipped = registry.equipped_ruts(snap.dispositivo_usuario, snap.macs).where("rut IS NOT NULL")
    users = snap.usuario.where("id_tipo_us BETWEEN 1 AND 6").join(equipped, "rut", "left_semi").select(
        "rut", canonical_rut(F.col("rut")).alias("canonical"))
    audit = m.out("users", "rejected_users")
    lost = users.join(m.out("users", "loaded").select(F.col("rut").alias("canonical")), "canonical", "left_anti") \
        .join(audit.select("rut"), "rut", "left_anti")
    assert lost.count() == 0
    assert audit.where("reason = 'invalid_rut'").count() > 0


def test_devices_are_rejected_by_rule(spark, odd_dir, tmp_path):
    # Made-up changes: no catch-all user, and for one good device a second row with an unknown state.
    snap = Snapshot(spark, odd_dir)
    m = migration.Migration(spark, odd_dir)
    m.run(stop_after="users")
    good = migration.Migration(spark, odd_dir, root=m.root)
    good.run(stop_after="devices")
    owned = good.out("devices", "per_serial").where("NOT _unknown").select("serial")
    bad = snap.dispositivo_usuario.join(owned, "serial", "left_semi").where("rut IS NOT NULL AND rut NOT IN ('0', '', '11111111', '22222222', '00000000')").limit(5)
    folder = str(tmp_path / "snapshot")
    for name in os.listdir(odd_dir):
        if name not in ("dispositivo_usuario.parquet", "usuario.parquet") and name.endswith(".parquet"):
            os.makedirs(folder, exist_ok=True)
            os.symlink(os.path.join(odd_dir, name), os.path.join(folder, name))
    snap.dispositivo_usuario.union(bad.withColumn("id_estado", F.lit(99).cast("long")).select(snap.dispositivo_usuario.columns)) \
        .write.parquet(f"{folder}/dispositivo_usuario.parquet")
    snap.usuario.where("rut IS NULL OR trim(rut) != '11111111'").write.parquet(f"{folder}/usuario.parquet")
    changed = migration.Migration(spark, folder)
    changed.run(stop_after="devices")
    loaded = changed.out("devices", "equipo").select(F.col("nombreequipo").alias("serial"))
    assert bad.select("serial").join(loaded, "serial", "left_anti").count() == 0
    rejected = changed.out("devices", "rejects_no_catch_all")
    real = changed.out("devices", "owned_rows").select("serial")
    assert rejected.count() > 0 and rejected.join(real, "serial", "left_anti").join(loaded, "serial", "left_semi").count() == 0
