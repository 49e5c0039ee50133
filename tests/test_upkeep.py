"""Upkeep jobs against their SQL statements, and what must hold when they run again."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from regshift.operators import registry, upkeep
from regshift.operators import dimensions as dims
from regshift.plans import incremental, upkeep as jobs
from regshift.plans.common import open_snapshot
from regshift.session import fresh_folder
from regshift.sources.audit import read_audit
from regshift.sources.target_store import TargetStore
from tests.conftest import assert_same, duck_rows

CASES = [
    (jobs.merge_duplicate_users, jobs.MERGE_DUPLICATE_USERS_SQL, ["id", "idequipo", "idusuario", "moved"]),
    (jobs.refresh_target_devices, jobs.REFRESH_TARGET_DEVICES_SQL, ["id", "column_name", "old_label", "new_label"]),
    (jobs.publish_allowlist, jobs.PUBLISH_ALLOWLIST_SQL, ["mac", "hostname", "change"]),
    (jobs.recover_lost_people, jobs.RECOVER_LOST_PEOPLE_SQL, ["rut", "n_devices", "n_macs"]),
    (jobs.incremental_user_load, jobs.INCREMENTAL_USER_LOAD_SQL, ["rut", "role", "fecha_ini", "fecha_fin", "state_class", "known_person"]),
    (jobs.target_load_script, jobs.TARGET_LOAD_SCRIPT_SQL, ["position", "table_name", "line"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, columns):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir)
    assert df.count() > 0
    assert_same(df, sql, data_dir, columns)


def test_inventory_matches_sql(spark, odd_dir):
    df = jobs.device_inventory(spark, odd_dir)
    flat = df.select("id", "nombreequipo", "device_type", "brand", "state", F.to_json("owners"), F.to_json("macs"))
    assert_same(flat, f"SELECT * REPLACE (CAST(to_json(owners) AS VARCHAR) AS owners, CAST(to_json(macs) AS VARCHAR) AS macs) FROM ({jobs.DEVICE_INVENTORY_SQL})", odd_dir)


def test_merging_again_changes_nothing(spark, odd_dir):
    snap = open_snapshot(spark, odd_dir)
    users, links = upkeep.merge_users(snap.target_usuario, snap.target_usuariosequipos)
    before = {tuple(row) for row in links.drop("moved").collect()}
    _, again = upkeep.merge_users(users, links.drop("moved"))
    assert {tuple(row) for row in again.collect()} == {(*row, False) for row in before}


def test_removed_users_are_audited(spark, small_dir):
    jobs.merge_duplicate_users(spark, small_dir)
    (everyone,), = duck_rows("SELECT count(*) FROM target_usuario", small_dir)
    kept = upkeep.merge_users(open_snapshot(spark, small_dir).target_usuario, open_snapshot(spark, small_dir).target_usuariosequipos)[0].count()
    assert read_audit(spark).where("reason = 'merged'").count() > 0
    assert kept < everyone


def test_refreshed_devices_need_no_refresh(spark, odd_dir):
    snap = open_snapshot(spark, odd_dir)
    changes = upkeep.outdated_labels(snap.target_equipo, snap.target_dimension, snap.dispositivo_usuario, snap)
    held = {table: snap.target_dimension.where(F.col("table_name") == table) for table in dims.TARGET_DIMENSIONS}
    labels = snap.target_dimension.unionByName(dims.extend_dimensions(snap, held))
    devices = upkeep.with_new_references(snap.target_equipo, changes, labels)
    assert devices.columns == snap.target_equipo.columns and devices.count() == snap.target_equipo.count()
    assert upkeep.outdated_labels(devices, labels, snap.dispositivo_usuario, snap).isEmpty()


def test_loaded_users_are_not_loaded_again(spark, odd_dir):
    snap = open_snapshot(spark, odd_dir)
    people = registry.users_first_wins(snap.usuario, snap.dispositivo_usuario, snap.macs)
    held = {table: snap.target_dimension.where(F.col("table_name") == table) for table in dims.TARGET_DIMENSIONS}
    labels = snap.target_dimension.unionByName(dims.extend_dimensions(snap, held))
    new = upkeep.users_to_add(people, snap.target_usuario, snap.target_dimension)
    users = incremental.append_users(new.withColumn("state_class", F.lit(None).cast("string")), snap.target_usuario, labels, TargetStore(spark, fresh_folder(spark, "target")))
    assert users.join(snap.target_usuario, snap.target_usuario.columns, "left_semi").count() == snap.target_usuario.where(
        "fechatermino IS NOT NULL AND fechainicio IS NOT NULL").count()
    assert users.count() == users.select("id").distinct().count() == snap.target_usuario.count() + new.count()
    assert upkeep.users_to_add(people, users, labels).isEmpty()
    assert upkeep.users_to_add(people, users.limit(0), labels).count() == people.where("rut NOT IN (22222222, 44444444)").count()


def test_new_roles_of_known_people_are_added(spark):
    # Made-up people: 7 is held as student since 2014, and enrols as teacher; 8 is unknown.
    people = spark.createDataFrame([(7, 1, date(2014, 3, 1)), (7, 2, date(2014, 3, 1)), (7, 1, None), (8, 1, None), (44444444, 1, None)], "rut long, id_tipo_us long, fecha_ini date")
    held = spark.createDataFrame([(7, 5, date(2014, 3, 1)), (9, 5, None)], "rut long, idtipousuario long, fechainicio date")
    dimension = spark.createDataFrame([("tipousuario", 5, "ALUMNO"), ("marca", 5, "DOCENTE")], "table_name string, id long, label string")
    got = {(row.rut, row.role, row.fecha_ini, row.known_person) for row in upkeep.users_to_add(people, held, dimension).collect()}
    assert got == {(7, "DOCENTE", date(2014, 3, 1), True), (7, "ALUMNO", None, True), (8, "ALUMNO", None, False)}


def test_typed_ruts(spark):
    # Check digits worked out by hand: 12345678-5, 11111112-K, 20000011-0 is wrong (3 is right).
    cases = {"12.345.678-5": 12345678, " 12345678-5 ": 12345678, "12345678-4": None, "12.345.678": 12345678, "1-9": 1, "": None, "-5": None, "5-": None,
             "abc": None, "12 345": None, "99999999999999999999": None, "١٢": None, "000": 0, "6-K": 6, "6-k": 6, "6-0": None, None: None}
    rows = spark.createDataFrame([(text,) for text in cases], "t string").select("t", upkeep.rut_as_typed(F.col("t")).alias("rut"))
    assert {row.t: row.rut for row in rows.collect()} == cases
