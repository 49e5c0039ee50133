"""Legacy-registry join jobs against their SQL statements."""

from __future__ import annotations

import pytest

from regshift.operators.registry import users_first_wins
from regshift.plans import registry, target
from regshift.sources.audit import read_audit
from regshift.sources.tables import Snapshot
from tests.conftest import assert_same

D = ["serial", "rut", "id_estado", "id_marca", "id_tipo_disp"]
CASES = [
    (registry.user_device_mac_join, registry.USER_DEVICE_MAC_JOIN_SQL,
     ["rut", "fecha_ini", "fecha_fin", "id_tipo_us", "serial", "id_estado", "id_marca", "id_tipo_disp",
      "mac", "id_tipo_int"]),
    (registry.user_device_join, registry.USER_DEVICE_JOIN_SQL,
     ["rut", "id_tipo_us", "serial", "id_estado", "id_marca", "id_tipo_disp"]),
    (registry.users_without_equipment, registry.USERS_WITHOUT_EQUIPMENT_SQL,
     ["rut", "fecha_ini", "fecha_fin", "id_tipo_us", "state_id"]),
    (registry.users_first_wins, registry.USERS_FIRST_WINS_SQL,
     ["rut", "id_tipo_us", "fecha_ini", "fecha_fin", "id_estado"]),
    (registry.devices_of_migrated_users, registry.DEVICES_OF_MIGRATED_USERS_SQL, D),
    (registry.link_users_devices, registry.LINK_USERS_DEVICES_SQL, ["serial", "rut", "idusuario"]),
    (registry.reassign_placeholder_devices, registry.REASSIGN_PLACEHOLDER_DEVICES_SQL,
     ["serial", "idusuario", "rejected"]),
    (registry.device_surrogate_keys, registry.DEVICE_SURROGATE_KEYS_SQL, ["serial", "id"]),
    (registry.macs_of_devices, registry.MACS_OF_DEVICES_SQL, ["mac", "serial", "id_tipo_int", "kind"]),
    (registry.rejected_users_audit, registry.REJECTED_USERS_AUDIT_SQL,
     ["rut", "fecha_ini", "fecha_fin", "role", "reason"]),
    (registry.source_snapshot_scan, registry.SOURCE_SNAPSHOT_SCAN_SQL, ["mac", "serial", "id_tipo_int"]),
    (registry.target_table_append, registry.TARGET_TABLE_APPEND_SQL,
     ["id", "fechainicio", "fechatermino", "rut", "idtipousuario", "idestadousuario"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_registry_job_matches_sql(spark, request, which, job, sql, columns):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, columns)


def test_jobs_append_to_one_audit(spark, small_dir):
    registry.rejected_users_audit(spark, small_dir)
    before = read_audit(spark).count()
    added = registry.users_without_equipment(spark, small_dir).count() + target.user_cleanup(spark, small_dir).count()
    assert added > 0 and read_audit(spark).count() == before + added
    assert {r[0] for r in read_audit(spark).select("reason").distinct().collect()} >= {"no_equipment", "duplicate"}


def test_append_writes_few_files(spark, small_dir):
    df = registry.target_table_append(spark, small_dir)
    assert len(df.inputFiles()) <= spark.read.parquet(f"{small_dir}/target_usuario.parquet").rdd.getNumPartitions()


def test_candidate_users_need_no_mac_texts(spark, small_dir):
    snap = Snapshot(spark, small_dir)
    plan = users_first_wins(snap.usuario, snap.dispositivo_usuario, snap.macs)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<serial:string>" in plan and "ReadSchema: struct<mac:" not in plan
