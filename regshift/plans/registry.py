"""Jobs that join the legacy registry and match it with the target:
user-device-MAC joins, candidate users, device ownership and keys, the
rejected-users audit, snapshot scans and target appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.operators import cleanup, registry
from regshift.operators.dimensions import no_equipment_state_id
from regshift.plans.common import RunFolder, open_snapshot
from regshift.plans.source import _NUMBERED, _ROLE_LABEL, _RUT_OF_T, _TRIM
from regshift.plans.target import _DUP_K
from regshift.sources.audit import append_audit, from_legacy, from_target
from regshift.sources.delimited import write_report
from regshift.sources.target_store import TargetStore

_ROLES = "(1, 2, 3, 4, 5, 6)"
_PLACEHOLDERS = "('22222222', '0', '00000000', '')"

USER_DEVICE_MAC_JOIN_SQL = f"""
SELECT u.rut, u.fecha_ini, u.fecha_fin, u.id_tipo_us, d.serial, d.id_estado, d.id_marca, d.id_tipo_disp,
       m.mac, m.id_tipo_int
FROM usuario u JOIN dispositivo_usuario d ON d.rut = u.rut JOIN macs m ON m.serial = d.serial
WHERE u.id_tipo_us IN {_ROLES}
"""

USER_DEVICE_JOIN_SQL = f"""
SELECT u.rut, u.id_tipo_us, d.serial, d.id_estado, d.id_marca, d.id_tipo_disp
FROM usuario u JOIN dispositivo_usuario d ON d.rut = u.rut WHERE u.id_tipo_us IN {_ROLES}
"""

USERS_WITHOUT_EQUIPMENT_SQL = f"""
WITH n AS {_NUMBERED.format('estado')},
sid AS (SELECT coalesce(min(new_id), 0) AS s FROM n WHERE label = 'DESACTIVADO OTRA CAUSA')
SELECT u.rut, u.fecha_ini, u.fecha_fin, u.id_tipo_us, (SELECT s FROM sid) AS state_id
FROM usuario u
WHERE u.id_tipo_us IN {_ROLES} AND NOT EXISTS (
    SELECT 1 FROM dispositivo_usuario d JOIN macs m ON m.serial = d.serial WHERE d.rut = u.rut)
"""

USERS_FIRST_WINS_SQL = f"""
WITH j AS ({USER_DEVICE_MAC_JOIN_SQL}),
t AS (SELECT *, {_TRIM.format('rut')} AS t FROM j),
c AS (SELECT {_RUT_OF_T} AS crut, * FROM t),
r AS (
    SELECT crut, id_tipo_us, fecha_ini, fecha_fin, id_estado, row_number() OVER (
        PARTITION BY crut, id_tipo_us, fecha_ini
        ORDER BY serial NULLS LAST, mac NULLS LAST, fecha_fin NULLS LAST, id_estado NULLS LAST) AS rn
    FROM c WHERE crut IS NOT NULL
)
SELECT crut AS rut, id_tipo_us, fecha_ini, fecha_fin, id_estado FROM r WHERE rn = 1
"""

DEVICES_OF_MIGRATED_USERS_SQL = f"""
WITH n AS {_NUMBERED.format('tipo_usuario')},
u AS (SELECT rut, {_TRIM.format('rut')} AS t, {_ROLE_LABEL} AS role_label FROM usuario
      WHERE id_tipo_us IN {_ROLES}),
uc AS (SELECT u.rut, {_RUT_OF_T} AS canon, n.new_id FROM u LEFT JOIN n ON n.label = u.role_label),
ok AS (SELECT DISTINCT uc.rut FROM uc JOIN target_usuario tu
       ON tu.rut = uc.canon AND tu.idtipousuario = uc.new_id)
SELECT DISTINCT d.serial, d.rut, d.id_estado, d.id_marca, d.id_tipo_disp
FROM dispositivo_usuario d JOIN ok ON ok.rut = d.rut
WHERE d.rut NOT IN {_PLACEHOLDERS}
"""

LINK_USERS_DEVICES_SQL = f"""
WITH d0 AS (SELECT serial, {_TRIM.format('rut')} AS t FROM dispositivo_usuario WHERE rut NOT IN {_PLACEHOLDERS}),
d AS (SELECT DISTINCT serial, {_RUT_OF_T} AS rut FROM d0),
f AS (SELECT rut, min(id) AS idusuario FROM target_usuario GROUP BY rut)
SELECT d.serial, d.rut, f.idusuario FROM d JOIN f ON f.rut = d.rut
"""

REASSIGN_PLACEHOLDER_DEVICES_SQL = f"""
WITH c AS (SELECT max(id) AS m FROM target_usuario WHERE rut = 11111111)
SELECT DISTINCT serial, (SELECT m FROM c) AS idusuario, (SELECT m FROM c) IS NULL AS rejected
FROM dispositivo_usuario WHERE rut IN {_PLACEHOLDERS}
"""

DEVICE_SURROGATE_KEYS_SQL = """
SELECT serial, row_number() OVER (ORDER BY serial) AS id FROM (SELECT DISTINCT serial FROM dispositivo_usuario)
"""

MACS_OF_DEVICES_SQL = f"""
WITH s AS (SELECT serial FROM dispositivo_usuario WHERE rut IN {_PLACEHOLDERS}
           OR rut IN (SELECT rut FROM usuario WHERE id_tipo_us IN {_ROLES}))
SELECT m.mac, m.serial, m.id_tipo_int, upper(coalesce(split_part(t.nom_tipo_int, ' ', 1), '')) AS kind
FROM macs m LEFT JOIN tipo_interfaz t ON t.id_tipo_int = m.id_tipo_int
WHERE m.serial IN (SELECT serial FROM s)
"""

REJECTED_USERS_AUDIT_SQL = f"""
WITH {_DUP_K}
SELECT u.rut, u.fecha_ini, u.fecha_fin, u.id_tipo_us AS role, 'no_equipment' AS reason
FROM usuario u
WHERE u.id_tipo_us IN {_ROLES} AND NOT EXISTS (
    SELECT 1 FROM dispositivo_usuario d JOIN macs m ON m.serial = d.serial WHERE d.rut = u.rut)
UNION ALL
SELECT CAST(rut AS VARCHAR), fechainicio, fechatermino, idtipousuario, 'placeholder'
FROM target_usuario WHERE rut IN (44444444, 22222222)
UNION ALL
SELECT CAST(rut AS VARCHAR), fechainicio, fechatermino, idtipousuario, 'duplicate' FROM dup
"""

SOURCE_SNAPSHOT_SCAN_SQL = "SELECT mac, serial, id_tipo_int FROM macs"

TARGET_TABLE_APPEND_SQL = "SELECT * FROM target_usuario"


def user_device_mac_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user-device-MAC combination of migrating legacy users."""
    snap = open_snapshot(spark, data_dir)
    return registry.user_device_mac_join(snap.usuario, snap.dispositivo_usuario, snap.macs)


def user_device_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device of migrating legacy users."""
    snap = open_snapshot(spark, data_dir)
    return registry.user_device_join(snap.usuario, snap.dispositivo_usuario)


def _no_equipment(snap) -> DataFrame:
    people = registry.users_with_equipment(snap.usuario, registry.equipped_owners(snap.dispositivo_usuario, snap.macs))
    return registry.users_without_equipment(people, no_equipment_state_id(snap.estado))


def users_without_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrating users owning no device with a MAC; also appended to the
    rejected-users audit."""
    snap = open_snapshot(spark, data_dir)
    run = RunFolder(spark, "no-equipment")
    out = run.write_parquet(_no_equipment(snap), "users_without_equipment")
    append_audit(from_legacy(out, "no_equipment"))
    write_report(out.withColumn("reason", F.lit("no_equipment")), run.path("list_users_delete"),
                 ["rut", "fecha_ini", "fecha_fin", "id_tipo_us", "state_id"])
    return out


def users_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candidate target user per person, role and start date."""
    snap = open_snapshot(spark, data_dir)
    return registry.users_first_wins(snap.usuario, snap.dispositivo_usuario, snap.macs)


def devices_of_migrated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy devices whose migrating owner exists among target users."""
    snap = open_snapshot(spark, data_dir)
    return registry.devices_of_migrated_users(snap.usuario, snap.dispositivo_usuario,
                                              snap.target_usuario, snap.tipo_usuario)


def link_users_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner user id of each legacy device (first target user of the RUT)."""
    snap = open_snapshot(spark, data_dir)
    return registry.link_users_devices(snap.dispositivo_usuario, snap.target_usuario)


def reassign_placeholder_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder-owned devices given to the catch-all user; rejected ones
    are written to a rejects folder."""
    snap = open_snapshot(spark, data_dir)
    run = RunFolder(spark, "placeholder-devices")
    out = run.write_parquet(
        registry.reassign_placeholder_devices(snap.dispositivo_usuario, snap.target_usuario), "reassigned")
    out.where("rejected").write.parquet(run.path("rejects"))
    return out


def device_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense device ids, one per serial, in serial order."""
    return registry.device_surrogate_keys(open_snapshot(spark, data_dir).dispositivo_usuario)


def macs_of_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered MACs of every migrating device, with interface kind."""
    snap = open_snapshot(spark, data_dir)
    return registry.macs_of_devices(snap.macs, snap.dispositivo_usuario, snap.usuario, snap.tipo_interfaz)


def rejected_users_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users left out of or removed from the target, with the reason; the
    audit is written as ';'-separated text."""
    snap = open_snapshot(spark, data_dir)
    _, removed = cleanup.user_cleanup(snap.target_usuario)
    run = RunFolder(spark, "rejected-users")
    audit = run.write_parquet(from_legacy(_no_equipment(snap), "no_equipment").unionByName(from_target(removed)), "audit")
    append_audit(audit)
    write_report(audit, run.path("list_users_delete"), audit.columns)
    return audit


def source_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy MAC table with its declared schema, read in parallel splits of its files."""
    return open_snapshot(spark, data_dir).macs


def target_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target users appended to an empty table and read back."""
    users = open_snapshot(spark, data_dir).target_usuario
    store = TargetStore(spark, RunFolder(spark, "append").path("target"))
    return store.append("usuario", users)
