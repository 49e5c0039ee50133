"""Jobs that keep a filled target in step with the legacy registry, and carry it on to the next system.

Each writes the tables or lists it is for under the output folder, and returns what changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift import schemas
from regshift.functions.labels import state_class
from regshift.operators import dimensions as dims
from regshift.operators import registry, upkeep
from regshift.operators.cleanup import DEFAULT_CUTOFF, split_placeholders
from regshift.plans.common import RunFolder, open_snapshot
from regshift.plans.feed import FEED_ACCEPTED_CTE
from regshift.plans.incremental import append_users
from regshift.plans.registry import USERS_FIRST_WINS_SQL
from regshift.plans.source import _CLASS, _MAC_CANON, _ROLE_LABEL, _TRIM
from regshift.plans.target import USER_SURVIVORSHIP_SQL
from regshift.sources.audit import append_audit, from_target
from regshift.sources.dump import data_lines, write_dump
from regshift.sources.target_store import TargetStore

DIMENSION_TABLES = ("tipodispositivo", "marca", "tipousuario", "estadodispositivo", "estadousuario")


def _label_of(column: str, table: str) -> str:
    return f"(SELECT label FROM target_dimension WHERE table_name = '{table}' AND id = e.{column})"


DEVICE_INVENTORY_SQL = f"""
SELECT id, nombreequipo, {', '.join(f'{_label_of(column, table)} AS {name}' for column, table, _, _, name in upkeep.DEVICE_LABELS)},
       coalesce((SELECT list(DISTINCT u.rut ORDER BY u.rut) FROM target_usuariosequipos l JOIN target_usuario u ON u.id = l.idusuario WHERE l.idequipo = e.id), []) AS owners,
       coalesce((SELECT list(DISTINCT m.mac ORDER BY m.mac) FROM target_macs m WHERE m.iddispositivo = e.id), []) AS macs
FROM target_equipo e
"""

MERGE_DUPLICATE_USERS_SQL = f"""
WITH kept AS ({USER_SURVIVORSHIP_SQL}),
passed AS (
    SELECT l.id, l.idequipo, k.id AS idusuario, k.id != l.idusuario AS moved,
           row_number() OVER (PARTITION BY l.idequipo, k.id ORDER BY l.id) AS rn
    FROM target_usuariosequipos l JOIN target_usuario u ON u.id = l.idusuario
    JOIN kept k ON k.rut = CASE WHEN u.rut IN (44444444, 22222222) THEN 11111111 ELSE u.rut END
)
SELECT id, idequipo, idusuario, moved FROM passed WHERE rn = 1
"""

REFRESH_TARGET_DEVICES_SQL = " UNION ALL ".join(f"""
SELECT e.id, '{column}' AS column_name, {_label_of(column, table)} AS old_label, min(upper(t.nombre)) AS new_label
FROM target_equipo e JOIN dispositivo_usuario d ON d.serial = e.nombreequipo JOIN {legacy} t ON t.id = d.{legacy_column}
GROUP BY e.id, e.{column} HAVING NOT coalesce(bool_or(upper(t.nombre) = {_label_of(column, table)}), false)
""" for column, table, legacy_column, legacy, _ in upkeep.DEVICE_LABELS)



def _with_canonical_mac(table: str) -> str:
    return f"SELECT *, {_MAC_CANON} AS canonical FROM (SELECT *, regexp_replace(t, '[:-]', '', 'g') AS h FROM (SELECT *, {_TRIM.format('mac')} AS t FROM {table}))"


PUBLISH_ALLOWLIST_SQL = f"""
WITH {FEED_ACCEPTED_CTE},
owned AS (SELECT idequipo FROM target_usuariosequipos WHERE idusuario IN
          (SELECT id FROM target_usuario WHERE fechatermino IS NULL OR fechatermino >= DATE '2015-08-31')),
upcoming AS (
    SELECT canonical AS mac, min(nullif(e.nombreequipo, '')) AS device_name
    FROM ({_with_canonical_mac('target_macs')}) m LEFT JOIN target_equipo e ON e.id = m.iddispositivo
    WHERE canonical IS NOT NULL AND m.iddispositivo IN (SELECT idequipo FROM owned) GROUP BY 1
),
present AS (
    SELECT canonical AS mac, arg_max(hostname, file_name || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS hostname
    FROM ({_with_canonical_mac('feed_ok')}) WHERE canonical IS NOT NULL GROUP BY 1
)
SELECT coalesce(u.mac, p.mac) AS mac, CASE WHEN p.mac IS NULL THEN device_name ELSE hostname END AS hostname,
       CASE WHEN p.mac IS NULL THEN 'added' WHEN u.mac IS NULL THEN 'removed' ELSE 'kept' END AS change
FROM upcoming u FULL JOIN present p ON p.mac = u.mac
"""

_TYPED_RUT = """
SELECT *, CASE WHEN regexp_full_match(t, '[0-9]+') OR (regexp_full_match(t, '[0-9]+-[0-9kK]') AND upper(right(t, 1)) =
    CASE s WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE CAST(s AS VARCHAR) END) THEN try_cast(split_part(t, '-', 1) AS BIGINT) END AS typed
FROM (SELECT *, 11 - coalesce(list_sum(list_transform(string_split(reverse(regexp_extract(t, '^[0-9]+')), ''),
             lambda d, i: coalesce(try_cast(d AS INTEGER), 0) * ((i - 1) % 6 + 2))), 0) % 11 AS s
      FROM (SELECT *, replace({trimmed}, '.', '') AS t FROM {table}))
"""

RECOVER_LOST_PEOPLE_SQL = f"""
WITH found AS ({USERS_FIRST_WINS_SQL}),
people AS (
    SELECT DISTINCT typed AS rut FROM ({_TYPED_RUT.format(trimmed=_TRIM.format('rut'), table='usuario')})
    WHERE id_tipo_us BETWEEN 1 AND 6 AND typed NOT IN (0, 11111111, 22222222, 44444444)
),
owned AS (SELECT DISTINCT typed AS rut, serial FROM ({_TYPED_RUT.format(trimmed=_TRIM.format('rut'), table='dispositivo_usuario')}))
SELECT o.rut, count(DISTINCT m.serial) AS n_devices, count(*) AS n_macs
FROM owned o JOIN macs m ON m.serial = o.serial
WHERE o.rut IN (SELECT rut FROM people) AND o.rut NOT IN (SELECT rut FROM found) GROUP BY o.rut
"""

INCREMENTAL_USER_LOAD_SQL = f"""
WITH people AS ({USERS_FIRST_WINS_SQL}),
held AS (SELECT u.rut, d.label, u.fechainicio FROM target_usuario u JOIN target_dimension d ON d.table_name = 'tipousuario' AND d.id = u.idtipousuario)
SELECT rut, {_ROLE_LABEL} AS role, fecha_ini, fecha_fin, (SELECT {_CLASS.format('nombre')} FROM estado e WHERE e.id = p.id_estado) AS state_class,
       rut IN (SELECT rut FROM target_usuario) AS known_person
FROM people p
WHERE rut NOT IN (22222222, 44444444) AND NOT EXISTS (
    SELECT 1 FROM held h WHERE h.rut = p.rut AND h.label = ({_ROLE_LABEL}) AND h.fechainicio IS NOT DISTINCT FROM p.fecha_ini)
"""


def _copy_fields(columns: list[str]) -> str:
    """SQL for a data line of COPY's text format."""
    special = (("'\\'", "'\\\\'"), ("chr(9)", "'\\t'"), ("chr(10)", "'\\n'"), ("chr(13)", "'\\r'"), ("chr(8)", "'\\b'"), ("chr(12)", "'\\f'"), ("chr(11)", "'\\v'"))
    fields = []
    for column in columns:
        text = f"CAST({column} AS VARCHAR)"
        for char, escaped in special:
            text = f"replace({text}, {char}, {escaped})"
        fields.append(f"coalesce({text}, '\\N')")
    return " || chr(9) || ".join(fields)


_SCRIPTED = {table: (["id", "label"] if table in DIMENSION_TABLES[:3] else ["id", "label", "nombre"], f"target_dimension WHERE table_name = '{table}'")
             for table in DIMENSION_TABLES} | {
    table: (schemas.TARGET_TABLES[table].names, f"target_{table}") for table in ("usuario", "equipo", "usuariosequipos", "macs")}
TARGET_LOAD_SCRIPT_SQL = "SELECT row_number() OVER (ORDER BY t, id) AS position, table_name, line FROM (" + " UNION ALL ".join(
    f"SELECT {i} AS t, id, '{table}' AS table_name, {_copy_fields(columns)} AS line FROM {rows}" for i, (table, (columns, rows)) in enumerate(_SCRIPTED.items())) + ")"


def device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device of the target with its type, brand, state, owners and MACs."""
    snap = open_snapshot(spark, data_dir)
    return upkeep.device_inventory(snap.target_equipo, snap.target_dimension, snap.target_usuariosequipos, snap.target_usuario, snap.target_macs)


def merge_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user for each person: writes merged users and links, audits the users removed and returns the links."""
    snap, run = open_snapshot(spark, data_dir), RunFolder(spark, "merged-users")
    users, links = upkeep.merge_users(snap.target_usuario, snap.target_usuariosequipos)
    users, links = run.write_parquet(users, "usuario"), run.write_parquet(links, "links")
    run.write_parquet(links.drop("moved"), "usuariosequipos")
    merged, placeholders = split_placeholders(snap.target_usuario.join(users.select("id"), "id", "left_anti"))
    append_audit(from_target(merged.withColumn("reason", F.lit("merged")).unionByName(placeholders.withColumn("reason", F.lit("placeholder")))))
    return links


def refresh_target_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring type, brand and state of target devices up to date with the registry; returns every change."""
    snap, run = open_snapshot(spark, data_dir), RunFolder(spark, "refreshed-devices")
    changes = run.write_parquet(upkeep.outdated_labels(snap.target_equipo, snap.target_dimension, snap.dispositivo_usuario, snap), "changes")
    held = {table: snap.target_dimension.where(F.col("table_name") == table) for table in dims.TARGET_DIMENSIONS}
    labels = run.write_parquet(snap.target_dimension.unionByName(dims.extend_dimensions(snap, held)), "dimension")
    run.write_parquet(upkeep.with_new_references(snap.target_equipo, changes, labels), "equipo")
    return changes


def publish_allowlist(spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Write the next allow-list, MACs of devices with a current owner, and return how it differs from the present one."""
    snap, run = open_snapshot(spark, data_dir), RunFolder(spark, "allow-list")
    changes = run.write_parquet(upkeep.allow_list_changes(
        snap.target_macs, snap.target_equipo, snap.target_usuariosequipos, snap.target_usuario, snap.feed_line, cutoff), "changes")
    changes.where("change != 'removed'").select(F.concat("mac", F.lit(","), F.coalesce("hostname", F.lit("")))).write.text(run.path("next"))
    return changes


def recover_lost_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whom the migration loses as their RUT is typed in another form; lists RUT texts that can't be read at all."""
    snap, run = open_snapshot(spark, data_dir), RunFolder(spark, "lost-people")
    run.write_parquet(upkeep.unreadable_ruts(snap.usuario, snap.dispositivo_usuario), "unreadable_ruts")
    return upkeep.lost_people(snap.usuario, snap.dispositivo_usuario, snap.macs)


def incremental_user_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the users that the target lacks, with new roles and enrolments of people it knows; returns those added."""
    snap, run = open_snapshot(spark, data_dir), RunFolder(spark, "user-load")
    people = registry.users_first_wins(snap.usuario, snap.dispositivo_usuario, snap.macs)
    states = snap.estado.select(F.col("id").alias("id_estado"), state_class(F.col("nombre")).alias("state_class"))
    new = run.write_parquet(upkeep.users_to_add(people, snap.target_usuario, snap.target_dimension).join(states, "id_estado", "left"), "new_users")
    held = {table: snap.target_dimension.where(F.col("table_name") == table) for table in dims.TARGET_DIMENSIONS}
    labels = run.write_parquet(snap.target_dimension.unionByName(dims.extend_dimensions(snap, held)), "dimension")
    append_users(new, snap.target_usuario, labels, TargetStore(spark, run.path("target")))
    return new.select("rut", "role", "fecha_ini", "fecha_fin", "state_class", "known_person")


def target_load_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a plain-text script that fills a new database with the target, parents first; returns its data lines."""
    snap = open_snapshot(spark, data_dir)
    tables = {}
    for table in DIMENSION_TABLES:
        columns = schemas.TARGET_TABLES[table].names
        rows = snap.target_dimension.where(F.col("table_name") == table).select("id", "label", "nombre")
        tables[table] = rows.select(*(F.col(old).alias(new) for old, new in zip(rows.columns, columns, strict=False)))
    for table in ("usuario", "equipo", "usuariosequipos", "macs"):
        tables[table] = snap[f"target_{table}"]
    rows = data_lines(tables)
    write_dump(tables, rows, RunFolder(spark, "load-script").path("script"), sequences=True)
    return rows.select("position", "table_name", "line")
