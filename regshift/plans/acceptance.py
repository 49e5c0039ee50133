"""Checks of a finished target and of the access that its registry still grants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.operators import feed as feed_ops
from regshift.operators import reconcile
from regshift.operators.joins import skew_join
from regshift.plans.common import open_snapshot
from regshift.plans.feed import FEED_ACCEPTED_CTE

#: Referring table and column, and the table or dimension whose id it holds.
REFERENCES = (
    ("usuario", "idtipousuario", "tipousuario"), ("usuario", "idestadousuario", "estadousuario"),
    ("equipo", "idtipodispositivo", "tipodispositivo"), ("equipo", "idestado", "estadodispositivo"), ("equipo", "idmarca", "marca"),
    ("usuariosequipos", "idequipo", "equipo"), ("usuariosequipos", "idusuario", "usuario"), ("macs", "iddispositivo", "equipo"),
)

TARGET_DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, id, '{column}' AS column_name, {column} AS value FROM target_{table} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM "
    + (f"target_{to})" if to in ("equipo", "usuario") else f"target_dimension WHERE table_name = '{to}')")
    for table, column, to in REFERENCES)

DEVICE_RENAME_PREVIEW_SQL = f"""
WITH {FEED_ACCEPTED_CTE},
first_mac AS (SELECT iddispositivo, arg_min(mac, id) AS mac FROM target_macs GROUP BY iddispositivo),
names AS (
    SELECT lower(mac) AS k, arg_max(hostname, file_name || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS hostname
    FROM feed_ok GROUP BY lower(mac)
)
SELECT e.id, e.nombreequipo AS old_name, upper(n.hostname) AS new_name
FROM target_equipo e JOIN first_mac f ON f.iddispositivo = e.id JOIN names n ON n.k = lower(f.mac)
WHERE e.nombreequipo IS DISTINCT FROM upper(n.hostname)
"""

EXPIRED_ALLOWLIST_ACCESS_SQL = f"""
WITH {FEED_ACCEPTED_CTE}
SELECT m.mac, count(DISTINCT u.rut) AS n_owners, max(u.fecha_fin) AS last_end
FROM macs m JOIN dispositivo_usuario d ON d.serial = m.serial JOIN usuario u ON u.rut = d.rut
WHERE m.mac IN (SELECT mac FROM feed_mac)
GROUP BY m.mac HAVING bool_and(coalesce(u.fecha_fin < DATE '2015-08-31', false))
"""


def target_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference of the target tables that points at a missing row."""
    snap = open_snapshot(spark, data_dir)
    found = None
    for table, column, to in REFERENCES:
        ids = snap.target_dimension.where(F.col("table_name") == to) if to not in ("equipo", "usuario") else getattr(snap, f"target_{to}")
        rows = getattr(snap, f"target_{table}").where(F.col(column).isNotNull()).select(
            F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"), F.col(column).alias("value"))
        missing = skew_join(rows, ids.select(F.col("id").alias("value")), "value", "left_anti").select("table_name", "id", "column_name", "value")
        found = missing if found is None else found.unionByName(missing)
    return found


def device_rename_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose name differs from the allow-list hostname of their first MAC, with both names."""
    snap = open_snapshot(spark, data_dir)
    names = reconcile.rename_devices(snap.target_macs, snap.feed_line).withColumnRenamed("iddispositivo", "id")
    return snap.target_equipo.join(names, "id").where(~F.col("nombreequipo").eqNullSafe(F.col("new_name"))).select(
        "id", F.col("nombreequipo").alias("old_name"), "new_name")


def expired_allowlist_access(spark: SparkSession, data_dir: str, cutoff: date = date(2015, 8, 31)) -> DataFrame:
    """Allow-listed MACs with registered owners whose enrolments all ended before ``cutoff``."""
    snap = open_snapshot(spark, data_dir)
    people = snap.usuario.groupBy("rut").agg(
        F.max("fecha_fin").alias("last_end"), F.max(F.coalesce(F.col("fecha_fin") >= F.lit(cutoff), F.lit(True))).alias("stays"))
    owners = skew_join(snap.dispositivo_usuario.select("serial", "rut").distinct(), people, "rut")
    listed = snap.macs.select("mac", "serial").distinct().join(feed_ops.feed_macs(snap.feed_line), "mac", "left_semi")
    return skew_join(listed, owners, "serial").groupBy("mac").agg(
        F.count_distinct("rut").alias("n_owners"), F.max("last_end").alias("last_end"), F.max("stays").alias("stays")) \
        .where(~F.col("stays")).drop("stays")
