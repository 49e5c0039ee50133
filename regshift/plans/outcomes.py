"""Jobs that account for a migration: what became of every MAC, and whether each target
table holds the rows that the legacy registry should have given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.functions.rut import PLACEHOLDER_TARGET_RUTS
from regshift.operators import dimensions as dims
from regshift.operators import feed as feed_ops
from regshift.operators import outcomes, registry
from regshift.operators.quality import DEVICE_REFERENCES
from regshift.plans.common import open_snapshot
from regshift.plans.feed import FEED_ACCEPTED_CTE
from regshift.plans.registry import USERS_FIRST_WINS_SQL
from regshift.plans.source import _RUT_OF_T, _TRIM, LOAD_DIMENSIONS_SQL
from regshift.session import saved

#: Target tables of which each row has an id, and their names in a snapshot.
ENTITY_TABLES = ("usuario", "equipo", "usuariosequipos", "macs")

# {also}: a condition under which the catch-all user migrates as well.
OUTCOME_CTE = FEED_ACCEPTED_CTE + """,
first_wins AS (""" + USERS_FIRST_WINS_SQL + """),
people AS (
    SELECT rut AS owner, """ + _RUT_OF_T + """ AS owner_rut
    FROM (SELECT DISTINCT rut, """ + _TRIM.format("rut") + """ AS t FROM usuario WHERE id_tipo_us IN (1, 2, 3, 4, 5, 6))
),
owners AS (
    SELECT owner, owner_rut FROM people
    WHERE owner_rut IN (SELECT rut FROM first_wins) AND owner_rut NOT IN (22222222, 44444444)
    UNION SELECT '11111111', 11111111 WHERE {also}
),
devices AS (
    SELECT serial, CASE WHEN rut IN ('22222222', '0', '00000000', '') THEN '11111111' ELSE rut END AS owner,
           (id_estado IS NULL OR id_estado IN (SELECT id FROM estado))
           AND (id_marca IS NULL OR id_marca IN (SELECT id FROM marca))
           AND (id_tipo_disp IS NULL OR id_tipo_disp IN (SELECT id FROM tipo_dispositivo)) AS known
    FROM dispositivo_usuario
),
owned AS (SELECT DISTINCT d.serial, o.owner_rut FROM devices d JOIN owners o ON o.owner = d.owner WHERE d.known),
serials AS (
    SELECT serial, bool_or(known) AS known, serial IN (SELECT serial FROM owned) AS owned FROM devices GROUP BY serial
),
flagged AS (
    SELECT m.*, coalesce(m.mac IN (SELECT mac FROM feed_mac), false) AS listed, s.known, s.owned
    FROM macs m LEFT JOIN serials s ON s.serial = m.serial
),
outcomes AS (
    SELECT mac, serial, id_tipo_int, CASE
        WHEN known IS NULL THEN 'no_device' WHEN NOT known THEN 'unknown_reference'
        WHEN NOT owned THEN 'owner_not_migrated' WHEN NOT listed THEN 'unlisted'
        WHEN count(*) FILTER (WHERE listed) OVER (PARTITION BY serial) > 2 THEN 'conflicting_device'
        ELSE 'migrated' END AS outcome
    FROM flagged
)
"""

MAC_MIGRATION_OUTCOME_SQL = f"WITH {OUTCOME_CTE.format(also='false')} SELECT mac, serial, id_tipo_int, outcome FROM outcomes"

MIGRATION_MANIFEST_CHECK_SQL = f"""
WITH {OUTCOME_CTE.format(also='false')},
kept AS (SELECT * FROM owned WHERE serial NOT IN (SELECT serial FROM outcomes WHERE outcome = 'conflicting_device')),
per_role AS (
    SELECT count(*) AS n FROM first_wins WHERE rut NOT IN (22222222, 44444444) GROUP BY rut, id_tipo_us
),
labels AS ({LOAD_DIMENSIONS_SQL}),
dimension AS (SELECT unnest(['tipousuario', 'tipodispositivo', 'marca', 'estadodispositivo', 'estadousuario']) AS table_name),
counted AS (
    SELECT table_name, (SELECT count(*) FROM target_dimension t WHERE t.table_name = d.table_name) AS loaded,
           (SELECT count(*) FROM labels l WHERE l.table_name = d.table_name) AS expected
    FROM dimension d
    UNION ALL SELECT 'usuario', (SELECT count(*) FROM target_usuario),
                     (SELECT coalesce(sum(CASE WHEN n > 1 THEN n - 1 ELSE n END), 0) FROM per_role)
    UNION ALL SELECT 'equipo', (SELECT count(*) FROM target_equipo), (SELECT count(DISTINCT serial) FROM kept)
    UNION ALL SELECT 'usuariosequipos', (SELECT count(*) FROM target_usuariosequipos), (SELECT count(*) FROM kept)
    UNION ALL SELECT 'macs', (SELECT count(*) FROM target_macs), (SELECT count(*) FROM outcomes WHERE outcome = 'migrated')
)
SELECT table_name, loaded, expected, loaded - expected AS difference FROM counted
"""


def _outcomes(snap) -> tuple[DataFrame, DataFrame]:
    """(outcome of every MAC row, migrating device rows with their owners' RUTs)."""
    owners = outcomes.migrating_owners(snap.usuario, snap.dispositivo_usuario, snap.macs)
    checked = saved(outcomes.checked_devices(snap.dispositivo_usuario, {dim: getattr(snap, dim) for _, dim in DEVICE_REFERENCES}))
    migrating = saved(outcomes.migrating_devices(checked, owners))
    flagged = saved(outcomes.flag_listed(snap.macs, feed_ops.feed_macs(snap.feed_line)))
    return outcomes.mac_outcomes(flagged, checked, migrating), migrating


def mac_migration_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every registered MAC, whether it reaches the new registry or which rule stops it first."""
    return _outcomes(open_snapshot(spark, data_dir))[0]


def migration_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target table, the rows it holds against the rows a full migration into an empty target leaves."""
    snap = open_snapshot(spark, data_dir)
    macs, migrating = _outcomes(snap)
    macs = saved(macs)
    conflicting = macs.where(F.col("outcome") == outcomes.CONFLICTING_DEVICE).select("serial").distinct()
    pairs = migrating.select("serial", "owner_rut").distinct().join(conflicting, "serial", "left_anti")
    # A person loaded several times in one role loses one of these rows again.
    per_role = registry.users_first_wins(snap.usuario, snap.dispositivo_usuario, snap.macs) \
        .where(~F.col("rut").isin(*PLACEHOLDER_TARGET_RUTS)).groupBy("rut", "id_tipo_us").count()
    expected = {
        "usuario": per_role.select(F.sum(F.col("count") - (F.col("count") > 1).cast("long")).alias("n")),
        "equipo": pairs.select("serial").distinct().select(F.count("*").alias("n")),
        "usuariosequipos": pairs.select(F.count("*").alias("n")),
        "macs": macs.where(F.col("outcome") == outcomes.MIGRATED).select(F.count("*").alias("n")),
    }
    legacy = {name: getattr(snap, name) for name in dims.LEGACY_DIMENSIONS}
    want = dims.load_dimensions(legacy).groupBy("table_name").agg(F.count("*").alias("n"))
    have = snap.target_dimension.where(F.col("table_name").isin(*dims.TARGET_DIMENSIONS)).groupBy("table_name").agg(F.count("*").alias("n"))
    for table in ENTITY_TABLES:
        name = F.lit(table).alias("table_name")
        want = want.unionByName(expected[table].select(name, "n"))
        have = have.unionByName(getattr(snap, f"target_{table}").select(F.count("*").alias("n")).select(name, "n"))
    tables = spark.createDataFrame([(t,) for t in (*dims.TARGET_DIMENSIONS, *ENTITY_TABLES)], "table_name string")
    counted = tables.join(have.withColumnRenamed("n", "loaded"), "table_name", "left") \
        .join(want.withColumnRenamed("n", "expected"), "table_name", "left").fillna(0, ["loaded", "expected"])
    return counted.select("table_name", "loaded", "expected", (F.col("loaded") - F.col("expected")).alias("difference"))
