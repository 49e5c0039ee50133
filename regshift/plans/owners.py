"""Report of registered MACs that no allow-list file lists, with their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.operators import feed as feed_ops
from regshift.operators.owners import OWNER_COLUMNS, unlisted_mac_owners
from regshift.plans.common import RunFolder, open_snapshot
from regshift.plans.feed import FEED_ACCEPTED_CTE
from regshift.sources.delimited import write_report

UNLISTED_MAC_OWNER_REPORT_SQL = f"""
WITH {FEED_ACCEPTED_CTE},
joined AS (
    SELECT m.mac, u.rut, u.nom1, u.nom2, u.apep, u.apem, u.fecha_ini, u.fecha_fin, u.id_tipo_us, d.serial
    FROM macs m
    JOIN dispositivo_usuario d ON d.serial = m.serial
    JOIN usuario u ON u.rut = d.rut
    WHERE m.mac IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feed_mac f WHERE f.mac = m.mac)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY mac ORDER BY id_tipo_us NULLS LAST, fecha_ini NULLS LAST, rut NULLS LAST,
        serial NULLS LAST, fecha_fin NULLS LAST, nom1 NULLS LAST, nom2 NULLS LAST,
        apep NULLS LAST, apem NULLS LAST) AS rn
    FROM joined
)
SELECT mac, rut, nom1, nom2, apep, apem, fecha_ini, fecha_fin, id_tipo_us, serial
FROM ranked WHERE rn = 1
"""


def unlisted_owner_report(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    snap = open_snapshot(spark, data_dir)
    return unlisted_mac_owners(snap.macs, snap.dispositivo_usuario, snap.usuario,
                               feed_ops.feed_macs(snap.feed_line))


def unlisted_mac_owner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each registered MAC missing from the allow-list, its first legacy
    owner and device. The report is also written as ';'-separated lines
    (rut, names, dates, role, serial; NULL as None)."""
    run = RunFolder(spark, "unlisted-owners")
    report = run.write_parquet(unlisted_owner_report(spark, data_dir), "unlisted_owners")
    write_report(report, run.path("list_equipos_usuarios_not_file"),
                 [c for c in OWNER_COLUMNS])
    return report
