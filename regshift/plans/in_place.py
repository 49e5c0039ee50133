"""Reconciliation of a large target with the allow-list, in place.

Devices, their links and their MACs are kept in ranges of the device id. A few
devices lie in few ranges, and only these are written again when they go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift import schemas
from regshift.operators import feed as feed_ops
from regshift.operators import reconcile
from regshift.plans.common import RunFolder, open_snapshot
from regshift.plans.target import KEPT_MACS_CTE
from regshift.sources.ranged_table import DEFAULT_SPAN, RangedTable

#: The column that holds the device id, by table.
DEVICE_ID = {"equipo": "id", "usuariosequipos": "idequipo", "macs": "iddispositivo"}

RECONCILE_TARGET_IN_PLACE_SQL = f"""
WITH {KEPT_MACS_CTE}
SELECT 'macs' AS table_name, id FROM kept WHERE iddispositivo NOT IN (SELECT iddispositivo FROM conf)
UNION ALL
SELECT 'usuariosequipos', id FROM target_usuariosequipos WHERE idequipo NOT IN (SELECT iddispositivo FROM conf)
UNION ALL
SELECT 'equipo', id FROM target_equipo WHERE id NOT IN (SELECT iddispositivo FROM conf)
"""


def open_tables(spark: SparkSession, root: str, span: int = DEFAULT_SPAN) -> dict[str, RangedTable]:
    """The target tables about devices under ``root``, in ranges of ``span`` device ids."""
    return {name: RangedTable(spark, f"{root}/{name}", schemas.TARGET_TABLES[name], key, span)
            for name, key in DEVICE_ID.items()}


def reconcile_in_place(tables: dict[str, RangedTable], listed: DataFrame,
                       limit: int = reconcile.DEFAULT_MAC_LIMIT) -> dict[str, DataFrame]:
    """Delete unlisted MACs, then devices that still hold more than ``limit`` MACs; return each table's removed rows.

    MACs say which devices must go, so they are deleted last: a run that was interrupted is
    finished by running it again.
    """
    macs = tables["macs"]
    unlisted = macs.delete(reconcile.split_listed(macs.read(), listed)[1].select("mac"))
    conflicting = reconcile.conflicting_devices(macs.read(), limit).select("iddispositivo")
    removed = {name: tables[name].delete(conflicting.withColumnRenamed("iddispositivo", DEVICE_ID[name]))
               for name in ("usuariosequipos", "equipo", "macs")}
    return removed | {"macs": unlisted.unionByName(removed["macs"])}


def reconcile_target_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the target's devices, links and MACs in ranges, reconcile them in place and return the ids left in each table."""
    snap = open_snapshot(spark, data_dir)
    tables = open_tables(spark, RunFolder(spark, "in-place").root)
    for name, table in tables.items():
        table.append(snap[f"target_{name}"])
    reconcile_in_place(tables, feed_ops.feed_macs(snap.feed_line))
    macs, links, devices = (tables[name].read().select(F.lit(name).alias("table_name"), "id")
                            for name in ("macs", "usuariosequipos", "equipo"))
    return macs.unionByName(links).unionByName(devices)
