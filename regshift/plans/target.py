"""Jobs over a target snapshot: user clean-up, reconciliation with the
allow-list and the final statistics.

Deletes return the removed rows and write the kept rows to a fresh target
folder; reports are also written as ';'-separated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.operators import cleanup, reconcile, reports
from regshift.operators import feed as feed_ops
from regshift.plans.common import RunFolder, open_snapshot
from regshift.plans.feed import FEED_ACCEPTED_CTE
from regshift.sources.audit import append_audit, from_target
from regshift.sources.delimited import read_report, write_report
from regshift.sources.target_store import TargetStore

USER_COLUMNS = cleanup.USER_COLUMNS
_UCOLS = ", ".join(USER_COLUMNS)
_NOT_PLACEHOLDER = "rut NOT IN (44444444, 22222222)"
_DUP_K = f"""
u AS (SELECT * FROM target_usuario WHERE {_NOT_PLACEHOLDER}),
g AS (SELECT rut, count(*) AS k FROM (
        SELECT rut, idtipousuario FROM u GROUP BY rut, idtipousuario HAVING count(*) > 1) GROUP BY rut),
dup AS (
    SELECT * FROM (
        SELECT u.*, row_number() OVER (PARTITION BY u.rut ORDER BY u.id) AS rn, g.k
        FROM u JOIN g ON g.rut = u.rut)
    WHERE rn <= k)
"""

DUPLICATE_USER_GROUPS_SQL = f"""
SELECT rut, idtipousuario, count(*) AS n FROM target_usuario WHERE {_NOT_PLACEHOLDER}
GROUP BY rut, idtipousuario HAVING count(*) > 1
"""

DROP_EARLIEST_DUPLICATES_SQL = f"WITH {_DUP_K} SELECT {_UCOLS} FROM dup"

PURGE_PLACEHOLDER_USERS_SQL = f"SELECT {_UCOLS} FROM target_usuario WHERE rut IN (44444444, 22222222)"

USER_CLEANUP_SQL = f"""
WITH {_DUP_K}
SELECT id, fechainicio, fechatermino, rut, idtipousuario, idestadousuario, 'placeholder' AS reason
FROM target_usuario WHERE rut IN (44444444, 22222222)
UNION ALL
SELECT id, fechainicio, fechatermino, rut, idtipousuario, idestadousuario, 'duplicate' FROM dup
"""

USER_SURVIVORSHIP_SQL = f"""
SELECT {_UCOLS} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY rut ORDER BY CASE idtipousuario WHEN 3 THEN 0 WHEN 2 THEN 1 ELSE 2 END,
        fechainicio DESC NULLS LAST, id) AS rn
    FROM target_usuario WHERE {_NOT_PLACEHOLDER})
WHERE rn = 1
"""

EXPIRED_USERS_SQL = f"SELECT {_UCOLS} FROM target_usuario WHERE fechatermino < DATE '2015-08-31'"

DELIMITED_REPORT_SINK_SQL = """
SELECT concat_ws(';', coalesce(CAST(rut AS VARCHAR), 'None'), coalesce(CAST(idtipousuario AS VARCHAR), 'None'),
                 coalesce(CAST(idestadousuario AS VARCHAR), 'None'), coalesce(CAST(fechainicio AS VARCHAR), 'None'),
                 coalesce(CAST(fechatermino AS VARCHAR), 'None')) AS value
FROM target_usuario WHERE fechatermino < DATE '2015-08-31'
"""

ENTITY_TOTALS_SQL = """
SELECT 'users' AS entity, count(*) AS n FROM target_usuario
UNION ALL SELECT 'devices', count(DISTINCT idequipo) FROM target_usuariosequipos
UNION ALL SELECT 'macs', count(*) FROM target_macs
"""

USERS_BY_ROLE_SQL = "SELECT idtipousuario, count(*) AS n FROM target_usuario GROUP BY idtipousuario"

DEVICES_BY_ROLE_SQL = """
SELECT u.idtipousuario, count(*) AS n
FROM target_usuariosequipos l JOIN target_usuario u ON u.id = l.idusuario GROUP BY u.idtipousuario
"""

MACS_BY_INTERFACE_SQL = "SELECT tipointerfaz, count(*) AS n FROM target_macs GROUP BY tipointerfaz"

DEVICES_PER_USER_SQL = "SELECT idusuario, count(*) AS cantidad FROM target_usuariosequipos GROUP BY idusuario"

_LINKS_PER_USER = "(SELECT idusuario, count(*) AS cantidad FROM target_usuariosequipos GROUP BY idusuario)"

EXCEPTION_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE u.fechatermino < DATE '2015-08-31') AS expired,
       count(*) FILTER (WHERE c.cantidad > 2) AS over_limit
FROM target_usuario u LEFT JOIN {_LINKS_PER_USER} c ON c.idusuario = u.id
"""

USERS_OVER_DEVICE_LIMIT_SQL = f"""
SELECT u.id, u.rut, u.idtipousuario, u.idestadousuario, u.fechainicio, u.fechatermino, c.cantidad
FROM target_usuario u JOIN {_LINKS_PER_USER} c ON c.idusuario = u.id WHERE c.cantidad > 2
"""

MIGRATION_STATISTICS_REPORT_SQL = f"""
SELECT 'totals' AS section, entity AS label, n FROM ({ENTITY_TOTALS_SQL})
UNION ALL SELECT 'users_by_role', CAST(idtipousuario AS VARCHAR), n FROM ({USERS_BY_ROLE_SQL})
UNION ALL SELECT 'devices_by_role', CAST(idtipousuario AS VARCHAR), n FROM ({DEVICES_BY_ROLE_SQL})
UNION ALL SELECT 'macs_by_interface', tipointerfaz, n FROM ({MACS_BY_INTERFACE_SQL})
UNION ALL SELECT 'exceptions', 'expired', expired FROM ({EXCEPTION_COUNTS_SQL})
UNION ALL SELECT 'exceptions', 'over_limit', over_limit FROM ({EXCEPTION_COUNTS_SQL})
"""

KEPT_MACS_CTE = f"""{FEED_ACCEPTED_CTE},
kept AS (SELECT * FROM target_macs WHERE mac IN (SELECT mac FROM feed_mac)),
conf AS (SELECT iddispositivo, count(*) AS n FROM kept GROUP BY iddispositivo HAVING count(*) > 2)
"""

PRUNE_UNLISTED_MACS_SQL = f"""
WITH {FEED_ACCEPTED_CTE}
SELECT * FROM target_macs t WHERE NOT EXISTS (SELECT 1 FROM feed_mac f WHERE f.mac = t.mac)
"""

CONFLICTING_DEVICES_SQL = f"WITH {KEPT_MACS_CTE} SELECT iddispositivo, n FROM conf"

DELETE_CONFLICTING_DEVICES_SQL = f"""
WITH {KEPT_MACS_CTE}
SELECT * FROM target_usuariosequipos WHERE idequipo NOT IN (SELECT iddispositivo FROM conf)
"""

CONFLICT_REPORT_SQL = f"""
WITH {KEPT_MACS_CTE}
SELECT l.idequipo AS iddispositivo, l.idusuario, u.rut, u.fechainicio, u.fechatermino, k.mac
FROM target_usuariosequipos l
JOIN target_usuario u ON u.id = l.idusuario
JOIN conf c ON c.iddispositivo = l.idequipo
JOIN kept k ON k.iddispositivo = l.idequipo
"""

RECONCILE_AND_CLEAN_TARGET_SQL = f"""
WITH {KEPT_MACS_CTE}
SELECT * FROM kept WHERE iddispositivo NOT IN (SELECT iddispositivo FROM conf)
"""

SERIAL_BY_MAC_SQL = """
SELECT t.mac, coalesce((SELECT min(m.serial) FROM macs m WHERE m.mac = lower(t.mac)), '') AS serial
FROM (SELECT DISTINCT mac FROM target_macs) t
"""

DEVICES_WITHOUT_MACS_SQL = """
SELECT idequipo, count(*) AS n_links FROM target_usuariosequipos l
WHERE NOT EXISTS (SELECT 1 FROM target_macs m WHERE m.iddispositivo = l.idequipo)
GROUP BY idequipo
"""

PRUNE_UNREFERENCED_SQL = f"""
SELECT {_UCOLS} FROM target_usuario u
WHERE NOT EXISTS (SELECT 1 FROM target_usuariosequipos l WHERE l.idusuario = u.id)
"""

RENAME_DEVICES_SQL = f"""
WITH {FEED_ACCEPTED_CTE},
first_mac AS (SELECT iddispositivo, arg_min(mac, id) AS mac FROM target_macs GROUP BY iddispositivo),
names AS (
    SELECT lower(mac) AS k,
           arg_max(hostname, file_name || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS hostname
    FROM feed_ok GROUP BY lower(mac)
)
SELECT f.iddispositivo, upper(n.hostname) AS new_name FROM first_mac f JOIN names n ON n.k = lower(f.mac)
"""

# Field order of the user lists people read: rut; role; state; start; end.
USER_LIST_FIELDS = ["rut", "idtipousuario", "idestadousuario", "fechainicio", "fechatermino"]

CASCADE_CLEANUP_SQL = f"""
WITH {FEED_ACCEPTED_CTE},
listed AS (SELECT * FROM target_macs WHERE mac IN (SELECT mac FROM feed_mac)),
held AS (SELECT iddispositivo, count(*) > 2 AS conflicting FROM listed GROUP BY iddispositivo),
equipo AS (SELECT e.id, h.conflicting FROM target_equipo e LEFT JOIN held h ON h.iddispositivo = e.id)
SELECT 'macs' AS table_name, id, 'unlisted' AS reason FROM target_macs
WHERE mac IS NULL OR mac NOT IN (SELECT mac FROM feed_mac)
UNION ALL SELECT 'macs', id, 'conflicting' FROM listed
WHERE iddispositivo IN (SELECT iddispositivo FROM held WHERE conflicting)
UNION ALL SELECT 'equipo', id, CASE WHEN conflicting THEN 'conflicting' ELSE 'no_macs' END
FROM equipo WHERE conflicting IS NULL OR conflicting
UNION ALL SELECT 'usuario', id, 'no_devices' FROM target_usuario u WHERE NOT EXISTS (
    SELECT 1 FROM target_usuariosequipos l JOIN equipo e ON e.id = l.idequipo WHERE l.idusuario = u.id AND NOT e.conflicting)
"""


def _target(spark: SparkSession, data_dir: str):
    snap = open_snapshot(spark, data_dir)
    return snap, snap.target_usuario, snap.target_usuariosequipos, snap.target_macs


def duplicate_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons loaded more than once in one role (placeholders left out)."""
    _, users, _, _ = _target(spark, data_dir)
    kept, _ = cleanup.split_placeholders(users)
    return cleanup.duplicate_groups(kept)


def drop_earliest_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, as many earliest rows as duplicate role groups: the removed rows."""
    _, users, _, _ = _target(spark, data_dir)
    kept, _ = cleanup.split_placeholders(users)
    return cleanup.earliest_duplicates(kept).select(*USER_COLUMNS)


def purge_placeholder_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder users removed from the target; the kept users are written."""
    _, users, _, _ = _target(spark, data_dir)
    kept, removed = cleanup.split_placeholders(users)
    TargetStore(spark, RunFolder(spark, "purge-placeholders").path("target")).append("usuario", kept)
    return removed.select(*USER_COLUMNS)


def user_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder users and earliest duplicates removed, with the reason.

    The kept users are written to a fresh target table and the removed rows
    to the rejected-users audit.
    """
    _, users, _, _ = _target(spark, data_dir)
    run = RunFolder(spark, "user-cleanup")
    kept, removed = cleanup.user_cleanup(users)
    removed = run.write_parquet(removed, "removed")
    append_audit(from_target(removed))
    TargetStore(spark, run.path("target")).append("usuario", kept)
    write_report(removed, run.path("list_users_delete"),
                 ["rut", "fechainicio", "fechatermino", "idtipousuario", "reason"])
    return removed.select("id", "fechainicio", "fechatermino", "rut", "idtipousuario",
                          "idestadousuario", "reason")


def user_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person: administrative, then teaching role, then latest start."""
    _, users, _, _ = _target(spark, data_dir)
    return cleanup.survivors(users).select(*USER_COLUMNS)


def expired_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose validity ended before 2015-08-31, also written as a list."""
    _, users, _, _ = _target(spark, data_dir)
    run = RunFolder(spark, "expired-users")
    out = run.write_parquet(cleanup.expired(users).select(*USER_COLUMNS), "expired")
    write_report(out, run.path("usuarios_vencidos"), USER_LIST_FIELDS)
    return out


def delimited_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expired-users list as its report file holds it: written as
    ';'-separated lines (rut, role, state, start, end; ISO dates, NULL as
    None, no header) and read back, one row per line in column ``value``."""
    _, users, _, _ = _target(spark, data_dir)
    run = RunFolder(spark, "report-sink")
    path = write_report(cleanup.expired(users), run.path("usuarios_vencidos"), USER_LIST_FIELDS)
    return read_report(spark, path)


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of users, linked devices and MACs."""
    _, users, links, macs = _target(spark, data_dir)
    return reports.entity_totals(users, links, macs)


def users_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    _, users, _, _ = _target(spark, data_dir)
    return reports.users_by_role(users)


def devices_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    _, users, links, _ = _target(spark, data_dir)
    return reports.devices_by_role(links, users)


def macs_by_interface(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, macs = _target(spark, data_dir)
    return reports.macs_by_interface(macs)


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, links, _ = _target(spark, data_dir)
    return reports.devices_per_user(links)


def exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, users, links, _ = _target(spark, data_dir)
    return reports.exception_counts(users, links)


def users_over_device_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users linked to more than two devices, also written as a list."""
    _, users, links, _ = _target(spark, data_dir)
    run = RunFolder(spark, "over-limit")
    out = run.write_parquet(reports.users_over_limit(users, links).select(*USER_COLUMNS, "cantidad"),
                            "over_limit")
    write_report(out, run.path("usuarios_dos_equipos"), USER_LIST_FIELDS)
    return out


def migration_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All final statistics as (section, label, n); writes the statistics
    file and the expired and over-limit user lists."""
    _, users, links, macs = _target(spark, data_dir)
    run = RunFolder(spark, "statistics")
    stats = run.write_parquet(reports.statistics_report(users, links, macs), "statistics")
    write_report(stats.coalesce(1), run.path("estadisticas_finales"), ["section", "label", "n"])
    write_report(cleanup.expired(users), run.path("usuarios_vencidos"), USER_LIST_FIELDS)
    write_report(reports.users_over_limit(users, links), run.path("usuarios_dos_equipos"), USER_LIST_FIELDS)
    return stats


def _listed(snap) -> DataFrame:
    return feed_ops.feed_macs(snap.feed_line)


def prune_unlisted_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target MACs absent from the feed: written as interface;mac;device id,
    with the kept MACs written to a fresh target table."""
    snap, _, _, macs = _target(spark, data_dir)
    run = RunFolder(spark, "prune-macs")
    kept, removed = reconcile.split_listed(macs, _listed(snap))
    removed = run.write_parquet(removed, "removed")
    write_report(removed, run.path("macs_eliminadas"), ["tipointerfaz", "mac", "iddispositivo"])
    TargetStore(spark, run.path("target")).append("macs", kept)
    return removed


def conflicting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices holding more than two allow-listed MACs."""
    snap, _, _, macs = _target(spark, data_dir)
    kept, _ = reconcile.split_listed(macs, _listed(snap))
    return reconcile.conflicting_devices(kept)


def delete_conflicting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that remain once conflicting devices are deleted; their MACs are
    deleted too and both pruned tables are written."""
    snap, _, links, macs = _target(spark, data_dir)
    run = RunFolder(spark, "delete-conflicting")
    kept, _ = reconcile.split_listed(macs, _listed(snap))
    conflicting = run.write_parquet(reconcile.conflicting_devices(kept), "conflicting")
    store = TargetStore(spark, run.path("target"))
    store.append("macs", reconcile.without_devices(macs, conflicting, "iddispositivo"))
    return store.append("usuariosequipos", reconcile.without_devices(links, conflicting, "idequipo"))


def conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners and MACs of conflicting devices, also written one line per row."""
    snap, users, links, macs = _target(spark, data_dir)
    run = RunFolder(spark, "conflict-report")
    kept, _ = reconcile.split_listed(macs, _listed(snap))
    report = run.write_parquet(
        reconcile.conflict_report(kept, reconcile.conflicting_devices(kept), links, users), "report")
    write_report(report, run.path("list_equipos_conflictivos"), report.columns)
    return report


def reconcile_and_clean_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune unlisted MACs, then delete devices still holding more than two
    MACs; writes the removed-MAC report, the conflict report, the pruned
    links and the pruned MACs, and returns the pruned MACs."""
    snap, users, links, macs = _target(spark, data_dir)
    run = RunFolder(spark, "reconcile")
    kept, removed = reconcile.split_listed(macs, _listed(snap))
    kept = run.write_parquet(kept, "kept_listed")
    write_report(removed, run.path("macs_eliminadas"), ["tipointerfaz", "mac", "iddispositivo"])
    conflicting = run.write_parquet(reconcile.conflicting_devices(kept), "conflicting")
    write_report(reconcile.conflict_report(kept, conflicting, links, users),
                 run.path("list_equipos_conflictivos"),
                 ["iddispositivo", "idusuario", "rut", "fechainicio", "fechatermino", "mac"])
    store = TargetStore(spark, run.path("target"))
    store.append("usuariosequipos", reconcile.without_devices(links, conflicting, "idequipo"))
    return store.append("macs", reconcile.without_devices(kept, conflicting, "iddispositivo"))


def serial_by_mac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy serial of each target MAC through the source registry."""
    snap, _, _, macs = _target(spark, data_dir)
    return reconcile.serial_by_mac(macs, snap.macs)


def devices_without_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked target devices holding no MAC."""
    _, _, links, macs = _target(spark, data_dir)
    return reconcile.devices_without_macs(links, macs)


def prune_unreferenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target users linked to no device: the removed rows."""
    _, users, links, _ = _target(spark, data_dir)
    return cleanup.unreferenced(users, links).select(*USER_COLUMNS)


def rename_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, the upper-cased feed hostname of its first MAC."""
    snap, _, _, macs = _target(spark, data_dir)
    return reconcile.rename_devices(macs, snap.feed_line)


def cascade_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the whole target in dependency order and report every removed row.

    The four cleaned tables are written to a fresh target, without links that lost an end.
    """
    snap, users, links, macs = _target(spark, data_dir)
    run = RunFolder(spark, "cascade-cleanup")
    kept, removed = reconcile.clean_in_order(macs, snap.target_equipo, links, users, _listed(snap), run.write_parquet)
    store = TargetStore(spark, run.path("target"))
    for table, rows in kept.items():
        store.append(table, rows)
    return run.write_parquet(removed, "removed")
