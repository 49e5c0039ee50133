"""Reconciliation of the target with the allow-list.

MACs the feed does not list are pruned; devices still holding more than
``limit`` listed MACs are conflicting and are deleted with their links and
MACs. Deletes return the removed rows; the kept rows are the complement.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.operators import feed as feed_ops
from regshift.operators.joins import hot_counts, skew_join
from regshift.operators.ordering import top_one

DEFAULT_MAC_LIMIT = 2


def split_listed(target_macs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, removed) target MACs by exact membership in the feed."""
    cols = target_macs.columns
    return (target_macs.join(listed, "mac", "left_semi").select(*cols),
            target_macs.join(listed, "mac", "left_anti").select(*cols))


def flag_listed(target_macs: DataFrame, listed: DataFrame) -> DataFrame:
    """Target MACs with ``listed``: whether the allow-list, one row per MAC, holds exactly that text."""
    flags = listed.select("mac", F.lit(True).alias("listed"))
    return target_macs.join(flags, "mac", "left").select(*target_macs.columns, F.coalesce("listed", F.lit(False)).alias("listed"))


def conflicting_devices(kept_macs: DataFrame, limit: int = DEFAULT_MAC_LIMIT) -> DataFrame:
    """(iddispositivo, n) for devices holding more than ``limit`` kept MACs."""
    return (
        kept_macs.groupBy("iddispositivo").agg(F.count("*").alias("n"))
        .where(F.col("n") > limit)
    )


def flag_conflicting(kept_macs: DataFrame, conflicting: DataFrame) -> DataFrame:
    """Kept MACs with ``conflicting``: whether their device is one of ``conflicting``, one row per device."""
    flags = conflicting.select("iddispositivo", F.lit(True).alias("conflicting"))
    return skew_join(kept_macs, flags, "iddispositivo", "left").select(
        *kept_macs.columns, F.coalesce("conflicting", F.lit(False)).alias("conflicting"))


def without_devices(df: DataFrame, devices: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is none of ``devices.iddispositivo``."""
    ids = devices.select(F.col("iddispositivo").alias(column))
    return skew_join(df, ids, column, "left_anti").select(*df.columns)


def conflict_report(kept_macs: DataFrame, conflicting: DataFrame, links: DataFrame,
                    users: DataFrame, device_columns: Sequence[str] = (), mac_columns: Sequence[str] = ("mac",)) -> DataFrame:
    """One row per link (to a present user) and kept MAC of each conflicting device, with
    the named columns of ``conflicting`` and ``kept_macs``.

    One device may hold a large share of the MACs, one user a large share of the links.
    """
    dev = conflicting.select(F.col("iddispositivo").alias("idequipo"), *device_columns)
    dev_links = links.select("idequipo", "idusuario").join(dev, "idequipo")
    owners = users.select(F.col("id").alias("idusuario"), "rut", "fechainicio", "fechatermino")
    # Hot users are counted over all links, as counting them here would run the join above once more.
    owner_links = skew_join(dev_links, owners, "idusuario", hot=hot_counts(links, "idusuario")).withColumnRenamed("idequipo", "iddispositivo")
    # The links are of conflicting devices only, so this keeps no other MACs.
    return skew_join(kept_macs.select("iddispositivo", *mac_columns), owner_links, "iddispositivo").select(
        "iddispositivo", "idusuario", "rut", "fechainicio", "fechatermino", *device_columns, *mac_columns
    )


def with_legacy_serial(rows: DataFrame, source_macs: DataFrame) -> DataFrame:
    """``rows`` with ``serial``: the smallest legacy serial registering the lower-cased text of
    their ``mac``; '' when none does."""
    serials = source_macs.groupBy(F.col("mac").alias("_key")).agg(F.min("serial").alias("serial"))
    return rows.withColumn("_key", F.lower("mac")).join(serials, "_key", "left").select(
        *rows.columns, F.coalesce("serial", F.lit("")).alias("serial")
    )


def serial_by_mac(target_macs: DataFrame, source_macs: DataFrame) -> DataFrame:
    """``with_legacy_serial`` of each distinct target MAC."""
    return with_legacy_serial(target_macs.select("mac").distinct(), source_macs)


def devices_without_macs(links: DataFrame, target_macs: DataFrame) -> DataFrame:
    """Linked devices holding no MAC, with their number of links."""
    counts = links.groupBy("idequipo").agg(F.count("*").alias("n_links"))
    return counts.join(
        target_macs.select(F.col("iddispositivo").alias("idequipo")).distinct(), "idequipo", "left_anti"
    )


def rename_devices(target_macs: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """New device name: the upper-cased feed hostname of the device's first
    MAC (smallest id), matched ignoring case; the last matching line wins."""
    first_mac = top_one(target_macs, ["iddispositivo"], ["id"], ["mac"])
    names = (
        feed_ops.accepted_lines(feed_lines)
        .groupBy(F.lower("mac").alias("_key"))
        .agg(F.max_by("hostname", feed_ops.line_position()).alias("hostname"))
    )
    return first_mac.withColumn("_key", F.lower("mac")).join(names, "_key").select(
        "iddispositivo", F.upper("hostname").alias("new_name")
    )


def clean_in_order(macs: DataFrame, devices: DataFrame, links: DataFrame, users: DataFrame, listed: DataFrame,
                   save: Callable[[DataFrame, str], DataFrame],
                   limit: int = DEFAULT_MAC_LIMIT) -> tuple[dict[str, DataFrame], DataFrame]:
    """Clean a whole target: (the rows that each table keeps, every removed row).

    Unlisted MACs go first, then devices with more than ``limit`` MACs left and those MACs, then
    devices without a MAC, then users whom no link ties to a device left. Links go with either
    end. Removed rows are (table_name, id, reason); ``save`` writes a named step and reads it back.
    """
    kept, unlisted = split_listed(macs, listed)
    kept = save(kept, "listed_macs")
    held = save(kept.groupBy("iddispositivo").agg((F.count("*") > limit).alias("conflicting")), "mac_holders")
    conflicting = held.where("conflicting")
    left_macs = without_devices(kept, conflicting, "iddispositivo")
    # A device has at most one row in ``held``: none means that it holds no listed MAC.
    checked = save(devices.join(held.withColumnRenamed("iddispositivo", "id"), "id", "left"), "checked_devices")
    left_devices = checked.where(~F.col("conflicting")).select(*devices.columns)
    device_ids = left_devices.select(F.col("id").alias("idequipo")).distinct()
    to_devices = save(skew_join(links, device_ids, "idequipo", "left_semi").select(*links.columns), "links_to_devices")
    linked = to_devices.select(F.col("idusuario").alias("id")).distinct()
    left_users = users.join(linked, "id", "left_semi").select(*users.columns)
    left_links = skew_join(to_devices, users.select(F.col("id").alias("idusuario")).distinct(), "idusuario", "left_semi")

    def removed(rows: DataFrame, table: str, reason) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), "id", reason.alias("reason"))

    in_conflict = skew_join(kept, conflicting.select("iddispositivo"), "iddispositivo", "left_semi")
    gone = removed(unlisted, "macs", F.lit("unlisted")) \
        .unionByName(removed(in_conflict, "macs", F.lit("conflicting"))) \
        .unionByName(removed(checked.where(F.coalesce("conflicting", F.lit(True))), "equipo",
                             F.when(F.col("conflicting"), "conflicting").otherwise("no_macs"))) \
        .unionByName(removed(users.join(linked, "id", "left_anti"), "usuario", F.lit("no_devices")))
    return {"usuario": left_users, "equipo": left_devices, "usuariosequipos": left_links.select(*links.columns),
            "macs": left_macs}, gone
