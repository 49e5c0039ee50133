"""Statistics of a migrated target: totals, breakdowns and exceptions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regshift.operators.cleanup import DEFAULT_CUTOFF

DEFAULT_DEVICE_LIMIT = 2


def entity_totals(users: DataFrame, links: DataFrame, macs: DataFrame) -> DataFrame:
    """Exactly three rows (entity, n): users, devices (distinct linked), macs."""
    parts = [
        users.agg(F.count("*").alias("n")).select(F.lit("users").alias("entity"), "n"),
        links.agg(F.count_distinct("idequipo").alias("n")).select(F.lit("devices").alias("entity"), "n"),
        macs.agg(F.count("*").alias("n")).select(F.lit("macs").alias("entity"), "n"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("entity", F.col("n").cast("long"))


def users_by_role(users: DataFrame) -> DataFrame:
    return users.groupBy("idtipousuario").agg(F.count("*").alias("n"))


def devices_by_role(links: DataFrame, users: DataFrame) -> DataFrame:
    """Links to present users, counted by the user's role.

    Links are counted per user first (map-side), so a user holding very many
    devices reaches the join as one row.
    """
    owners = users.select(F.col("id").alias("idusuario"), "idtipousuario")
    per_user = links.groupBy("idusuario").agg(F.count("*").alias("n"))
    return per_user.join(owners, "idusuario").groupBy("idtipousuario").agg(F.sum("n").cast("long").alias("n"))


def macs_by_interface(macs: DataFrame) -> DataFrame:
    return macs.groupBy("tipointerfaz").agg(F.count("*").alias("n"))


def devices_per_user(links: DataFrame) -> DataFrame:
    return links.groupBy("idusuario").agg(F.count("*").alias("cantidad"))


def users_over_limit(users: DataFrame, links: DataFrame, limit: int = DEFAULT_DEVICE_LIMIT) -> DataFrame:
    """Users with more than ``limit`` links, with their count (``cantidad``)."""
    counts = devices_per_user(links).where(F.col("cantidad") > limit).withColumnRenamed("idusuario", "id")
    return users.join(counts, "id")


def exception_counts(users: DataFrame, links: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF,
                     limit: int = DEFAULT_DEVICE_LIMIT) -> DataFrame:
    """One row: expired users and users over the device limit."""
    counts = devices_per_user(links).withColumnRenamed("idusuario", "id")
    flagged = users.join(counts, "id", "left")
    return flagged.agg(
        F.count_if(F.col("fechatermino") < F.lit(cutoff)).alias("expired"),
        F.count_if(F.col("cantidad") > limit).alias("over_limit"),
    ).select(F.col("expired").cast("long"), F.col("over_limit").cast("long"))


def statistics_report(users: DataFrame, links: DataFrame, macs: DataFrame,
                      cutoff: dt.date = DEFAULT_CUTOFF, limit: int = DEFAULT_DEVICE_LIMIT) -> DataFrame:
    """All statistics as (section, label, n) rows, from one scan of each table."""
    # Links counted by user and, beside that, by device; a device's row has no user, so it joins no one.
    counts = links.groupingSets([["idusuario"], ["idequipo"]], "idusuario", "idequipo") \
        .agg(F.count("*").alias("links"), F.grouping("idusuario").alias("of_device"))
    counts = counts.withColumn("device", F.coalesce("idequipo", F.lit(0)))
    people = users.select(F.col("id").alias("idusuario"), F.lit(0).alias("device"), "idtipousuario", "fechatermino",
                          F.lit(True).alias("user"))
    # Joined on the device too, which spreads the devices' rows over all tasks.
    by_role = people.join(counts, ["idusuario", "device"], "full").groupBy("idtipousuario").agg(
        F.count("user").alias("users"),
        F.sum(F.when(F.col("user"), F.col("links"))).alias("links"),
        F.count_if((F.col("of_device") == 1) & F.col("idequipo").isNotNull()).alias("devices"),
        F.count_if(F.col("fechatermino") < F.lit(cutoff)).alias("expired"),
        F.count_if(F.col("user") & (F.col("links") > limit)).alias("over_limit"),
    )
    of_people = by_role.agg(
        *(F.sum(c).alias(c) for c in ("users", "devices", "expired", "over_limit")),
        F.collect_list(F.struct(F.col("idtipousuario").cast("string").alias("role"), "users", "links")).alias("roles"),
    ).select(F.explode(F.concat(
        F.array(_entry("totals", "users", F.col("users")), _entry("totals", "devices", F.col("devices")),
                _entry("exceptions", "expired", F.col("expired")), _entry("exceptions", "over_limit", F.col("over_limit"))),
        F.transform(F.filter("roles", lambda r: r.users > 0), lambda r: _entry("users_by_role", r.role, r.users)),
        F.transform(F.filter("roles", lambda r: r.links.isNotNull()), lambda r: _entry("devices_by_role", r.role, r.links)),
    )).alias("e"))
    of_macs = macs_by_interface(macs).agg(
        F.sum("n").alias("macs"), F.collect_list(F.struct("tipointerfaz", "n")).alias("kinds"),
    ).select(F.explode(F.concat(
        F.array(_entry("totals", "macs", F.col("macs"))),
        F.transform("kinds", lambda k: _entry("macs_by_interface", k.tipointerfaz, k.n)),
    )).alias("e"))
    return of_people.unionByName(of_macs).select("e.*")


def _entry(section: str, label: str | Column, n: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), (F.lit(label) if isinstance(label, str) else label).alias("label"),
                    F.coalesce(n, F.lit(0)).cast("long").alias("n"))
