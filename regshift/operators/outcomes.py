"""What becomes of each registered MAC when the registry migrates.

A MAC migrates with its device, a device with an owner who migrates. Owners and
devices are worked out once per text or serial; the MAC rows, which one catch-all
serial may fill, meet those small tables in salted joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.functions.rut import CATCH_ALL_RUT, PLACEHOLDER_TARGET_RUTS, canonical_rut, is_placeholder_owner
from regshift.operators.joins import hot_counts, skew_join
from regshift.operators.quality import check_references, filter_by_role
from regshift.operators.reconcile import DEFAULT_MAC_LIMIT
from regshift.operators.registry import equipped_ruts

NO_DEVICE = "no_device"
UNKNOWN_REFERENCE = "unknown_reference"
OWNER_NOT_MIGRATED = "owner_not_migrated"
UNLISTED = "unlisted"
CONFLICTING_DEVICE = "conflicting_device"
MIGRATED = "migrated"


def migrating_owners(usuario: DataFrame, devices: DataFrame, macs: DataFrame) -> DataFrame:
    """(owner, owner_rut): the RUT texts of people who migrate, with their canonical form.

    A person migrates if, under one of their texts, they own a device with a MAC.
    """
    people = filter_by_role(usuario).select(F.col("rut").alias("owner")).distinct() \
        .withColumn("owner_rut", canonical_rut(F.col("owner"))) \
        .where(F.col("owner_rut").isNotNull() & ~F.col("owner_rut").isin(*PLACEHOLDER_TARGET_RUTS))
    equipped = equipped_ruts(devices, macs).withColumnRenamed("rut", "owner")
    loaded = people.join(equipped, "owner", "left_semi").select("owner_rut").distinct()
    return people.join(loaded, "owner_rut", "left_semi").select("owner", "owner_rut")


def with_catch_all(owners: DataFrame) -> DataFrame:
    """``owners`` and the catch-all user, for a target that already holds that user."""
    catch_all = owners.sparkSession.range(1).select(
        F.lit(str(CATCH_ALL_RUT)).alias("owner"), F.lit(CATCH_ALL_RUT).cast("long").alias("owner_rut"))
    return owners.unionByName(catch_all).distinct()


def checked_devices(devices: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Device rows with ``known`` (no unknown state, brand or type id) and ``owner``: the RUT
    text they migrate under, the catch-all user's for placeholder owners."""
    return check_references(devices, dims).withColumn("known", F.size("unknown") == 0).drop("unknown").withColumn(
        "owner", F.when(is_placeholder_owner(F.col("rut")), F.lit(str(CATCH_ALL_RUT))).otherwise(F.col("rut")))


def migrating_devices(checked: DataFrame, owners: DataFrame) -> DataFrame:
    """The rows of ``checked_devices`` that migrate, with their ``owner_rut``."""
    return skew_join(checked.where(F.col("known") & F.col("owner").isNotNull()), owners, "owner")


def flag_listed(macs: DataFrame, listed: DataFrame) -> DataFrame:
    """MAC rows with ``listed``: whether the allow-list holds exactly that text (never for NULL)."""
    # Rows without a MAC get texts of their own, which spreads them over tasks. The allow-list's MACs end at a comma, so none is equal.
    text = F.coalesce("mac", F.concat(F.lit(","), F.monotonically_increasing_id().cast("string")))
    keyed = macs.withColumns({"_has_mac": F.col("mac").isNotNull(), "mac": text})
    named = skew_join(keyed, listed.withColumn("listed", F.lit(True)), "mac", "left", hot=hot_counts(macs, "mac"))
    return named.withColumn("mac", F.when(F.col("_has_mac"), F.col("mac"))).select(*macs.columns, F.coalesce("listed", F.lit(False)).alias("listed"))


def mac_outcomes(flagged: DataFrame, checked: DataFrame, migrating: DataFrame, limit: int = DEFAULT_MAC_LIMIT) -> DataFrame:
    """The MAC rows of ``flag_listed`` with ``outcome``: the first rule that stops them, or ``migrated``.

    A device whose listed MAC rows outnumber ``limit`` is conflicting, and all of them stay behind.
    """
    # What the three tables say of a serial is gathered in one shuffle.
    facts = checked.select("serial", "known") \
        .unionByName(migrating.select("serial", F.lit(True).alias("owned")), allowMissingColumns=True) \
        .unionByName(flagged.where("listed").select("serial", F.lit(1).alias("n_listed")), allowMissingColumns=True)
    devices = facts.groupBy("serial").agg(F.max("known").alias("known"), F.max("owned").alias("owned"), F.sum("n_listed").alias("n_listed"))
    outcome = (
        F.when(F.col("known").isNull(), NO_DEVICE)
        .when(~F.col("known"), UNKNOWN_REFERENCE)
        .when(F.col("owned").isNull(), OWNER_NOT_MIGRATED)
        .when(~F.col("listed"), UNLISTED)
        .when(F.col("n_listed") > limit, CONFLICTING_DEVICE)
        .otherwise(MIGRATED)
    )
    return skew_join(flagged, devices, "serial", "left").select("mac", "serial", "id_tipo_int", outcome.alias("outcome"))
