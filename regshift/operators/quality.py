"""Data-quality checks of the legacy registry and the feed.

Every check is a scan plus joins or grouped counts; per-key results are
aggregated map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regshift.functions.labels import MIGRATING_ROLES
from regshift.functions.mac import canonical_mac
from regshift.functions.records import format_record
from regshift.functions.rut import NON_PERSON_OWNER_TEXTS, canonical_rut, is_placeholder_owner
from regshift.operators.joins import skew_join


def filter_by_role(usuario: DataFrame, roles=MIGRATING_ROLES) -> DataFrame:
    """User rows whose role is one of ``roles`` (NULL roles dropped)."""
    return usuario.where(F.col("id_tipo_us").isin(*roles))


def filter_placeholder_owner(devices: DataFrame) -> DataFrame:
    """Device rows registered to a placeholder owner text."""
    return devices.where(is_placeholder_owner(F.col("rut")))


def canonical_ruts(*tables: DataFrame) -> DataFrame:
    """Per distinct RUT text of the given tables: canonical value and validity."""
    texts = tables[0].select("rut")
    for t in tables[1:]:
        texts = texts.unionByName(t.select("rut"))
    value = canonical_rut(F.col("rut"))
    return texts.distinct().select(
        F.col("rut").alias("rut_text"), value.alias("rut"), value.isNotNull().alias("valid")
    )


def mac_canonical_forms(macs: DataFrame) -> DataFrame:
    """Per distinct non-NULL MAC text, its canonical form (NULL if not a MAC)."""
    return (
        macs.select("mac").where(F.col("mac").isNotNull()).distinct()
        .select("mac", canonical_mac(F.col("mac")).alias("canonical"))
    )


def near_matches(macs: DataFrame, listed: DataFrame) -> DataFrame:
    """Registered MACs absent from the feed exactly but present once both
    sides are canonical; ``feed_mac`` is the smallest matching feed text."""
    registered = macs.select("mac").where(F.col("mac").isNotNull()).distinct()
    unlisted = registered.join(listed, "mac", "left_anti").withColumn("canonical", canonical_mac(F.col("mac")))
    feed_forms = (
        listed.select(F.col("mac").alias("feed_mac"), canonical_mac(F.col("mac")).alias("canonical"))
        .where(F.col("canonical").isNotNull())
        .groupBy("canonical").agg(F.min("feed_mac").alias("feed_mac"))
    )
    return unlisted.join(feed_forms, "canonical").select("mac", "canonical", "feed_mac")


def shared_serials(devices: DataFrame) -> DataFrame:
    """Serials registered to at least two distinct owner texts."""
    pairs = devices.select("serial", "rut").where(F.col("rut").isNotNull()).distinct()
    return (
        pairs.groupBy("serial")
        .agg(F.count("*").alias("n_owners"), F.min("rut").alias("min_rut"), F.max("rut").alias("max_rut"))
        .where(F.col("n_owners") >= 2)
    )


def devices_without_owner(devices: DataFrame, usuario: DataFrame) -> DataFrame:
    """Device rows whose owner text matches no user row (NULL owners included)."""
    # Rows without an owner text need no join, which would send them all to one task.
    named = skew_join(devices.where(F.col("rut").isNotNull()), usuario.select("rut").distinct(), "rut", "left_anti")
    return named.select(*devices.columns).unionByName(devices.where(F.col("rut").isNull()))


def orphan_macs(macs: DataFrame, devices: DataFrame) -> DataFrame:
    """MAC rows whose serial matches no device row."""
    return skew_join(macs, devices.select("serial").distinct(), "serial", "left_anti").select(*macs.columns)


def duplicate_mac_registrations(macs: DataFrame) -> DataFrame:
    """MACs registered on at least two distinct serials."""
    per_serial = (
        macs.where(F.col("mac").isNotNull())
        .groupBy("mac", "serial").agg(F.count("*").alias("n"))
    )
    return (
        per_serial.groupBy("mac")
        .agg(
            F.count("*").alias("n_serials"),
            F.min("serial").alias("min_serial"),
            F.max("serial").alias("max_serial"),
            F.sum("n").cast("long").alias("n_rows"),
        )
        .where(F.col("n_serials") >= 2)
    )


def invalid_enrolment_periods(usuario: DataFrame) -> DataFrame:
    """User rows with a missing start, a missing end or an end before the start."""
    reason = (
        F.when(F.col("fecha_ini").isNull(), F.lit("missing_start"))
        .when(F.col("fecha_fin").isNull(), F.lit("missing_end"))
        .when(F.col("fecha_fin") < F.col("fecha_ini"), F.lit("end_before_start"))
    )
    return (
        usuario.select("rut", "id_tipo_us", "fecha_ini", "fecha_fin", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Device columns checked against a dimension, with that dimension's name.
DEVICE_REFERENCES = (("id_estado", "estado"), ("id_marca", "marca"), ("id_tipo_disp", "tipo_dispositivo"))


def check_references(devices: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every device row with ``unknown``: its non-NULL ids that are absent from
    their dimension, as (column_name, value)."""
    flagged = devices
    for column, dim in DEVICE_REFERENCES:
        ids = dims[dim].select(F.col("id").alias(f"_{column}_ok")).distinct()
        flagged = flagged.join(ids, F.col(column) == F.col(f"_{column}_ok"), "left")
    checks = F.array(*[
        F.when(F.col(column).isNotNull() & F.col(f"_{column}_ok").isNull(),
               F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")))
        for column, _ in DEVICE_REFERENCES
    ])
    return flagged.select(*devices.columns, F.array_compact(checks).alias("unknown"))


def devices_with_unknown_references(devices: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The device rows with a non-NULL id that is absent from its dimension."""
    return check_references(devices, dims).where(F.size("unknown") > 0)


def unknown_dimension_references(flagged: DataFrame) -> DataFrame:
    """One row per unknown reference of the rows of ``devices_with_unknown_references``."""
    return flagged.select("serial", "rut", F.explode("unknown").alias("c")).select("serial", "rut", "c.*")


def top_device_owners(devices: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` owners with the most distinct serials (placeholders left out)."""
    owners = devices.where(F.col("rut").isNotNull() & ~F.col("rut").isin(*NON_PERSON_OWNER_TEXTS))
    counts = owners.select("rut", "serial").distinct().groupBy("rut").agg(F.count("*").alias("n_devices"))
    top = counts.orderBy(F.desc("n_devices"), F.asc("rut")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_devices"), F.asc("rut"))).cast("long").alias("rank"),
        "rut", "n_devices",
    )


def macs_not_in_feed(macs: DataFrame, listed: DataFrame) -> DataFrame:
    """MAC rows (non-NULL mac) whose text no feed line lists; repeats kept."""
    return macs.where(F.col("mac").isNotNull()).join(listed, "mac", "left_anti").select(*macs.columns)


def approx_feed_coverage(macs: DataFrame, listed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registered MACs, those the feed lists, and the share."""
    registered = macs.select("mac").where(F.col("mac").isNotNull())
    flagged = registered.join(listed.withColumn("_listed", F.lit(True)), "mac", "left")
    est = flagged.agg(
        F.approx_count_distinct("mac", rsd).cast("double").alias("registered"),
        F.approx_count_distinct(F.when(F.col("_listed"), F.col("mac")), rsd).cast("double").alias("listed"),
    )
    return est.select("registered", "listed",
                      F.when(F.col("registered") > 0, F.col("listed") / F.col("registered")).alias("coverage"))


def format_records(usuario: DataFrame) -> DataFrame:
    """Each user row as one ';'-separated report line."""
    return usuario.select(format_record(*[F.col(c) for c in usuario.columns]).alias("record"))
