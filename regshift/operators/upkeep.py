"""Upkeep of a target that is in use: what changed in the legacy registry since it was filled,
people loaded twice, people lost to a typing error, and the next allow-list."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regshift.functions.labels import role_label
from regshift.functions.mac import canonical_mac
from regshift.functions.rut import CATCH_ALL_RUT, PLACEHOLDER_TARGET_RUTS, trim_space
from regshift.operators import feed as feed_ops
from regshift.operators import registry
from regshift.operators.cleanup import DEFAULT_CUTOFF, survivors
from regshift.operators.joins import skew_join
from regshift.operators.ordering import top_one
from regshift.operators.quality import filter_by_role

#: Device columns of the target: the dimension they refer to, the legacy column and table they come from, and what they tell.
DEVICE_LABELS = (
    ("idtipodispositivo", "tipodispositivo", "id_tipo_disp", "tipo_dispositivo", "device_type"),
    ("idmarca", "marca", "id_marca", "marca", "brand"),
    ("idestado", "estadodispositivo", "id_estado", "estado", "state"),
)
#: RUT values that stand for nobody in particular.
NOBODY = (0, CATCH_ALL_RUT, *PLACEHOLDER_TARGET_RUTS)


def with_labels(devices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Target devices with the labels of their type, brand and state; NULL for ids that no dimension row has."""
    for column, table, _, _, name in DEVICE_LABELS:
        labels = dimension.where(F.col("table_name") == table).select(F.col("id").alias(column), F.col("label").alias(name))
        devices = devices.join(labels, column, "left")
    return devices


def device_inventory(devices: DataFrame, dimension: DataFrame, links: DataFrame, users: DataFrame, macs: DataFrame) -> DataFrame:
    """Each target device with its labels, and its owners' RUTs and its MACs as sorted lists."""
    owned = skew_join(links.select("idequipo", "idusuario").distinct(), users.select(F.col("id").alias("idusuario"), "rut"), "idusuario")
    owners = owned.groupBy(F.col("idequipo").alias("id")).agg(F.sort_array(F.collect_set("rut")).alias("owners"))
    held = macs.groupBy(F.col("iddispositivo").alias("id")).agg(F.sort_array(F.collect_set("mac")).alias("macs"))
    return with_labels(devices, dimension).join(owners, "id", "left").join(held, "id", "left").select(
        "id", "nombreequipo", "device_type", "brand", "state", F.coalesce("owners", F.array().cast("array<bigint>")).alias("owners"),
        F.coalesce("macs", F.array().cast("array<string>")).alias("macs"))


def merge_users(users: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users that stay, links): one user for each person, who takes over the links of the others.

    Who stays is decided as in ``survivors``. Links of placeholder users go to the catch-all user, or are dropped
    without one, as are links of absent users. Of several links between a device and a person the oldest stays.
    """
    kept = survivors(users)
    person = F.when(F.col("rut").isin(*PLACEHOLDER_TARGET_RUTS), F.lit(CATCH_ALL_RUT)).otherwise(F.col("rut"))
    heirs = skew_join(users.select(F.col("id").alias("idusuario"), person.alias("rut")), kept.select("rut", F.col("id").alias("heir")), "rut")
    passed = skew_join(links, heirs.select("idusuario", "heir"), "idusuario").withColumn("moved", F.col("idusuario") != F.col("heir"))
    merged = top_one(passed, ["idequipo", "heir"], ["id"], ["id", "moved"])
    return kept, merged.select("id", "idequipo", F.col("heir").alias("idusuario"), "moved")


def outdated_labels(devices: DataFrame, dimension: DataFrame, legacy_devices: DataFrame, legacy: Mapping[str, DataFrame]) -> DataFrame:
    """(id, column_name, old_label, new_label): references of target devices that no legacy row of the same name bears out."""
    rows = legacy_devices.select("serial", *(column for _, _, column, _, _ in DEVICE_LABELS)).distinct()
    for _, _, column, table, name in DEVICE_LABELS:
        rows = rows.join(legacy[table].select(F.col("id").alias(column), F.upper("nombre").alias(f"now_{name}")), column, "left")
    known = rows.groupBy(F.col("serial").alias("nombreequipo")).agg(*(F.collect_set(f"now_{name}").alias(f"now_{name}") for *_, name in DEVICE_LABELS))
    checked = skew_join(with_labels(devices, dimension), known, "nombreequipo")
    references = F.array(*(F.struct(F.lit(column).alias("column_name"), F.col(name).alias("old_label"), F.col(f"now_{name}").alias("now"))
                           for column, *_, name in DEVICE_LABELS))
    return checked.select("id", F.explode(references).alias("r")).select("id", "r.*") \
        .where((F.size("now") > 0) & ~F.coalesce(F.array_contains("now", F.col("old_label")), F.lit(False))) \
        .select("id", "column_name", "old_label", F.array_min("now").alias("new_label"))


def with_new_references(devices: DataFrame, changes: DataFrame, dimension: DataFrame) -> DataFrame:
    """Target devices after ``changes``; ``dimension`` must hold the new labels."""
    tables = F.create_map(*(F.lit(x) for column, table, *_ in DEVICE_LABELS for x in (column, table)))
    ids = dimension.groupBy("table_name", F.col("label").alias("new_label")).agg(F.min("id").alias("new_id"))
    per_device = changes.withColumn("table_name", tables[F.col("column_name")]).join(ids, ["table_name", "new_label"]).groupBy("id").agg(
        *(F.max(F.when(F.col("column_name") == column, F.col("new_id"))).alias(f"new_{column}") for column, *_ in DEVICE_LABELS))
    changed = {column: F.coalesce(f"new_{column}", column).alias(column) for column, *_ in DEVICE_LABELS}
    return devices.join(per_device, "id", "left").select(*(changed.get(c, F.col(c)) for c in devices.columns))


def allow_list_changes(macs: DataFrame, devices: DataFrame, links: DataFrame, users: DataFrame, lines: DataFrame,
                       cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """(mac, hostname, change): each canonical MAC of the present allow-list or the next, which lists devices with a current owner."""
    current = users.where(F.col("fechatermino").isNull() | (F.col("fechatermino") >= F.lit(cutoff))).select(F.col("id").alias("idusuario"))
    owned = skew_join(links.select("idequipo", "idusuario"), current, "idusuario", "left_semi").select(F.col("idequipo").alias("iddispositivo")).distinct()
    named = owned.join(devices.where("nombreequipo != ''").select(F.col("id").alias("iddispositivo"), "nombreequipo"), "iddispositivo", "left")
    upcoming = skew_join(macs.select("iddispositivo", canonical_mac(F.col("mac")).alias("mac")).where("mac IS NOT NULL"), named, "iddispositivo") \
        .groupBy("mac").agg(F.min("nombreequipo").alias("device_name"), F.lit(True).alias("next"))
    listed = feed_ops.accepted_lines(lines).withColumn("mac", canonical_mac(F.col("mac"))).where("mac IS NOT NULL")
    present = listed.groupBy("mac").agg(F.max_by("hostname", feed_ops.line_position()).alias("hostname"), F.lit(True).alias("present"))
    return upcoming.join(present, "mac", "full").select(
        "mac", F.when(F.col("present"), F.col("hostname")).otherwise(F.col("device_name")).alias("hostname"),
        F.when(F.col("present").isNull(), "added").when(F.col("next").isNull(), "removed").otherwise("kept").alias("change"))


def rut_as_typed(text: Column) -> Column:
    """The number that a RUT text means, dots and a right check digit allowed; NULL if it can't be read."""
    plain = F.replace(trim_space(text), F.lit("."))
    digits, check = F.regexp_extract(plain, r"^([0-9]+)(-[0-9Kk])?\z", 1), F.upper(F.substring_index(plain, "-", -1))
    weighted = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d, i: d.try_cast("int") * (i % 6 + 2))
    rest = F.lit(11) - F.aggregate(weighted, F.lit(0), lambda total, x: total + x) % 11
    right = F.when(rest == 11, "0").when(rest == 10, "K").otherwise(rest.cast("string"))
    return F.when((digits != "") & (~plain.contains("-") | (check == right)), digits.try_cast("long"))


def lost_people(usuario: DataFrame, devices: DataFrame, macs: DataFrame) -> DataFrame:
    """(rut, n_devices, n_macs) of people in migrating roles who have MACs but don't migrate, as their RUT is typed in another form."""
    def read(table: DataFrame) -> DataFrame:
        return table.withColumn("rut", rut_as_typed(F.col("rut"))).where(F.col("rut").isNotNull() & ~F.col("rut").isin(*NOBODY))

    found = registry.users_first_wins(usuario, devices, macs).select("rut").distinct()
    people = read(filter_by_role(usuario)).select("rut").distinct().join(found, "rut", "left_anti")
    owned = skew_join(read(devices).select("rut", "serial").distinct(), people, "rut", "left_semi")
    per_serial = macs.groupBy("serial").agg(F.count("*").alias("n"))
    return owned.join(per_serial, "serial").groupBy("rut").agg(F.count("*").alias("n_devices"), F.sum("n").alias("n_macs"))


def unreadable_ruts(*tables: DataFrame) -> DataFrame:
    """Distinct RUT texts that even ``rut_as_typed`` can't read."""
    texts = [table.where(F.col("rut").isNotNull() & rut_as_typed(F.col("rut")).isNull()).select("rut") for table in tables]
    return texts[0].union(texts[1]).distinct() if len(texts) > 1 else texts[0].distinct()


def users_to_add(people: DataFrame, held: DataFrame, dimension: DataFrame) -> DataFrame:
    """The candidate users that a target lacks in their role and with their start date, with ``role`` and ``known_person``.

    ``people`` are rows as ``users_first_wins`` gives them; ``held`` are the target's users, whose roles ``dimension`` names.
    """
    roles = dimension.where("table_name = 'tipousuario'").select(F.col("id").alias("idtipousuario"), F.col("label").alias("role"))
    enrolled = held.join(roles, "idtipousuario").select("rut", "role", "fechainicio").distinct()
    candidates = people.where(~F.col("rut").isin(*PLACEHOLDER_TARGET_RUTS)).withColumn("role", role_label(F.col("id_tipo_us")))
    new = candidates.alias("c").join(enrolled.alias("h"), F.expr("c.rut = h.rut AND c.role = h.role AND c.fecha_ini <=> h.fechainicio"), "left_anti")
    known = held.select("rut").distinct().withColumn("known", F.lit(True))
    return new.join(known, "rut", "left").withColumn("known_person", F.coalesce("known", F.lit(False))).drop("known")
