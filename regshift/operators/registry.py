"""Joins of the legacy registry: people, their devices and the devices' MACs.

People and devices meet on the exact RUT text, devices and MACs on the exact
serial. A catch-all serial can hold a large share of all MAC rows, so MAC
joins either reduce the MACs to one row per serial first or go through
``skew_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.functions.labels import MIGRATING_ROLES, interface_kind
from regshift.functions.rut import CATCH_ALL_RUT, canonical_rut, is_placeholder_owner
from regshift.operators.dimensions import with_new_role
from regshift.operators.joins import skew_join
from regshift.operators.keys import assign_dense_ids
from regshift.operators.ordering import top_one
from regshift.operators.quality import filter_by_role

DEVICE_COLUMNS = ["serial", "rut", "id_estado", "id_marca", "id_tipo_disp"]


def user_device_pairs(usuario: DataFrame, devices: DataFrame, roles=MIGRATING_ROLES,
                      user_columns=("rut", "id_tipo_us")) -> DataFrame:
    """Every (user row of ``roles``, device row) pair with equal RUT text."""
    users = filter_by_role(usuario, roles).select(*user_columns)
    return skew_join(devices, users, "rut")


def user_device_join(usuario: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices of migrating users, with or without MACs."""
    return user_device_pairs(usuario, devices).select(
        "rut", "id_tipo_us", "serial", "id_estado", "id_marca", "id_tipo_disp"
    )


def user_device_mac_join(usuario: DataFrame, devices: DataFrame, macs: DataFrame) -> DataFrame:
    """Every user-device-MAC triple of migrating users."""
    pairs = user_device_pairs(usuario, devices,
                              user_columns=("rut", "fecha_ini", "fecha_fin", "id_tipo_us"))
    return skew_join(macs, pairs, "serial").select(
        "rut", "fecha_ini", "fecha_fin", "id_tipo_us", "serial",
        "id_estado", "id_marca", "id_tipo_disp", "mac", "id_tipo_int",
    )


def equipped_owners(devices: DataFrame, macs: DataFrame) -> DataFrame:
    """(rut, serial, id_estado) per owner text of devices whose serial has a MAC row: the smallest
    such serial, and its smallest state (NULLs last)."""
    serials = macs.select("serial").distinct()
    return top_one(devices.select("rut", "serial", "id_estado").join(serials, "serial", "left_semi"), ["rut"], ["serial", "id_estado"])


def equipped_ruts(devices: DataFrame, macs: DataFrame) -> DataFrame:
    """Distinct owner texts of devices whose serial has a MAC row."""
    serials = macs.select("serial").distinct()
    return devices.join(serials, "serial", "left_semi").select("rut").distinct()


def users_with_equipment(usuario: DataFrame, equipped: DataFrame) -> DataFrame:
    """Every migrating user row with the device (``serial``, ``id_estado``) that ``equipped_owners``
    gives for its RUT text; ``serial`` is NULL where there is none."""
    return filter_by_role(usuario).select("rut", "fecha_ini", "fecha_fin", "id_tipo_us").join(equipped, "rut", "left")


def users_without_equipment(people: DataFrame, state_id: int) -> DataFrame:
    """The ``people`` (see ``users_with_equipment``) who own no device with a MAC, NULL RUTs included."""
    return people.where(F.col("serial").isNull()).select(
        "rut", "fecha_ini", "fecha_fin", "id_tipo_us", F.lit(state_id).cast("long").alias("state_id")
    )


def users_with_invalid_rut(people: DataFrame) -> DataFrame:
    """The equipped ``people`` (see ``users_with_equipment``) whose RUT text has no canonical form."""
    return people.where(F.col("serial").isNotNull() & canonical_rut(F.col("rut")).isNull()).select(
        "rut", "fecha_ini", "fecha_fin", "id_tipo_us")


def candidate_users(people: DataFrame) -> DataFrame:
    """One candidate user per (canonical rut, role, start date) of the equipped ``people`` (see ``users_with_equipment``).

    The winning user-device row is the smallest by serial, end date and device state (NULLs
    last); it gives the end date and the state. No device but an owner text's first can win,
    so users meet one row per text.
    """
    rows = people.where(F.col("serial").isNotNull()).withColumn("rut", canonical_rut(F.col("rut"))).where(F.col("rut").isNotNull())
    return top_one(rows, ["rut", "id_tipo_us", "fecha_ini"], ["serial", "fecha_fin", "id_estado"],
                   ["fecha_fin", "id_estado"]).select("rut", "id_tipo_us", "fecha_ini", "fecha_fin", "id_estado")


def users_first_wins(usuario: DataFrame, devices: DataFrame, macs: DataFrame) -> DataFrame:
    """The candidate users of everyone who owns a device with a MAC."""
    return candidate_users(users_with_equipment(usuario, equipped_owners(devices, macs)))


def devices_of_migrated_users(usuario: DataFrame, devices: DataFrame, target_users: DataFrame,
                              tipo_usuario: DataFrame) -> DataFrame:
    """Distinct device rows (placeholders excluded) of a migrating user whose
    canonical RUT and new role exist among target users."""
    users = with_new_role(filter_by_role(usuario).select("rut", "id_tipo_us"), tipo_usuario)
    users = users.withColumn("_canon", canonical_rut(F.col("rut")))
    present = target_users.select(F.col("rut").alias("_canon"), F.col("idtipousuario").alias("new_role_id"))
    owners = users.join(present, ["_canon", "new_role_id"], "left_semi").select("rut").distinct()
    real = devices.where(~is_placeholder_owner(F.col("rut")))
    return skew_join(real, owners, "rut", "left_semi").select(*DEVICE_COLUMNS).distinct()


def link_users_devices(devices: DataFrame, target_users: DataFrame) -> DataFrame:
    """(serial, canonical rut, idusuario): the smallest target user id of the owner."""
    real = devices.where(~is_placeholder_owner(F.col("rut")))
    pairs = real.select("serial", canonical_rut(F.col("rut")).alias("rut")).where(F.col("rut").isNotNull())
    first_user = target_users.groupBy("rut").agg(F.min("id").alias("idusuario"))
    # The catch-all owner may hold a large share of all devices.
    return skew_join(pairs, first_user, "rut").select("serial", "rut", "idusuario").distinct()


def catch_all_user_id(target_users: DataFrame, catch_all: int = CATCH_ALL_RUT) -> int | None:
    """Largest target id of the catch-all owner, None when it is absent."""
    row = target_users.where(F.col("rut") == catch_all).agg(F.max("id")).first()
    return int(row[0]) if row and row[0] is not None else None


def reassign_placeholder_devices(devices: DataFrame, target_users: DataFrame) -> DataFrame:
    """Per placeholder-owned serial, the catch-all user id, or rejected."""
    owner = catch_all_user_id(target_users)
    serials = devices.where(is_placeholder_owner(F.col("rut"))).select("serial").distinct()
    return serials.select(
        "serial",
        F.lit(owner).cast("long").alias("idusuario"),
        F.lit(owner is None).alias("rejected"),
    )


def device_surrogate_keys(devices: DataFrame) -> DataFrame:
    """Dense ids 1..n per distinct serial in code-point order."""
    return assign_dense_ids(devices.select("serial").distinct(), ["serial"]).select("serial", "id")


def migrating_serials(devices: DataFrame, usuario: DataFrame) -> DataFrame:
    """Serials of placeholder-owned devices and of devices of migrating users."""
    owners = filter_by_role(usuario).select("rut").distinct()
    owned = skew_join(devices, owners, "rut", "left_semi").select("serial")
    placeholder = devices.where(is_placeholder_owner(F.col("rut"))).select("serial")
    return owned.unionByName(placeholder).distinct()


def macs_of_devices(macs: DataFrame, devices: DataFrame, usuario: DataFrame,
                    tipo_interfaz: DataFrame) -> DataFrame:
    """MAC rows of every migrating device, with their interface kind."""
    kept = skew_join(macs, migrating_serials(devices, usuario), "serial", "left_semi")
    types = tipo_interfaz
    return kept.join(types, "id_tipo_int", "left").select(
        "mac", "serial", "id_tipo_int", interface_kind(F.col("nom_tipo_int")).alias("kind")
    )
