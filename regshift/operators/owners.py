"""Owners of registered MACs that the allow-list lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.operators.joins import hot_counts, skew_join
from regshift.operators.ordering import top_one

OWNER_COLUMNS = ["rut", "nom1", "nom2", "apep", "apem", "fecha_ini", "fecha_fin", "id_tipo_us", "serial"]
# Which of a person's rows counts as "first", and which person and device of a MAC's.
PERSON_ORDER = ["id_tipo_us", "fecha_ini", "fecha_fin", "nom1", "nom2", "apep", "apem"]
OWNER_ORDER = ["id_tipo_us", "fecha_ini", "rut", "serial"]


def unlisted_mac_owners(macs: DataFrame, devices: DataFrame, users: DataFrame,
                        listed_macs: DataFrame) -> DataFrame:
    """One row per distinct registered MAC absent from ``listed_macs`` (column
    ``mac``, exact text): its first owner row (any role) and device serial. MACs
    without a device owner drop out.

    Users are reduced to one row per RUT text and devices to one per serial before MACs
    meet them. Only what decides the first owner goes along; names join at the end.
    """
    people = top_one(users.select("rut", *PERSON_ORDER), ["rut"], PERSON_ORDER)
    owners = skew_join(devices.select("serial", "rut"), people.select("rut", "id_tipo_us", "fecha_ini"), "rut")
    per_serial = top_one(owners, ["serial"], OWNER_ORDER[:3])
    unlisted = macs.where(F.col("mac").isNotNull()).select("mac", "serial").join(listed_macs, "mac", "left_anti")
    # Hot serials are counted before the join with the allow-list, which would run once more for that.
    owned = skew_join(unlisted, per_serial, "serial", hot=hot_counts(macs, "serial"))
    first = top_one(owned.select("mac", *OWNER_ORDER), ["mac"], OWNER_ORDER, ["rut", "serial"])
    return first.join(people, "rut").select("mac", *OWNER_COLUMNS)
