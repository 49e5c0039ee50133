"""Migration of a legacy registry into a target that already holds rows.

Only what the target lacks is added: dimension labels, people, devices, links and MACs keep
the ids they have there. The result is then cleaned like a fresh migration: MACs that the
allow-list lacks go, then devices that still hold too many MACs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.functions.labels import ENABLED_CLASS, interface_kind, role_label, state_class
from regshift.functions.rut import CATCH_ALL_RUT
from regshift.operators import cleanup, outcomes, reconcile, registry
from regshift.operators import dimensions as dims
from regshift.operators import feed as feed_ops
from regshift.operators.joins import hot_counts, skew_join
from regshift.operators.keys import assign_dense_ids
from regshift.operators.ordering import top_one
from regshift.operators.quality import DEVICE_REFERENCES
from regshift.plans.common import RunFolder
from regshift.plans.migration import LIST_COMPRESSION, rejected_users
from regshift.sources.delimited import write_delimited, write_report
from regshift.sources.target_store import TargetStore

#: Legacy device reference, the target column that holds it and its dimension table.
DEVICE_DIMENSIONS = (("id_tipo_disp", "idtipodispositivo", "tipodispositivo"), ("id_estado", "idestado", "estadodispositivo"),
                     ("id_marca", "idmarca", "marca"))


def _next_id(held: DataFrame) -> int:
    return (held.agg(F.max("id")).first()[0] or 0) + 1


def _as_target_users(people: DataFrame, labels: DataFrame) -> DataFrame:
    """New users (``role``, ``state_class``, dates) with the target's ids of role and state; an unknown role gives NULL."""
    roles = labels.where("table_name = 'tipousuario'").groupBy(F.col("label").alias("role")).agg(F.min("id").alias("idtipousuario"))
    classes = labels.where("table_name = 'estadousuario'").groupBy(F.col("nombre").alias("state_class")).agg(F.min("id").alias("idestadousuario"))
    return people.fillna(ENABLED_CLASS, ["state_class"]).join(roles, "role", "left").join(classes, "state_class", "left") \
        .select("rut", "id_tipo_us", "idtipousuario", "idestadousuario", F.col("fecha_ini").alias("fechainicio"), F.col("fecha_fin").alias("fechatermino"))


def append_users(people: DataFrame, held: DataFrame, labels: DataFrame, store: TargetStore) -> DataFrame:
    """Write the users held and ``people`` after them, under ids that are free, to ``store``; rows held stay as they are."""
    rows = _as_target_users(people, labels).drop("id_tipo_us")
    store.append("usuario", held)
    return store.append("usuario", assign_dense_ids(rows, ["rut", "idtipousuario", "fechainicio"], start=_next_id(held)))


def _candidate_users(source: Mapping[str, DataFrame], people: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users that the legacy registry gives, those of them whose role the target lacks)."""
    people = registry.candidate_users(people)
    states = source["estado"].select(F.col("id").alias("id_estado"), state_class(F.col("nombre")).alias("state_class"))
    rows = _as_target_users(people.withColumn("role", role_label(F.col("id_tipo_us"))).join(states, "id_estado", "left"), labels)
    return rows.where("idtipousuario IS NOT NULL").drop("id_tipo_us"), rows.where("idtipousuario IS NULL")


def _new_devices(source: Mapping[str, DataFrame], migrating: DataFrame, held: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per migrating serial that names no device of the target, with the target's dimension ids."""
    names = held.select(F.col("nombreequipo").alias("serial")).where("serial IS NOT NULL").distinct()
    references = [column for column, _, _ in DEVICE_DIMENSIONS]
    rows = top_one(migrating, ["serial"], ["owner_rut", *references], references).join(names, "serial", "left_anti")
    for column, new, table in DEVICE_DIMENSIONS:
        ids = dims.crosswalk_to(source[dims.TARGET_DIMENSIONS[table]], labels.where(F.col("table_name") == table))
        rows = rows.join(ids.select(F.col("legacy_id").alias(column), F.col("new_id").alias(new)), column, "left")
    return rows.select(F.col("serial").alias("nombreequipo"), *(new for _, new, _ in DEVICE_DIMENSIONS))


def migrate_into(source: Mapping[str, DataFrame], target: Mapping[str, DataFrame], lines: DataFrame,
                 store: TargetStore, run: RunFolder) -> DataFrame:
    """Every MAC row of named devices after the run: serial (the device name), mac and ``added``.

    ``source`` holds the legacy tables, ``target`` the present rows of ``usuario``, ``equipo``,
    ``usuariosequipos``, ``macs`` and ``dimension``, from whatever store the caller reads; ``lines``
    are allow-list lines. The finished tables go to ``store``, which must be empty, and reports
    and audits to ``run``. Devices of one name are one device. A MAC already held on its device
    is not added again; MACs of devices without a name are cleaned but not returned.
    """
    # Allow-list, and which of its MACs the target held before.
    allow = run.write_parquet(feed_ops.split_known(feed_ops.last_wins(lines), target["macs"]), "allow_list")
    for name, known in (("known_macs", True), ("new_macs", False)):
        write_delimited(allow.where(F.col("known") == known).select("mac", "hostname"), run.path(name), compression=LIST_COMPRESSION)
    listed = allow.select("mac")

    held_labels = {t: target["dimension"].where(F.col("table_name") == t).select("id", "label") for t in dims.TARGET_DIMENSIONS}
    added_labels = dims.extend_dimensions({name: source[name] for name in dims.LEGACY_DIMENSIONS}, held_labels)
    labels = run.write_parquet(target["dimension"].unionByName(added_labels), "dimensions")
    store.append_dimensions(labels)

    # Cleaned before they are compared with the target, so a later run does not bring back users that clean-up removed.
    order = ["rut", "idtipousuario", "fechainicio"]
    equipped = run.write_parquet(registry.equipped_owners(source["dispositivo_usuario"], source["macs"]), "equipped_owners")
    people = run.write_parquet(registry.users_with_equipment(source["usuario"], equipped), "people")
    candidates, unknown_role = _candidate_users(source, people, labels)
    cleaned, removed = cleanup.user_cleanup(run.write_parquet(assign_dense_ids(candidates, order), "candidate_users"))
    audit = run.write_parquet(rejected_users(people, source["estado"], removed, unknown_role), "rejected_users")
    write_report(audit, run.path("rejected_users_list"), audit.columns, compression=LIST_COMPRESSION)
    same = F.expr("c.rut = h.rut AND c.idtipousuario = h.idtipousuario AND c.fechainicio <=> h.fechainicio")
    lacking = cleaned.alias("c").join(target["usuario"].alias("h"), same, "left_anti").drop("id")
    users = store.append("usuario", target["usuario"].unionByName(assign_dense_ids(lacking, order, start=_next_id(target["usuario"]))))

    # Each owner's first device with a MAC tells who is equipped, so the legacy tables are not joined again.
    owners = outcomes.migrating_owners(people, equipped, equipped)
    if not target["usuario"].where(F.col("rut") == CATCH_ALL_RUT).isEmpty():
        owners = outcomes.with_catch_all(owners)
    checked = run.write_parquet(outcomes.checked_devices(
        source["dispositivo_usuario"], {dim: source[dim] for _, dim in DEVICE_REFERENCES}), "checked_devices")
    migrating = run.write_parquet(outcomes.migrating_devices(checked, owners), "migrating_devices")
    new_devices = assign_dense_ids(_new_devices(source, migrating, target["equipo"], labels), ["nombreequipo"], start=_next_id(target["equipo"]))
    devices = run.write_parquet(target["equipo"].unionByName(new_devices), "devices")
    by_name = devices.where("nombreequipo IS NOT NULL").groupBy(F.col("nombreequipo").alias("serial")).agg(F.min("id").alias("iddispositivo"))
    names = devices.select(F.col("id").alias("iddispositivo"), F.col("nombreequipo").alias("serial"))

    # Links between a device and the first row of each owner, unless one of that name has it.
    first_user = users.groupBy(F.col("rut").alias("owner_rut")).agg(F.min("id").alias("idusuario"))
    # Here and for the MACs below, hot keys are counted in the saved table, as counting them in a derived one would compute that twice.
    wanted = skew_join(migrating.select("serial", "owner_rut").distinct(), first_user, "owner_rut",
                       hot=hot_counts(migrating, "owner_rut")).select("serial", "idusuario")
    present = skew_join(target["usuariosequipos"].withColumnRenamed("idequipo", "iddispositivo"), names, "iddispositivo")
    missing = wanted.join(present.select("serial", "idusuario"), ["serial", "idusuario"], "left_anti") \
        .join(by_name, "serial").select(F.col("iddispositivo").alias("idequipo"), "idusuario")
    new_links = assign_dense_ids(missing, ["idequipo", "idusuario"], start=_next_id(target["usuariosequipos"]))
    links = run.write_parquet(target["usuariosequipos"].unionByName(new_links), "links")

    # MACs that migrate and that their device lacks.
    held_macs = run.write_parquet(skew_join(target["macs"], names, "iddispositivo", "left").withColumn("added", F.lit(False)), "held_macs")
    # Only listed MACs can reach the target, so the others are left out before the joins.
    may_migrate = run.write_parquet(outcomes.flag_listed(source["macs"], listed).where("listed"), "listed_source_macs")
    reaching = outcomes.mac_outcomes(may_migrate, checked, migrating).where(F.col("outcome").isin(outcomes.MIGRATED, outcomes.CONFLICTING_DEVICE))
    on_devices = skew_join(reaching, by_name, "serial", hot=hot_counts(may_migrate, "serial"))
    lacking = on_devices.join(held_macs.select("serial", "mac"), ["serial", "mac"], "left_anti")
    new_macs = lacking.join(source["tipo_interfaz"], "id_tipo_int", "left").select(
        F.upper(interface_kind(F.col("nom_tipo_int"))).alias("tipointerfaz"), "mac", "iddispositivo", "serial", F.lit(True).alias("added"))
    new_macs = assign_dense_ids(new_macs, ["iddispositivo", "mac", "tipointerfaz"], start=_next_id(target["macs"]))

    # New MACs are listed, or they would not have come this far; only those held before can have left the allow-list.
    still_listed, unlisted = reconcile.split_listed(held_macs, allow.where("known").select("mac"))
    # A device is its name, or its id where it has none.
    device = F.coalesce(F.concat(F.lit("name "), "serial"), F.concat(F.lit("id "), F.col("iddispositivo").cast("string")))
    kept = run.write_parquet(still_listed.unionByName(new_macs).withColumn("device", device), "listed_macs")
    write_report(unlisted, run.path("removed_macs"), ["tipointerfaz", "mac", "iddispositivo"], compression=LIST_COMPRESSION)
    conflicting = run.write_parquet(
        kept.groupBy("device").agg(F.count("*").alias("n")).where(F.col("n") > reconcile.DEFAULT_MAC_LIMIT), "conflicting_devices")
    write_report(skew_join(kept, conflicting, "device"), run.path("conflicting_devices_list"), ["serial", "iddispositivo", "n", "mac"],
                 compression=LIST_COMPRESSION)
    final = run.write_parquet(skew_join(kept, conflicting.select("device"), "device", "left_anti"), "macs")
    keys = devices.withColumn("device", F.coalesce(F.concat(F.lit("name "), "nombreequipo"), F.concat(F.lit("id "), F.col("id").cast("string"))))
    gone = run.write_parquet(keys.join(conflicting, "device", "left_semi").select(F.col("id").alias("iddispositivo")), "removed_devices")
    store.append("equipo", reconcile.without_devices(devices, gone, "id"))
    store.append("usuariosequipos", reconcile.without_devices(links, gone, "idequipo"))
    store.append("macs", final)
    return final.where("serial IS NOT NULL").select("serial", "mac", "added")
