"""The whole migration as staged Spark jobs.

Stages, in order (each a handful of joins and aggregations, never a loop
over rows):

1. ``feed``       parse every allow-list line, quarantine bad lines, keep the
                  last hostname per MAC, split MACs into known and new.
2. ``dimensions`` conform the five dimension tables and load them.
3. ``users``      candidate users from people owning a device with a MAC,
                  re-keyed roles and states, dense ids; users without
                  equipment, placeholders and earliest duplicates are
                  audited and left out; the final users are loaded.
4. ``devices``    devices of loaded users plus placeholder-owned devices
                  (given to the catch-all user), one per serial, foreign
                  keys re-keyed, links to their owners; rejects kept apart.
5. ``macs``       MACs of loaded devices with interface kind and device id.
6. ``reconcile``  prune MACs the allow-list lacks, delete devices still
                  holding more than two MACs with their links and MACs, and
                  load the final devices, links and MACs.
7. ``reports``    statistics, expired users, users over the device limit.
8. ``unlisted``   owners of registered MACs the allow-list lacks.

Every stage attempt writes its outputs as Parquet into a fresh attempt
folder under the run folder, then commits by writing a marker named after
the attempt. Later stages read the committed outputs back, which cuts the
lineage, and a rerun over the same folder skips committed stages. A stage
interrupted half-way is redone in a new attempt folder; the outputs of the
interrupted attempt are never read (nor deleted), so no row is loaded
twice and nothing an earlier run wrote is removed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.functions.labels import ENABLED_CLASS
from regshift.functions.rut import is_placeholder_owner
from regshift.operators import cleanup, reconcile, registry, reports
from regshift.operators import dimensions as dims
from regshift.operators import feed as feed_ops
from regshift.operators.joins import skew_join
from regshift.operators.keys import assign_dense_ids
from regshift.operators.ordering import top_one
from regshift.operators.owners import OWNER_COLUMNS, unlisted_mac_owners
from regshift.plans.common import RunFolder, open_snapshot
from regshift.sources.delimited import write_delimited, write_report

STAGES = ("feed", "dimensions", "users", "devices", "macs", "reconcile", "reports", "unlisted")
# Stage that loads each final target table.
TABLE_STAGE = {
    "tipousuario": "dimensions", "tipodispositivo": "dimensions", "marca": "dimensions",
    "estadodispositivo": "dimensions", "estadousuario": "dimensions",
    "usuario": "users", "equipo": "reconcile", "usuariosequipos": "reconcile", "macs": "reconcile",
}
# Target names of the enrolment dates, and the legacy ones that audits use.
LEGACY_DATES = {"fechainicio": "fecha_ini", "fechatermino": "fecha_fin"}
# Lists grow with the registry, so their text is compressed; the short statistics stay plain.
LIST_COMPRESSION = "gzip"
USER_LIST_FIELDS = ["rut", "idtipousuario", "idestadousuario", "fechainicio", "fechatermino"]


def rejected_users(people: DataFrame, estado: DataFrame, removed: DataFrame, unknown_role: DataFrame) -> DataFrame:
    """One audit row per person left out, with the reason: no equipment or an invalid RUT (of ``people``,
    see ``users_with_equipment``), a clean-up rule (``removed``) or a role that the target lacks."""
    no_equipment = registry.users_without_equipment(people, dims.no_equipment_state_id(estado))
    out = None
    for rows, role, reason in (
        (no_equipment, "id_tipo_us", F.lit("no_equipment")), (registry.users_with_invalid_rut(people), "id_tipo_us", F.lit("invalid_rut")),
        (removed.withColumnsRenamed(LEGACY_DATES), "idtipousuario", F.col("reason")),
        (unknown_role.withColumnsRenamed(LEGACY_DATES), "id_tipo_us", F.lit("unknown_role")),
    ):
        part = rows.select(F.col("rut").cast("string").alias("rut"), "fecha_ini", "fecha_fin", F.col(role).alias("role"), reason.alias("reason"))
        out = part if out is None else out.unionByName(part)
    return out


class Migration:
    """One migration run rooted at a folder; ``run`` executes the stages."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.snap = open_snapshot(spark, data_dir)
        self.folder = RunFolder(spark, "migration", root)
        self.root = self.folder.root
        self.log: list[tuple[str, str, bool]] = []
        self.attempts: dict[str, str] = {}
        self.seconds: dict[str, float] = {}

    # Storage of stage outputs.

    def _attempt(self, stage: str) -> str:
        """Attempt folder name of a stage: the committed one, else the one
        this run writes into."""
        if stage not in self.attempts:
            committed = self._committed(stage)
            self.attempts[stage] = committed or f"attempt-{uuid.uuid4().hex[:12]}"
        return self.attempts[stage]

    def _path(self, stage: str, name: str) -> str:
        return f"{self.root}/{stage}/{self._attempt(stage)}/{name}"

    def _marker(self, stage: str) -> str:
        return f"{self.root}/_done/{stage}-{self._attempt(stage)}"

    def _committed(self, stage: str) -> str | None:
        """Attempt folder name of the stage's committed marker, if any."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_done/{stage}-attempt-*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern)
        names = sorted(str(st.getPath().getParent().getName()) for st in (found or []))
        return names[0][len(stage) + 1:] if names else None

    def done(self, stage: str) -> bool:
        return self._committed(stage) is not None

    def _save(self, stage: str, name: str, df: DataFrame) -> DataFrame:
        path = self._path(stage, name)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def out(self, stage: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(stage, name))

    def _target_path(self, table: str) -> str:
        return self._path(TABLE_STAGE[table], f"target/{table}")

    def target(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._target_path(table))

    def _load(self, table: str, df: DataFrame) -> DataFrame:
        """Write one final target table (parents are always loaded first)."""
        from regshift import schemas

        schema = schemas.TARGET_TABLES[table]
        return self._save(TABLE_STAGE[table], f"target/{table}",
                          df.select(*[F.col(f.name).cast(f.dataType) for f in schema]))

    def _finish(self, stage: str, outputs: list[str]) -> None:
        rows = [(stage, o) for o in outputs] or [(stage, "")]
        self.spark.createDataFrame(rows, "stage string, output string").coalesce(1).write.mode(
            "errorifexists").parquet(self._marker(stage))

    # Stages.

    def stage_feed(self) -> list[str]:
        lines = self.snap.feed_line
        self._save("feed", "quarantine", feed_ops.rejected_lines(lines))
        allow = self._save("feed", "allow_list", feed_ops.last_wins(lines))
        # The allow-list has one row per accepted MAC, so its keys are the
        # distinct feed MACs; no second pass over the lines is needed.
        self._save("feed", "feed_macs", allow.select("mac"))
        split = self._save("feed", "allow_split", feed_ops.split_known(allow, self.target("macs"))
                           if self.done(TABLE_STAGE["macs"]) else allow.withColumn("known", F.lit(False)))
        for name, flag in (("macs_exists", True), ("macs_not_exists", False)):
            write_delimited(split.where(F.col("known") == flag).select("mac", "hostname"),
                            self._path("feed", name + ".txt"), compression=LIST_COMPRESSION)
        return ["quarantine", "feed_macs", "allow_list", "allow_split"]

    def stage_dimensions(self) -> list[str]:
        legacy = {name: getattr(self.snap, name) for name in dims.LEGACY_DIMENSIONS}
        rows = self._save("dimensions", "rows", dims.load_dimensions(legacy))
        label_column = dims.LABEL_COLUMN
        for table, label in label_column.items():
            part = rows.where(F.col("table_name") == table)
            cols = [F.col("id"), F.col("label").alias(label)]
            if label == "descripcion":
                cols.append(F.col("nombre"))
            self._load(table, part.select(*cols))
        return ["rows"] + [f"target/{t}" for t in label_column]

    def stage_users(self) -> list[str]:
        s = self.snap
        equipped = self._save("users", "equipped_owners", registry.equipped_owners(s.dispositivo_usuario, s.macs))
        people = self._save("users", "people", registry.users_with_equipment(s.usuario, equipped))
        candidates = dims.with_new_role(registry.candidate_users(people), s.tipo_usuario)
        states = dims.user_state_lookup(s.estado)
        enabled = states.where(F.col("class") == ENABLED_CLASS).agg(F.min("user_state_id")).first()[0]
        states = states.select(F.col("legacy_id").alias("id_estado"), "user_state_id")
        rows = candidates.join(states, "id_estado", "left").select(
            F.col("fecha_ini").alias("fechainicio"),
            F.col("fecha_fin").alias("fechatermino"),
            "rut",
            F.col("new_role_id").alias("idtipousuario"),
            F.coalesce("user_state_id", F.lit(enabled)).alias("idestadousuario"),
            "id_tipo_us",
        )
        rows = self._save("users", "candidates", rows)
        rejected_role = rows.where(F.col("idtipousuario").isNull())
        keyed = assign_dense_ids(
            rows.where(F.col("idtipousuario").isNotNull()),
            [F.col("id_tipo_us").asc_nulls_last(), F.col("rut").asc_nulls_last(),
             F.col("fechainicio").asc_nulls_last()],
        ).drop("id_tipo_us")
        keyed = self._save("users", "loaded", keyed)
        kept, removed = cleanup.user_cleanup(keyed.select(*cleanup.USER_COLUMNS))
        audit = rejected_users(people, s.estado, removed, rejected_role)
        audit = self._save("users", "rejected_users", audit)
        write_report(audit, self._path("users", "list_users_delete.txt"), audit.columns, compression=LIST_COMPRESSION)
        self._load("usuario", kept)
        return ["loaded", "rejected_users", "target/usuario"]

    def stage_devices(self) -> list[str]:
        s = self.snap
        users = self.target("usuario")
        owned = registry.devices_of_migrated_users(s.usuario, s.dispositivo_usuario, users, s.tipo_usuario)
        owned = self._save("devices", "owned_rows", owned)
        placeholder_rows = s.dispositivo_usuario.where(is_placeholder_owner(F.col("rut"))).select(
            *registry.DEVICE_COLUMNS).distinct()
        catch_all = registry.catch_all_user_id(users)
        # Without the catch-all user, placeholder-owned devices are rejected, not loaded.
        rows = owned if catch_all is None else owned.unionByName(placeholder_rows)
        # Foreign keys are re-keyed through the dimension rows the target holds.
        new_ids = {}
        for column, dim, table in (("id_estado", "estado", "estadodispositivo"), ("id_marca", "marca", "marca"),
                                   ("id_tipo_disp", "tipo_dispositivo", "tipodispositivo")):
            held = self.target(table).select("id", F.col(dims.LABEL_COLUMN[table]).alias("label"))
            new_ids[column] = self._save("devices", f"new_{column}", dims.crosswalk_to(getattr(s, dim), held).select(
                F.col("legacy_id").alias(column), F.col("new_id").alias(f"new_{column}")))

        def with_new_ids(devices: DataFrame) -> DataFrame:
            for column, xwalk in new_ids.items():
                devices = devices.join(xwalk, column, "left")
            return devices

        unknown = F.lit(False)
        for column in new_ids:
            unknown = unknown | (F.col(column).isNotNull() & F.col(f"new_{column}").isNull())
        # A serial with several rows takes one whose ids are all known, if it has one. The new ids
        # are looked up again for that row, so that they are not shuffled with every row.
        per_serial = top_one(with_new_ids(rows).withColumn("_unknown", unknown), ["serial"], ["_unknown", "rut", *new_ids],
                             ["_unknown", *new_ids])
        per_serial = self._save("devices", "per_serial", with_new_ids(per_serial))
        self._save("devices", "rejects_unknown_reference", per_serial.where("_unknown"))
        good = per_serial.where(~F.col("_unknown"))
        equipo = assign_dense_ids(good.select(
            F.col("serial").alias("nombreequipo"),
            F.col("new_id_tipo_disp").alias("idtipodispositivo"),
            F.col("new_id_estado").alias("idestado"),
            F.col("new_id_marca").alias("idmarca"),
        ), ["nombreequipo"])
        equipo = self._save("devices", "equipo", equipo.select("id", "nombreequipo", "idtipodispositivo",
                                                                "idestado", "idmarca"))
        owner_links = registry.link_users_devices(owned, users).select("serial", "idusuario")
        placeholder_serials = placeholder_rows.select("serial").distinct()
        self._save("devices", "rejects_no_catch_all",
                   placeholder_serials.where(F.lit(catch_all is None)))
        placeholder_links = placeholder_serials.where(F.lit(catch_all is not None)).select(
            "serial", F.lit(catch_all).cast("long").alias("idusuario"))
        ids = equipo.select(F.col("nombreequipo").alias("serial"), F.col("id").alias("idequipo"))
        links = owner_links.unionByName(placeholder_links).join(ids, "serial").select(
            "idequipo", "idusuario")
        links = assign_dense_ids(links, ["idequipo", "idusuario"], distinct=True).select("id", "idequipo", "idusuario")
        self._save("devices", "usuariosequipos", links)
        return ["owned_rows", "per_serial", "rejects_unknown_reference", "rejects_no_catch_all",
                "equipo", "usuariosequipos"]

    def stage_macs(self) -> list[str]:
        s = self.snap
        ids = self.out("devices", "equipo").select(
            F.col("nombreequipo").alias("serial"), F.col("id").alias("iddispositivo"))
        rows = skew_join(s.macs, ids, "serial")
        types = s.tipo_interfaz
        rows = rows.join(types, "id_tipo_int", "left").select(
            F.upper(F.substring_index(F.coalesce("nom_tipo_int", F.lit("")), " ", 1)).alias("tipointerfaz"),
            "mac", "iddispositivo",
        )
        self._save("macs", "rejects_null_mac", rows.where(F.col("mac").isNull()))
        keyed = assign_dense_ids(rows.where(F.col("mac").isNotNull()), ["iddispositivo", "mac", "tipointerfaz"], distinct=True)
        self._save("macs", "macs", keyed.select("id", "tipointerfaz", "mac", "iddispositivo"))
        return ["rejects_null_mac", "macs"]

    def stage_reconcile(self) -> list[str]:
        macs = self.out("macs", "macs")
        links = self.out("devices", "usuariosequipos")
        equipo = self.out("devices", "equipo")
        users = self.target("usuario")
        flagged = self._save("reconcile", "flagged_macs", reconcile.flag_listed(macs, self.out("feed", "feed_macs")))
        kept = self._save("reconcile", "kept_listed", flagged.where("listed").drop("listed"))
        removed = self._save("reconcile", "removed_unlisted", flagged.where("NOT listed").drop("listed"))
        write_report(removed, self._path("reconcile", "macs_eliminadas.txt"),
                     ["tipointerfaz", "mac", "iddispositivo"], compression=LIST_COMPRESSION)
        conflicting = self._save("reconcile", "conflicting", reconcile.conflicting_devices(kept))
        # Kept MACs meet the conflicting devices once; the report and the final table each take their part.
        checked = self._save("reconcile", "checked_macs", reconcile.flag_conflicting(kept, conflicting))
        in_conflict = reconcile.with_legacy_serial(checked.where("conflicting").drop("conflicting"), self.snap.macs)
        names = equipo.select(F.col("id").alias("iddispositivo"), "nombreequipo", "idtipodispositivo")
        report = reconcile.conflict_report(in_conflict, conflicting.join(names, "iddispositivo", "left"), links, users,
                                           ["nombreequipo", "idtipodispositivo"], ["mac", "serial"])
        report = self._save("reconcile", "conflict_report", report)
        write_report(report, self._path("reconcile", "list_equipos_conflictivos.txt"),
                     ["rut", "nombreequipo", "idtipodispositivo", "fechainicio", "fechatermino", "mac", "serial"],
                     compression=LIST_COMPRESSION)
        self._load("equipo", equipo.join(conflicting.select(F.col("iddispositivo").alias("id")), "id",
                                         "left_anti"))
        self._load("usuariosequipos", reconcile.without_devices(links, conflicting, "idequipo"))
        self._load("macs", checked.where("NOT conflicting"))
        return ["kept_listed", "removed_unlisted", "conflicting", "conflict_report",
                "target/equipo", "target/usuariosequipos", "target/macs"]

    def stage_reports(self) -> list[str]:
        users, links, macs = self.target("usuario"), self.target("usuariosequipos"), self.target("macs")
        stats = self._save("reports", "statistics", reports.statistics_report(users, links, macs))
        write_report(stats.coalesce(1), self._path("reports", "estadisticas_finales.txt"),
                     ["section", "label", "n"])
        expired = self._save("reports", "expired_users", cleanup.expired(users))
        write_report(expired, self._path("reports", "usuarios_vencidos.txt"), USER_LIST_FIELDS, compression=LIST_COMPRESSION)
        over = self._save("reports", "users_over_limit", reports.users_over_limit(users, links))
        write_report(over, self._path("reports", "usuarios_dos_equipos.txt"), USER_LIST_FIELDS, compression=LIST_COMPRESSION)
        return ["statistics", "expired_users", "users_over_limit"]

    def stage_unlisted(self) -> list[str]:
        s = self.snap
        owners = unlisted_mac_owners(s.macs, s.dispositivo_usuario, s.usuario, self.out("feed", "feed_macs"))
        owners = self._save("unlisted", "unlisted_owners", owners)
        write_report(owners, self._path("unlisted", "list_equipos_usuarios_not_file.txt"), OWNER_COLUMNS, compression=LIST_COMPRESSION)
        return ["unlisted_owners"]

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run every unfinished stage in order (up to ``stop_after``) and
        return the manifest (stage, output, rows, ran)."""
        steps: dict[str, Callable[[], list[str]]] = {
            "feed": self.stage_feed, "dimensions": self.stage_dimensions, "users": self.stage_users,
            "devices": self.stage_devices, "macs": self.stage_macs, "reconcile": self.stage_reconcile,
            "reports": self.stage_reports, "unlisted": self.stage_unlisted,
        }
        for stage in STAGES:
            if self.done(stage):
                self.log.append((stage, "skipped", False))
            else:
                started = time.monotonic()
                self._finish(stage, steps[stage]())
                self.seconds[stage] = time.monotonic() - started
                self.log.append((stage, "ran", True))
            if stage == stop_after:
                break
        return self.manifest()

    def manifest(self) -> DataFrame:
        """(stage, output, rows, ran) for every output of the finished stages,
        counted in one Spark job."""
        ran = {stage: flag for stage, _, flag in self.log}
        counts = []
        for stage in STAGES:
            if not self.done(stage):
                continue
            for r in self.spark.read.parquet(self._marker(stage)).collect():
                output = r["output"]
                path = self._path(stage, output)
                counts.append(self.spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
                    F.lit(stage).alias("stage"), F.lit(output).alias("output"), "rows",
                    F.lit(ran.get(stage, False)).alias("ran")))
        if not counts:
            return self.spark.createDataFrame([], "stage string, output string, rows bigint, ran boolean")
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return self.spark.createDataFrame(out.collect(), out.schema)


def migrate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole migration into a fresh target; returns the manifest of outputs."""
    return Migration(spark, data_dir).run()


def resume_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """A migration stopped after the device stage, then restarted over the
    same folder: finished stages are skipped (``ran`` false) and the rest
    complete, loading every row once."""
    first = Migration(spark, data_dir)
    first.run(stop_after="devices")
    return Migration(spark, data_dir, root=first.root).run()


def _until(spark: SparkSession, data_dir: str, stage: str) -> Migration:
    m = Migration(spark, data_dir)
    m.run(stop_after=stage)
    return m


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target users built from legacy users owning a device with a MAC (roles
    1 to 6), after removing placeholders and earliest duplicates."""
    return _until(spark, data_dir, "users").target("usuario")


def load_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target devices (before reconciliation) with their owner links:
    one row per link, device columns included."""
    m = _until(spark, data_dir, "devices")
    equipo = m.out("devices", "equipo")
    links = m.out("devices", "usuariosequipos").select(
        F.col("id").alias("link_id"), F.col("idequipo").alias("id"), "idusuario")
    return equipo.join(links, "id", "left").select(
        "id", "nombreequipo", "idtipodispositivo", "idestado", "idmarca", "link_id", "idusuario")


def load_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target MAC rows of every migrated device (before reconciliation)."""
    return _until(spark, data_dir, "macs").out("macs", "macs")
