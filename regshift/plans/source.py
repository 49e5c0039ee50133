"""Jobs over the legacy registry: value rules (RUT, MAC, state class,
interface kind, roles), dimension crosswalks and data-quality checks.

Each SQL constant states a job's result in DuckDB's dialect over views named
like the snapshot tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.functions.labels import interface_kind as kind_of, state_class
from regshift.operators import dimensions as dims
from regshift.operators import feed as feed_ops
from regshift.operators import quality
from regshift.plans.common import RunFolder, open_snapshot
from regshift.plans.feed import FEED_ACCEPTED_CTE

# Canonical RUT of a text column ``t`` that is already trimmed.
_RUT_OF_T = """CASE WHEN t = '' THEN -1
     WHEN regexp_full_match(t, '[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL
     THEN CASE WHEN try_cast(t AS BIGINT) = 0 THEN 44444444 ELSE try_cast(t AS BIGINT) END END"""
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

CANONICAL_RUT_SQL = f"""
WITH r AS (SELECT rut FROM usuario UNION SELECT rut FROM dispositivo_usuario),
t AS (SELECT rut, {_TRIM.format('rut')} AS t FROM r)
SELECT rut AS rut_text, {_RUT_OF_T} AS rut, ({_RUT_OF_T}) IS NOT NULL AS valid FROM t
"""

_MAC_CANON = r"""CASE WHEN regexp_full_match(t,
    '[0-9A-Fa-f]{12}|[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}|[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5}')
  THEN lower(substr(h, 1, 2) || ':' || substr(h, 3, 2) || ':' || substr(h, 5, 2) || ':' ||
             substr(h, 7, 2) || ':' || substr(h, 9, 2) || ':' || substr(h, 11, 2)) END"""

MAC_CANONICAL_FORM_SQL = f"""
WITH m AS (SELECT DISTINCT mac FROM macs WHERE mac IS NOT NULL),
t AS (SELECT mac, {_TRIM.format('mac')} AS t FROM m),
h AS (SELECT mac, t, regexp_replace(t, '[:-]', '', 'g') AS h FROM t)
SELECT mac, {_MAC_CANON} AS canonical FROM h
"""

FEED_NEAR_MATCHES_SQL = f"""
WITH {FEED_ACCEPTED_CTE},
reg AS (SELECT DISTINCT mac FROM macs WHERE mac IS NOT NULL AND mac NOT IN (SELECT mac FROM feed_mac)),
rt AS (SELECT mac, {_TRIM.format('mac')} AS t FROM reg),
rh AS (SELECT mac, t, regexp_replace(t, '[:-]', '', 'g') AS h FROM rt),
rc AS (SELECT mac, {_MAC_CANON} AS canonical FROM rh),
ft AS (SELECT mac, {_TRIM.format('mac')} AS t FROM feed_mac),
fh AS (SELECT mac, t, regexp_replace(t, '[:-]', '', 'g') AS h FROM ft),
fc AS (SELECT {_MAC_CANON} AS canonical, min(mac) AS feed_mac FROM fh GROUP BY 1)
SELECT rc.mac, rc.canonical, fc.feed_mac FROM rc JOIN fc ON fc.canonical = rc.canonical
"""

SHARED_SERIALS_SQL = """
SELECT serial, count(DISTINCT rut) AS n_owners, min(rut) AS min_rut, max(rut) AS max_rut
FROM dispositivo_usuario WHERE rut IS NOT NULL GROUP BY serial HAVING count(DISTINCT rut) >= 2
"""

DEVICES_WITHOUT_OWNER_SQL = """
SELECT * FROM dispositivo_usuario d
WHERE NOT EXISTS (SELECT 1 FROM usuario u WHERE u.rut = d.rut)
"""

ORPHAN_MACS_SQL = """
SELECT * FROM macs m WHERE NOT EXISTS (SELECT 1 FROM dispositivo_usuario d WHERE d.serial = m.serial)
"""

DUPLICATE_MAC_REGISTRATIONS_SQL = """
SELECT mac, count(DISTINCT serial) AS n_serials, min(serial) AS min_serial, max(serial) AS max_serial,
       count(*) AS n_rows
FROM macs WHERE mac IS NOT NULL GROUP BY mac HAVING count(DISTINCT serial) >= 2
"""

INVALID_ENROLMENT_PERIODS_SQL = """
SELECT rut, id_tipo_us, fecha_ini, fecha_fin,
       CASE WHEN fecha_ini IS NULL THEN 'missing_start' WHEN fecha_fin IS NULL THEN 'missing_end'
            ELSE 'end_before_start' END AS reason
FROM usuario WHERE fecha_ini IS NULL OR fecha_fin IS NULL OR fecha_fin < fecha_ini
"""

UNKNOWN_DIMENSION_REFERENCES_SQL = """
SELECT serial, rut, 'id_estado' AS column_name, id_estado AS value FROM dispositivo_usuario d
WHERE id_estado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM estado e WHERE e.id = d.id_estado)
UNION ALL
SELECT serial, rut, 'id_marca', id_marca FROM dispositivo_usuario d
WHERE id_marca IS NOT NULL AND NOT EXISTS (SELECT 1 FROM marca e WHERE e.id = d.id_marca)
UNION ALL
SELECT serial, rut, 'id_tipo_disp', id_tipo_disp FROM dispositivo_usuario d
WHERE id_tipo_disp IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tipo_dispositivo e WHERE e.id = d.id_tipo_disp)
"""

LABEL_CASE_COLLISIONS_SQL = """
WITH r AS (
    SELECT 'tipo_usuario' AS dimension, id, upper(nombre) AS label FROM tipo_usuario
    UNION ALL SELECT 'tipo_dispositivo', id, upper(nombre) FROM tipo_dispositivo
    UNION ALL SELECT 'marca', id, upper(nombre) FROM marca
    UNION ALL SELECT 'estado', id, upper(nombre) FROM estado
)
SELECT dimension, label, count(*) AS n_ids, min(id) AS min_id, max(id) AS max_id
FROM r GROUP BY dimension, label HAVING count(*) >= 2
"""

TOP_DEVICE_OWNERS_SQL = """
WITH o AS (
    SELECT rut, count(DISTINCT serial) AS n_devices FROM dispositivo_usuario
    WHERE rut IS NOT NULL AND rut NOT IN ('22222222', '0', '00000000', '11111111', '')
    GROUP BY rut
),
r AS (SELECT row_number() OVER (ORDER BY n_devices DESC, rut) AS rank, rut, n_devices FROM o)
SELECT rank, rut, n_devices FROM r WHERE rank <= 20
"""

FILTER_BY_ROLE_SQL = "SELECT * FROM usuario WHERE id_tipo_us IN (1, 2, 3, 4, 5, 6)"

FILTER_PLACEHOLDER_OWNER_SQL = """
SELECT * FROM dispositivo_usuario WHERE rut IN ('22222222', '0', '00000000', '')
"""

CLASSIFY_STATE_SQL = """
SELECT id, nombre,
       CASE WHEN split_part(nombre, ' ', 1) IN ('desactivado', 'Desactivado') THEN 'DESHABILIDATO'
            ELSE 'HABILITADO' END AS class
FROM estado
"""

INTERFACE_KIND_SQL = """
WITH c AS (SELECT id_tipo_int, count(*) AS n_macs FROM macs GROUP BY id_tipo_int)
SELECT c.id_tipo_int, upper(coalesce(split_part(t.nom_tipo_int, ' ', 1), '')) AS kind, c.n_macs
FROM c LEFT JOIN tipo_interfaz t ON t.id_tipo_int = c.id_tipo_int
"""

# Numbering of distinct upper-cased labels of a legacy dimension ``{0}``.
_NUMBERED = """(SELECT label, row_number() OVER (ORDER BY min_id) AS new_id, first_label FROM (
    SELECT upper(nombre) AS label, min(id) AS min_id, arg_min(nombre, id) AS first_label
    FROM {0} GROUP BY upper(nombre)))"""

_ROLE_LABEL = """CASE id_tipo_us WHEN 1 THEN 'ALUMNO' WHEN 2 THEN 'DOCENTE' WHEN 3 THEN 'ADMINISTRATIVO'
    WHEN 4 THEN 'VISITA' WHEN 5 THEN 'TRANSICION' WHEN 6 THEN 'ALUMNO INTERCAMBIO' END"""

DECODE_ROLE_SQL = f"""
WITH u AS (SELECT id_tipo_us, {_ROLE_LABEL} AS role_label, count(*) AS n_rows FROM usuario GROUP BY id_tipo_us)
SELECT u.id_tipo_us, u.role_label, n.new_id AS new_role_id, u.n_rows
FROM u LEFT JOIN {_NUMBERED.format('tipo_usuario')} n ON n.label = u.role_label
"""

_FIELD = r"coalesce(regexp_replace(CAST({0} AS VARCHAR), '[\r\n]', '', 'g'), 'None')"

FORMAT_RECORD_SQL = "SELECT " + " || ';' || ".join(
    _FIELD.format(c) for c in ["rut", "nom1", "nom2", "apep", "apem", "fecha_ini", "fecha_fin", "id_tipo_us"]
) + " AS record FROM usuario"

DIMENSION_CROSSWALK_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, x.id AS legacy_id, n.new_id FROM {d} x "
    f"JOIN {_NUMBERED.format(d)} n ON n.label = upper(x.nombre)"
    for d in ["estado", "marca", "tipo_dispositivo"]
)

_CLASS = """CASE WHEN split_part({0}, ' ', 1) IN ('desactivado', 'Desactivado') THEN 'DESHABILIDATO'
    ELSE 'HABILITADO' END"""

USER_STATE_LOOKUP_SQL = f"""
WITH n AS {_NUMBERED.format('estado')},
per_class AS (SELECT {_CLASS.format('first_label')} AS class, min(new_id) AS user_state_id FROM n GROUP BY 1)
SELECT e.id AS legacy_id, {_CLASS.format('e.nombre')} AS class, p.user_state_id
FROM estado e LEFT JOIN per_class p ON p.class = {_CLASS.format('e.nombre')}
"""

LOAD_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, new_id AS id, label, "
    + (f"{_CLASS.format('first_label')}" if s == "estado" else "CAST(NULL AS VARCHAR)")
    + f" AS nombre FROM {_NUMBERED.format(s)}"
    for t, s in dims.TARGET_DIMENSIONS.items()
)

MACS_NOT_IN_FEED_SQL = f"""
WITH {FEED_ACCEPTED_CTE}
SELECT m.* FROM macs m WHERE m.mac IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feed_mac f WHERE f.mac = m.mac)
"""


def _legacy_dims(snap) -> dict[str, DataFrame]:
    return {name: getattr(snap, name) for name in dims.LEGACY_DIMENSIONS}


def canonical_rut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct legacy RUT text with the integer the target stores."""
    snap = open_snapshot(spark, data_dir)
    return quality.canonical_ruts(snap.usuario, snap.dispositivo_usuario)


def mac_canonical_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical lower-case colon form of each registered MAC text."""
    return quality.mac_canonical_forms(open_snapshot(spark, data_dir).macs)


def feed_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered MACs the feed misses only by case, separators or spaces."""
    snap = open_snapshot(spark, data_dir)
    return quality.near_matches(snap.macs, feed_ops.feed_macs(snap.feed_line))


def shared_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serials registered to more than one owner."""
    return quality.shared_serials(open_snapshot(spark, data_dir).dispositivo_usuario)


def devices_without_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose owner matches no legacy user."""
    snap = open_snapshot(spark, data_dir)
    return quality.devices_without_owner(snap.dispositivo_usuario, snap.usuario)


def orphan_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACs whose serial matches no legacy device."""
    snap = open_snapshot(spark, data_dir)
    return quality.orphan_macs(snap.macs, snap.dispositivo_usuario)


def duplicate_mac_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACs registered on more than one serial."""
    return quality.duplicate_mac_registrations(open_snapshot(spark, data_dir).macs)


def invalid_enrolment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows with a missing or inverted validity period."""
    return quality.invalid_enrolment_periods(open_snapshot(spark, data_dir).usuario)


def unknown_dimension_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows pointing at unknown state, brand or type ids; the device
    rows concerned are written to a quarantine folder."""
    snap = open_snapshot(spark, data_dir)
    flagged = quality.devices_with_unknown_references(snap.dispositivo_usuario, _legacy_dims(snap))
    return quality.unknown_dimension_references(RunFolder(spark, "unknown-references").write_parquet(flagged, "quarantine"))


def label_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension labels shared by several ids once upper-cased."""
    return dims.label_case_collisions(_legacy_dims(open_snapshot(spark, data_dir)))


def top_device_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty owners with the most distinct serials."""
    return quality.top_device_owners(open_snapshot(spark, data_dir).dispositivo_usuario)


def filter_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy users whose role migrates (1 to 6)."""
    return quality.filter_by_role(open_snapshot(spark, data_dir).usuario)


def filter_placeholder_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy devices of a placeholder owner."""
    return quality.filter_placeholder_owner(open_snapshot(spark, data_dir).dispositivo_usuario)


def classify_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled or disabled class of each legacy device state."""
    estado = open_snapshot(spark, data_dir).estado
    return estado.select("id", "nombre", state_class(F.col("nombre")).alias("class"))


def interface_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interface kind and MAC count per interface id used by registered MACs."""
    snap = open_snapshot(spark, data_dir)
    counts = snap.macs.groupBy("id_tipo_int").agg(F.count("*").alias("n_macs"))
    types = snap.tipo_interfaz
    return counts.join(types, "id_tipo_int", "left").select(
        "id_tipo_int", kind_of(F.col("nom_tipo_int")).alias("kind"), "n_macs"
    )


def decode_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed label and new role id of each legacy role id."""
    snap = open_snapshot(spark, data_dir)
    return dims.decode_role(snap.usuario, snap.tipo_usuario)


def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each legacy user row as one ';'-separated line."""
    return quality.format_records(open_snapshot(spark, data_dir).usuario)


def dimension_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy state, brand and device type ids mapped to new ids."""
    snap = open_snapshot(spark, data_dir)
    parts = [
        dims.crosswalk(getattr(snap, name)).select(F.lit(name).alias("dimension"), "legacy_id", "new_id")
        for name in ("estado", "marca", "tipo_dispositivo")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def user_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """User state id derived from each legacy device state."""
    return dims.user_state_lookup(open_snapshot(spark, data_dir).estado)


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five target dimension tables, loaded into a fresh target store."""
    return load_dimensions_into(spark, data_dir, RunFolder(spark, "dimensions").path("target"))


def load_dimensions_into(spark: SparkSession, data_dir: str, target_root: str) -> DataFrame:
    """Add the legacy labels that the dimension tables of the target store at
    ``target_root`` lack (all of them for a new store) and return the five
    tables as (table_name, id, label, nombre)."""
    from regshift.sources.target_store import TargetStore

    snap = open_snapshot(spark, data_dir)
    return TargetStore(spark, target_root).extend_dimensions(_legacy_dims(snap))


def macs_not_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered MAC rows that no feed line lists."""
    snap = open_snapshot(spark, data_dir)
    return quality.macs_not_in_feed(snap.macs, feed_ops.feed_macs(snap.feed_line))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of distinct registered MACs that the feed lists."""
    snap = open_snapshot(spark, data_dir)
    return quality.approx_feed_coverage(snap.macs, feed_ops.feed_macs(snap.feed_line))


# Reachability over the star edges; it lists every reachable pair, so it
# only suits snapshots with small clusters (the job itself does not).
PERSON_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE owners AS (
    SELECT DISTINCT serial, TRY_CAST(t AS BIGINT) AS person
    FROM (SELECT serial, regexp_replace(rut, '^\s+|\s+$', '', 'g') AS t FROM dispositivo_usuario)
    WHERE regexp_full_match(t, '[0-9]+')
),
people AS (
    SELECT serial, person FROM owners
    WHERE person IS NOT NULL AND person NOT IN (0, 11111111, 22222222, 44444444)
),
memberships AS (
    SELECT 's' AS kind, serial AS key, person FROM people WHERE serial <> ''
    UNION
    SELECT 'm', m.mac, p.person FROM macs m JOIN people p ON p.serial = m.serial WHERE m.mac IS NOT NULL
),
anchors AS (SELECT kind, key, min(person) AS anchor FROM memberships GROUP BY kind, key),
edges AS (
    SELECT m.person AS a, x.anchor AS b FROM memberships m JOIN anchors x USING (kind, key)
    UNION SELECT x.anchor, m.person FROM memberships m JOIN anchors x USING (kind, key)
),
reach(node, label) AS (
    SELECT DISTINCT a, a FROM edges
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
),
labels AS (SELECT node, min(label) AS cluster FROM reach GROUP BY node),
sizes AS (SELECT cluster, count(*) AS size FROM labels GROUP BY cluster)
SELECT l.node AS rut, l.cluster, s.size FROM labels l JOIN sizes s USING (cluster) WHERE s.size >= 2
"""


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of people tied by shared serials or shared MACs."""
    from regshift.operators.graph import identity_clusters

    snap = open_snapshot(spark, data_dir)
    return identity_clusters(snap.dispositivo_usuario, snap.macs)


def person_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy user rows linked into persons across RUT spellings, with a
    learned name-agreement weight and the check-digit result."""
    from regshift.operators.linkage import link_records

    return link_records(open_snapshot(spark, data_dir).usuario)
