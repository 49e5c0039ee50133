"""Legacy-registry jobs against their SQL statements."""

from __future__ import annotations

import pytest

from regshift.plans import source
from tests.conftest import assert_same

CASES = [
    (source.canonical_rut, source.CANONICAL_RUT_SQL, ["rut_text", "rut", "valid"]),
    (source.mac_canonical_form, source.MAC_CANONICAL_FORM_SQL, ["mac", "canonical"]),
    (source.feed_near_matches, source.FEED_NEAR_MATCHES_SQL, ["mac", "canonical", "feed_mac"]),
    (source.shared_serials, source.SHARED_SERIALS_SQL, ["serial", "n_owners", "min_rut", "max_rut"]),
    (source.devices_without_owner, source.DEVICES_WITHOUT_OWNER_SQL,
     ["serial", "rut", "id_estado", "id_marca", "id_tipo_disp"]),
    (source.orphan_macs, source.ORPHAN_MACS_SQL, ["mac", "serial", "id_tipo_int"]),
    (source.duplicate_mac_registrations, source.DUPLICATE_MAC_REGISTRATIONS_SQL,
     ["mac", "n_serials", "min_serial", "max_serial", "n_rows"]),
    (source.invalid_enrolment_periods, source.INVALID_ENROLMENT_PERIODS_SQL,
     ["rut", "id_tipo_us", "fecha_ini", "fecha_fin", "reason"]),
    (source.unknown_dimension_references, source.UNKNOWN_DIMENSION_REFERENCES_SQL,
     ["serial", "rut", "column_name", "value"]),
    (source.label_case_collisions, source.LABEL_CASE_COLLISIONS_SQL,
     ["dimension", "label", "n_ids", "min_id", "max_id"]),
    (source.top_device_owners, source.TOP_DEVICE_OWNERS_SQL, ["rank", "rut", "n_devices"]),
    (source.filter_by_role, source.FILTER_BY_ROLE_SQL,
     ["rut", "nom1", "nom2", "apep", "apem", "fecha_ini", "fecha_fin", "id_tipo_us"]),
    (source.filter_placeholder_owner, source.FILTER_PLACEHOLDER_OWNER_SQL,
     ["serial", "rut", "id_estado", "id_marca", "id_tipo_disp"]),
    (source.classify_state, source.CLASSIFY_STATE_SQL, ["id", "nombre", "class"]),
    (source.interface_kind, source.INTERFACE_KIND_SQL, ["id_tipo_int", "kind", "n_macs"]),
    (source.decode_role, source.DECODE_ROLE_SQL, ["id_tipo_us", "role_label", "new_role_id", "n_rows"]),
    (source.format_record, source.FORMAT_RECORD_SQL, ["record"]),
    (source.dimension_crosswalk, source.DIMENSION_CROSSWALK_SQL, ["dimension", "legacy_id", "new_id"]),
    (source.user_state_lookup, source.USER_STATE_LOOKUP_SQL, ["legacy_id", "class", "user_state_id"]),
    (source.load_dimensions, source.LOAD_DIMENSIONS_SQL, ["table_name", "id", "label", "nombre"]),
    (source.macs_not_in_feed, source.MACS_NOT_IN_FEED_SQL, ["mac", "serial", "id_tipo_int"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_source_job_matches_sql(spark, request, which, job, sql, columns):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, columns)


def test_canonical_rut_edge_texts(spark):
    from pyspark.sql import functions as F
    from regshift.functions.rut import canonical_rut as rule

    texts = [" 0700 ", "", "0", "00000000", "12.345.678-5", "1234567-K", "abc", None,
             "99999999999999999999", "\t42\n", "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", rule(F.col("t")).alias("r")).collect())
    assert got == {" 0700 ": 700, "": -1, "0": 44444444, "00000000": 44444444, "12.345.678-5": None,
                   "1234567-K": None, "abc": None, None: None, "99999999999999999999": None,
                   "\t42\n": 42, "7": 7}


def test_mac_canonical_spellings(spark):
    from pyspark.sql import functions as F
    from regshift.functions.mac import canonical_mac

    texts = ["AA:BB:CC:DD:EE:FF", "aa-bb-cc-dd-ee-ff", "aabbccddeeff ", "aa:bb-cc:dd:ee:ff",
             "aa:bb:cc:dd:ee", "gg:bb:cc:dd:ee:ff", " 0A1B2C3D4E5F"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", canonical_mac(F.col("t")).alias("c")).collect())
    assert got == {"AA:BB:CC:DD:EE:FF": "aa:bb:cc:dd:ee:ff", "aa-bb-cc-dd-ee-ff": "aa:bb:cc:dd:ee:ff",
                   "aabbccddeeff ": "aa:bb:cc:dd:ee:ff", "aa:bb-cc:dd:ee:ff": None,
                   "aa:bb:cc:dd:ee": None, "gg:bb:cc:dd:ee:ff": None,
                   " 0A1B2C3D4E5F": "0a:1b:2c:3d:4e:5f"}
