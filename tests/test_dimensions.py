"""Incremental dimension loads: only labels a target lacks are added."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from regshift.operators import dimensions as dims
from regshift.plans import source
from regshift.sources.target_store import TargetStore
from tests.conftest import rows_of


def _brands(spark):
    # Made-up legacy brands: case and space variants, a NULL label, ids out of order.
    return spark.createDataFrame(
        [(5, "acme"), (2, "Acme"), (9, "Bolt "), (4, "BOLT"), (7, None), (1, "Zeta"), (3, "Norvex")],
        "id bigint, nombre string")


def test_missing_labels_brute_force(spark):
    legacy = _brands(spark)
    held = spark.createDataFrame([(10, "ACME"), (11, "ZETA"), (12, "OTRA")], "id bigint, label string")
    got = {r["label"]: (r["min_id"], r["first_label"]) for r in dims.missing_labels(legacy, held).collect()}
    rows = [(r["id"], r["nombre"]) for r in legacy.collect()]
    want = {}
    for i, name in sorted(rows, key=lambda r: r[0]):
        key = name.upper() if name is not None else None
        if key in {"ACME", "ZETA", "OTRA"}:
            continue
        want.setdefault(key, (i, name))
    assert got == want


def test_extend_numbers_after_largest_id(spark):
    legacy = _brands(spark)
    held = spark.createDataFrame([(10, "ACME"), (3, "ZETA")], "id bigint, label string")
    added = rows_of(dims.extend_dimension(legacy, held, with_class=False).select("id", "label"))
    # Missing labels in the order of their smallest legacy id: NORVEX (3), BOLT (4), NULL (7), BOLT  (9).
    assert added == Counter({(11, "NORVEX"): 1, (12, "BOLT"): 1, (13, None): 1, (14, "BOLT "): 1})


def test_extend_empty_target_matches_fresh_load(spark, small_dir):
    snap = source.open_snapshot(spark, small_dir)
    legacy = {name: getattr(snap, name) for name in dims.LEGACY_DIMENSIONS}
    empty = {t: spark.createDataFrame([], "id bigint, label string") for t in dims.TARGET_DIMENSIONS}
    assert rows_of(dims.extend_dimensions(legacy, empty)) == rows_of(dims.load_dimensions(legacy))


def test_load_into_existing_store_is_idempotent(spark, small_dir):
    root = tempfile.mkdtemp(prefix="regshift-dims-")
    store = TargetStore(spark, root)
    # Made-up existing target rows: one brand under a legacy label, one the legacy tables lack.
    store.append("marca", spark.createDataFrame([(50, "ACME"), (51, "SOLO EN DESTINO")],
                                                "id bigint, marca string"))
    first = rows_of(source.load_dimensions_into(spark, small_dir, root))
    second = rows_of(source.load_dimensions_into(spark, small_dir, root))
    assert first == second
    brands = {r["label"]: r["id"] for r in store.dimension_labels("marca").collect()}
    assert brands["ACME"] == 50 and brands["SOLO EN DESTINO"] == 51
    assert min(i for label, i in brands.items() if label not in ("ACME", "SOLO EN DESTINO")) == 52
    snap = source.open_snapshot(spark, small_dir)
    legacy_labels = {r[0] for r in snap.marca.select(F.upper("nombre")).distinct().collect()}
    assert set(brands) == legacy_labels | {"SOLO EN DESTINO"}


def test_crosswalk_to_fresh_target_equals_crosswalk(spark, small_dir):
    snap = source.open_snapshot(spark, small_dir)
    for name in ("estado", "marca", "tipo_dispositivo"):
        dim = getattr(snap, name)
        held = dims.target_dimension(dim, with_class=False).select("id", "label")
        assert rows_of(dims.crosswalk_to(dim, held)) == rows_of(dims.crosswalk(dim))
