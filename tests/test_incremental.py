"""Migration into a target that holds rows: an empty target, and a second run over the first one's result."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import functions as F

from regshift import schemas
from regshift.plans.common import RunFolder, open_snapshot
from regshift.plans.incremental import migrate_into
from regshift.plans.outcomes import mac_migration_outcome
from regshift.sources.delimited import read_report
from regshift.sources.target_store import TargetStore

TABLES = ("usuario", "equipo", "usuariosequipos", "macs")


def test_empty_target_then_again(spark, small_dir):
    source = open_snapshot(spark, small_dir)
    empty = {t: spark.createDataFrame([], schemas.TABLES[f"target_{t}"]) for t in (*TABLES, "dimension")}
    run = RunFolder(spark, "incremental-test")
    store = TargetStore(spark, run.path("target"))
    first = Counter(tuple(r) for r in migrate_into(source, empty, source.feed_line, store, run).collect())
    migrated = mac_migration_outcome(spark, small_dir).where("outcome = 'migrated'")
    assert first == Counter(tuple(r) for r in migrated.select("serial", "mac", F.lit(True)).collect())

    held = {t: store.read(t) for t in TABLES} | {"dimension": spark.read.parquet(run.path("dimensions"))}
    users, devices = ({tuple(r) for r in held[t].collect()} for t in ("usuario", "equipo"))
    again = RunFolder(spark, "incremental-test")
    second_store = TargetStore(spark, again.path("target"))
    second = migrate_into(source, held, source.feed_line, second_store, again)
    assert Counter(tuple(r) for r in second.collect()) == Counter({(s, m, False): n for (s, m, _), n in first.items()})
    assert {tuple(r) for r in second_store.read("usuario").collect()} == users
    assert {tuple(r) for r in second_store.read("equipo").collect()} >= devices
    assert held["dimension"].count() == spark.read.parquet(again.path("dimensions")).count()
    assert spark.read.parquet(again.path("allow_list")).where("known").count() > 0


def test_mac_rows_held_and_new(spark):
    """Unlisted, unnamed, repeated and missing MACs of both sides, and owners who migrate under another spelling."""
    def table(name, rows):
        return spark.createDataFrame(rows, schemas.TABLES[name])

    day = datetime.date(2015, 1, 1)
    source = {
        "usuario": table("usuario", [("1", *[None] * 4, day, day, 1), (" 1", *[None] * 4, day, day, 2), ("2", *[None] * 4, day, day, 9), (None, *[None] * 4, day, day, 1)]),
        "dispositivo_usuario": table("dispositivo_usuario", [("a", "1", 1, 1, 1), ("a", "1", 1, 1, 1), ("b", " 1", None, 1, 1), ("c", "2", 1, 1, 1), ("d", None, 1, 1, 1), ("e", "1", 7, 1, 1), ("full", "1", 1, 1, 1)]),
        "macs": table("macs", [("m1", "a", 1), ("m1", "a", 1), ("gone", "a", 1), (None, "a", 1), ("m1", "b", None), ("m1", "c", 1), ("m1", "d", 1), ("m1", "e", 1), ("m1", None, 1),
                               ("m1", "full", 1), ("m2", "full", 1), ("m3", "full", 1)]),
        "tipo_usuario": table("tipo_usuario", [("Alumno", 1)]), "tipo_interfaz": table("tipo_interfaz", [(1, "Wifi")]),
        **{t: table(t, [(1, "x")]) for t in ("tipo_dispositivo", "marca", "estado")},
    }
    target = {
        "usuario": table("target_usuario", []), "usuariosequipos": table("target_usuariosequipos", []), "dimension": table("target_dimension", []),
        "equipo": table("target_equipo", [(5, "b", None, None, None), (6, None, None, None, None)]),
        "macs": table("target_macs", [(1, "W", "m2", 5), (2, "W", "gone", 5), (3, "W", None, 5), (4, "W", "m2", 6), (5, "W", "gone", 6)]),
    }
    lines = table("feed_line", [("f", 1, "m1,x"), ("f", 2, "m2,y"), ("f", 3, "m3,z"), ("f", 4, "gone")])
    run = RunFolder(spark, "incremental-test")
    store = TargetStore(spark, run.path("target"))
    found = migrate_into(source, target, lines, store, run)
    assert Counter(tuple(r) for r in found.collect()) == Counter({("a", "m1", True): 2, ("b", "m2", False): 1, ("b", "m1", True): 1})
    assert Counter(r.mac for r in store.read("macs").collect()) == Counter(m1=3, m2=2)
    assert Counter(r.value.split(";")[1] for r in read_report(spark, run.path("removed_macs")).collect()) == Counter({"gone": 2, "None": 1})
    # MACs that the allow-list lacks take no part in the joins with devices.
    assert Counter(r.mac for r in spark.read.parquet(run.path("listed_source_macs")).collect()) == Counter(m1=8, m2=1, m3=1)
