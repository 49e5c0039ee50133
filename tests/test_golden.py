"""A small hand-built registry migrated end to end, with every expected
result worked out by hand from the migration rules.

All rows are made up for the test: RUTs, serials and two-character MACs.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from regshift import schemas
from regshift.operators import feed as feed_ops
from regshift.plans import migration

D = dt.date
PEOPLE = [  # rut, role, start, end
    ("11111111", 4, D(2014, 1, 1), D(2020, 1, 1)),
    ("22222222", 1, D(2014, 1, 1), D(2020, 1, 1)),
    ("00000000", 1, D(2014, 1, 1), D(2020, 1, 1)),
    ("", 1, D(2014, 1, 1), D(2020, 1, 1)),
    ("100", 1, D(2013, 3, 1), D(2015, 8, 30)),
    ("200", 1, D(2013, 3, 1), D(2014, 3, 1)),
    ("200", 1, D(2014, 3, 1), D(2015, 8, 31)),
    ("300", 2, D(2014, 3, 1), D(2020, 1, 1)),
    ("300", 3, D(2013, 3, 1), D(2020, 1, 1)),
    ("400", 5, D(2014, 1, 1), D(2020, 1, 1)),
    ("500", 6, D(2014, 1, 1), D(2020, 1, 1)),
    ("600", 7, D(2014, 1, 1), D(2020, 1, 1)),
    ("0700", 2, D(2014, 1, 1), D(2020, 1, 1)),
]
DEVICES = {  # serial: (owner, state, brand, type, macs)
    "S01": ("11111111", 1, 1, 1, ["01"]), "S02": ("22222222", 1, 2, 1, ["02"]),
    "S03": ("00000000", 1, 1, 1, ["03"]), "S04": ("", 1, 1, 1, ["04"]),
    "S05": ("100", 4, 1, 1, ["05"]), "S06": ("100", 1, 1, 1, ["61", "62", "63"]),
    "S07": ("100", 1, 1, 1, []), "S08": ("100", 1, 1, 1, ["81", "82", "83"]),
    "S09": ("200", 5, 1, 1, ["09"]), "S10": ("300", 1, 1, 1, ["0a"]),
    "S11": ("400", 1, 1, 1, []), "S12": ("600", 1, 1, 1, ["0c"]),
    "S13": ("0700", 1, 1, 1, ["0d"]),
}
INTERFACE = {"82": 2, "09": 3}
FEED_A = ["01", "02", "03", "04", "05", "61", "62", "63", "81", "82", "09", "0A", "0d"]


@pytest.fixture(scope="module")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    tables = {
        "usuario": [(r, f"N{r}", None, "A", "B", s, e, role) for r, role, s, e in PEOPLE],
        "dispositivo_usuario": [(s, o, st, b, t) for s, (o, st, b, t, _) in DEVICES.items()],
        "macs": [(m, s, INTERFACE.get(m, 1)) for s, (*_, ms) in DEVICES.items() for m in ms]
        + [("99", "S99", 1)],
        "tipo_usuario": [("Alumno", 1), ("Docente", 2), ("Administrativo", 3), ("Visita", 4),
                         ("Transicion", 5), ("Alumno Intercambio", 6), ("Externo", 7)],
        "tipo_dispositivo": [(1, "notebook"), (2, "celular")],
        "marca": [(1, "Acme"), (2, "acme"), (3, "Bolt")],
        "estado": [(1, "Activo"), (2, "Activo temporal"), (3, "Desactivado por vencimiento"),
                   (4, "desactivado otra causa"), (5, "DESACTIVADO robo")],
        "tipo_interfaz": [(1, "alambrica ethernet"), (2, "Inalambrica wifi")],
        "feed_line": [("a.csv", i + 1, f"{m},pc-{m}") for i, m in enumerate(FEED_A)]
        + [("b.csv", 1, "05,renamed"), ("b.csv", 2, "ff,unknown")],
        "target_macs": [(1, "ALAMBRICA", "01", 1)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def run(spark, golden_dir):
    m = migration.Migration(spark, golden_dir)
    m.run()
    return m


def _pairs(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_feed_split(spark, golden_dir):
    lines = spark.read.parquet(f"{golden_dir}/feed_line.parquet")
    allow = feed_ops.last_wins(lines)
    split = {r["mac"]: (r["hostname"], r["known"]) for r in
             feed_ops.split_known(allow, spark.read.parquet(f"{golden_dir}/target_macs.parquet")).collect()}
    assert len(split) == 14 and split["05"][0] == "renamed"
    assert [m for m, (_, known) in split.items() if known] == ["01"]


def test_final_users_and_states(run):
    users = run.target("usuario")
    assert _pairs(users, "id", "rut") == [(1, -1), (2, 100), (4, 200), (7, 300), (8, 700), (9, 300),
                                         (10, 11111111)]
    states = dict(_pairs(users, "id", "idestadousuario"))
    assert states[2] == 3 and all(v == 1 for k, v in states.items() if k != 2)


def test_rejected_users(run):
    audit = run.out("users", "rejected_users")
    assert _pairs(audit.where("reason = 'no_equipment'"), "rut") == [("400",), ("500",)]
    assert _pairs(audit.where("reason = 'placeholder'"), "rut") == [("22222222",), ("44444444",)]
    assert _pairs(audit.where("reason = 'duplicate'"), "rut", "fecha_ini") == [("200", D(2013, 3, 1))]


def test_devices_and_links_before_reconciliation(run):
    equipo = run.out("devices", "equipo")
    assert equipo.count() == 11
    ids = dict(_pairs(equipo, "nombreequipo", "id"))
    links = dict(_pairs(run.out("devices", "usuariosequipos"), "idequipo", "idusuario"))
    assert {links[ids[s]] for s in ("S01", "S02", "S03", "S04")} == {10}
    assert links[ids["S10"]] == 7
    assert dict(_pairs(equipo, "nombreequipo", "idmarca"))["S02"] == 1
    assert run.out("macs", "macs").count() == 14


def test_reconciliation(run):
    assert _pairs(run.out("reconcile", "removed_unlisted"), "mac") == [("0a",), ("83",)]
    equipo = dict(_pairs(run.out("devices", "equipo"), "id", "nombreequipo"))
    conflicting = [equipo[r[0]] for r in run.out("reconcile", "conflicting").collect()]
    assert conflicting == ["S06"]
    assert run.out("reconcile", "conflict_report").count() == 3


def test_statistics(run):
    stats = {(r["section"], r["label"]): r["n"] for r in run.out("reports", "statistics").collect()}
    assert stats[("totals", "users")] == 7 and stats[("totals", "devices")] == 10
    assert stats[("totals", "macs")] == 9
    assert {k[1]: v for k, v in stats.items() if k[0] == "users_by_role"} == {"1": 3, "2": 2, "3": 1, "4": 1}
    assert {k[1]: v for k, v in stats.items() if k[0] == "devices_by_role"} == {"1": 4, "2": 2, "4": 4}
    assert {k[1]: v for k, v in stats.items() if k[0] == "macs_by_interface"} == {
        "ALAMBRICA": 7, "INALAMBRICA": 1, "": 1}
    assert _pairs(run.out("reports", "expired_users"), "id") == [(2,)]
    assert _pairs(run.out("reports", "users_over_limit"), "id", "cantidad") == [(2, 3), (10, 4)]


def test_unlisted_owners(run):
    owners = run.out("unlisted", "unlisted_owners")
    assert _pairs(owners, "mac", "rut", "id_tipo_us") == [("0a", "300", 2), ("0c", "600", 7), ("83", "100", 1)]
