"""Identity clusters against a brute-force union-find over the same ties."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from regshift.operators.graph import connected_components
from regshift.plans import source
from tests.conftest import assert_same

# All ties between people, as pairs, computed by DuckDB (fine at test scale).
TIES_SQL = """
WITH p AS (
    SELECT DISTINCT serial, CAST(trim(rut) AS BIGINT) AS person FROM dispositivo_usuario
    WHERE regexp_full_match(regexp_replace(rut, '^\\s+|\\s+$', '', 'g'), '[0-9]+')
),
q AS (SELECT * FROM p WHERE person NOT IN (0, 11111111, 22222222, 44444444)),
ms AS (SELECT DISTINCT mac, serial FROM macs WHERE mac IS NOT NULL)
SELECT a.person, b.person FROM q a JOIN q b ON a.serial = b.serial WHERE a.serial <> ''
UNION
SELECT a.person, b.person FROM ms x JOIN q a ON a.serial = x.serial
JOIN ms y ON y.mac = x.mac JOIN q b ON b.serial = y.serial
"""


def brute_force(data_dir: str) -> dict[int, tuple[int, int]]:
    con = duckdb.connect()
    for t in ("dispositivo_usuario", "macs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in con.execute(TIES_SQL).fetchall():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    out = {}
    for root, people in members.items():
        if len(people) >= 2:
            for p in people:
                out[p] = (min(people), len(people))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clusters_match_union_find(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = source.person_identity_clusters(spark, data_dir)
    assert df.columns == ["rut", "cluster", "size"]
    got = {r["rut"]: (r["cluster"], r["size"]) for r in df.collect()}
    assert got == brute_force(data_dir)


def test_components_of_a_shuffled_chain_of_long_ids(spark):
    people = list(range(10**18, 10**18 + 3000))
    random.Random(3).shuffle(people)
    edges = spark.createDataFrame([*zip(people, people[1:]), (5, 5), (9, 7), (None, 7)], "src long, dst long")
    labels = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert labels == dict.fromkeys(people, 10**18) | {5: 5, 7: 7, 9: 7}
    assert connected_components(edges.limit(0)).count() == 0


def test_clusters_with_salted_hubs(spark, odd_dir):
    spark.conf.set("regshift.skew.hotRows", "5")
    spark.conf.set("regshift.skew.sampleFraction", "1.0")
    try:
        df = source.person_identity_clusters(spark, odd_dir)
        got = {r["rut"]: (r["cluster"], r["size"]) for r in df.collect()}
    finally:
        spark.conf.unset("regshift.skew.hotRows")
        spark.conf.unset("regshift.skew.sampleFraction")
    assert got == brute_force(odd_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clusters_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(source.person_identity_clusters(spark, data_dir), source.PERSON_IDENTITY_CLUSTERS_SQL,
                data_dir, ["rut", "cluster", "size"])
