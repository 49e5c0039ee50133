"""Operators on pages and embeddings."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from regshift.llm import main_text, neighbours, warc
from regshift.session import fresh_folder


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain text", "plain text"), ("<p>a<p>b", "a\nb"), ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    ("<p>open <b>bold</p><p>next</p><script>if(a<b){'</p>'}</script>", "open bold\nnext"),
    ("<article><header><h1>T</h1></header><p>x&nbsp;&amp; y<br>z</p><section class='comments'><p>long, long, long</p></section></article><aside>no</aside>", "T\nx & y z"),
    ("<header class='site-header'><h1>Site</h1></header><nav><a href=x>Home</a></nav><div class=content><h1>Title</h1><p>First, with text, and more.</p>"
     "<div class=ad>Buy!</div><ul><li>a<li>b</ul><form>Name <input></form></div><div class=sidebar><p>Other, stuff, with, many, commas.</p></div>"
     "<div id=comments><p>I, think, this, is, a, comment.</p></div><div class='cookie-notice'>We use cookies, ok?</div><footer>c</footer>",
     "Title\nFirst, with text, and more.\na\nb"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<body><form id=form1><input type=hidden><div><h1>T</h1><p>One, two, three.</p><label>Name</label><select><option>x</select></div></form>", "T\nOne, two, three."),
    ("<form><div><p>One, two, three.</p><p>Four, five.</p></div></form><form><p>Your name</p></form>", "One, two, three.\nFour, five."),
    ("<main><article><p>One, two, three.</p></article><article><p>Four, five, six.</p></article></main>", "One, two, three.\nFour, five, six."),
    ("<article><p>Outer.</p><article><p>In, this, part, are, many, commas.</p></article><p>End.</p></article>", "Outer.\nIn, this, part, are, many, commas.\nEnd."),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.fixture(scope="module")
def pages(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/1", long), (2, "http://a/ 2", long), (3, None, long), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"),
            (8, "u", "WARC/1.1\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40), (9, "u", "x" * 300_000), (10, "u", "y" * 1000), (10, "u", "y" * 1000)]
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], "page_id long, url string, html string, payload string, size int")


def test_archives_round_trip_and_store_payloads_once(spark, pages):
    first, second = fresh_folder(spark, "test-captures"), fresh_folder(spark, "test-archives")
    warc.write_captures(pages, first)
    read = sorted((r.page_id, r.payload) for r in warc.read_records(spark, first).collect())
    assert read == sorted((r.page_id, r.html or "") for r in pages.collect())
    warc.deduplicate(spark, first, second)
    got = sorted((r.page_id, r.record_type, r.refers_to or 0, r.payload_bytes, r.payload_digest) for r in warc.read_records(spark, second).collect())
    want = []
    for row in pages.collect():
        data = (row.html or "").encode()
        want.append((row.page_id, *(("revisit", 3) if row.page_id in (1, 2) else ("response", 0)), len(data), hashlib.sha1(data).hexdigest()))
    assert got == sorted(want)


def test_archives_that_hold_revisits_keep_every_payload(spark):
    first, second, third = (fresh_folder(spark, f"test-{name}") for name in ("captures", "archives", "archives"))
    large, small = "a" * 2000, "b" * 20
    rows = [(1, "response", large, None), (2, "revisit", large, 1), (3, "response", small, None), (4, "revisit", small, 3), (5, "response", "c" * 2000, None),
            (6, "response", "c" * 2000, None), (7, "revisit", "c" * 2000, 5), (8, "revisit", "d" * 2000, 99)]
    table = spark.createDataFrame(rows, "page_id long, kind string, html string, original long")
    payload = F.when(F.col("kind") == "response", F.col("html"))
    warc._write(warc._record(F.col("kind"), F.col("page_id"), F.lit("u"), F.lit("1970-01-01T00:00:00Z"), F.sha1("html"), F.octet_length("html"), payload, F.col("original")), table, first)
    want = [(1, "response", None, large), (2, "revisit", 1, None), (3, "response", None, small), (4, "revisit", 3, None), (5, "revisit", 6, None),
            (6, "response", None, "c" * 2000), (7, "revisit", 6, None), (8, "revisit", 99, None)]
    for source, target in ((first, second), (second, third)):
        warc.deduplicate(spark, source, target)
        got = warc.read_records(spark, target).orderBy("page_id").collect()
        assert [(r.page_id, r.record_type, r.refers_to, r.payload) for r in got] == want


def test_pages_captured_several_times_keep_every_payload(spark):
    first, second = fresh_folder(spark, "test-captures"), fresh_folder(spark, "test-archives")
    captures = [(5, "a" * 2000), (9, "a" * 2000), (5, "b" * 2000), (7, "b" * 2000), (7, "c" * 2000), (8, "c" * 2000)]
    warc.write_captures(spark.createDataFrame([(i, "u", html) for i, html in captures], "page_id long, url string, html string"), first)
    warc.deduplicate(spark, first, second)
    got = [(r.page_id, r.refers_to, r.payload) for r in warc.read_records(spark, second).collect()]
    assert sorted(got, key=str) == sorted([(5, 9, None), (9, None, "a" * 2000), (5, 7, None), (7, None, "b" * 2000), (7, 8, None), (8, None, "c" * 2000)], key=str)


def test_pages_without_rows(spark, pages):
    none = pages.limit(0)
    first, second = fresh_folder(spark, "test-captures"), fresh_folder(spark, "test-archives")
    warc.write_captures(none, first)
    warc.deduplicate(spark, first, second)
    assert warc.read_records(spark, second).count() == 0 == main_text.extract(none).count()
    assert main_text.extract(pages).count() == pages.count()


def exact(ids, vectors, query, k):
    scores = (vectors[query] * vectors).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def result(rows):
    out = {}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return out


def test_neighbours_of_odd_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(300, 8))
    vectors[100:200] = vectors[20]  # a third of all rows are equal
    ids = np.arange(300)
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [None] + [1.0] * 7), (1060, [float("nan")] * 8), (1080, [float("inf")] * 8), (1100, [1.0, 2.0]), (None, [1.0] * 8)]
    rows = [(int(i), v.tolist(), 3, "x") for i, v in zip(ids, vectors, strict=True)]
    table = spark.createDataFrame(rows + [(i, v, 3, "x") for i, v in odd], "vec_id long, embedding array<double>, rank int, first string")
    got = result(neighbours.search(table, F.col("id") % 20 == 0, k=7).collect())
    assert got == {q: exact(ids, vectors, q, 7) for q in range(0, 300, 20)}
    few = result(neighbours.search(table.where("vec_id < 3"), F.col("id") == 0, k=7).collect())
    assert few == {0: exact(ids[:3], vectors[:3], 0, 7)}
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0


def test_recall_of_the_forest(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(6000, 12)) + 3 * random.normal(size=(30, 12))[random.integers(0, 30, 6000)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = result(neighbours.search(table, F.col("id") % 100 == 0, k=10).collect())
    found = [len({i for i, _ in got[q]} & {i for i, _ in exact(np.arange(6000), vectors, q, 10)}) / 10 for q in range(0, 6000, 100)]
    assert np.mean(found) >= 0.9
