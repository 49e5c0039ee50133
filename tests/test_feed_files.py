"""Allow-list file scan: per-file line numbers, line endings, odd lines."""

from __future__ import annotations

import os
import tempfile

from regshift.operators import feed as feed_ops
from regshift.sources.feed_files import scan_feed_files
from regshift.streaming.feed_folder import run_feed_folder_stream


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_scan_keeps_files_apart_and_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="feed-files-")
    # Made-up allow-list files: CRLF endings, a blank line, a line without a
    # comma, a three-field line and no newline at the end of the first file.
    _write(folder, "a.csv", b"aa:01,host-a\r\n\r\nno-comma\naa:02,h2,extra\naa:03,last")
    _write(folder, "b.csv", b"aa:03,renamed\n")
    _write(folder, "notes.txt", b"ignored,line\n")
    lines = scan_feed_files(spark, folder)
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("a.csv", 1, "aa:01,host-a\r"), ("a.csv", 2, "\r"), ("a.csv", 3, "no-comma"),
        ("a.csv", 4, "aa:02,h2,extra"), ("a.csv", 5, "aa:03,last"), ("b.csv", 1, "aa:03,renamed"),
    ]
    parsed = {(r["file_name"], r["line_no"]): (r["mac"], r["hostname"], r["rejected"])
              for r in feed_ops.parse_feed(lines).collect()}
    assert parsed[("a.csv", 1)] == ("aa:01", "host-a", False)
    assert parsed[("a.csv", 2)] == (None, None, True)
    assert parsed[("a.csv", 4)] == ("aa:02", "h2", False)
    last = {r["mac"]: r["hostname"] for r in feed_ops.last_wins(lines).collect()}
    assert last["aa:03"] == "renamed"


def test_named_file_list_skips_the_glob(spark):
    folder = tempfile.mkdtemp(prefix="feed-files-")
    _write(folder, "x.txt", b"m1,h1\nm2,h2\n")
    lines = scan_feed_files(spark, [os.path.join(folder, "x.txt")])
    assert sorted((r["line_no"], r["line"]) for r in lines.collect()) == [(1, "m1,h1"), (2, "m2,h2")]


def test_large_file_split_into_blocks_keeps_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="feed-files-")
    # Made-up file large enough to be read as several splits.
    rows = [f"{i:012x},host{i}" for i in range(1, 40001)]
    _write(folder, "big.csv", ("\n".join(rows) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = scan_feed_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 4
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: line for i, line in enumerate(rows)}


def test_split_size_may_change_between_planning_and_reading(spark):
    folder = tempfile.mkdtemp(prefix="feed-files-")
    # Made-up file of many splits.
    rows = [f"{i:012x},host{i}" for i in range(20000)]
    _write(folder, "big.csv", "\n".join(rows).encode())
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        lines = scan_feed_files(spark, folder)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "70000")
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: line for i, line in enumerate(rows)}


def test_files_that_arrive_after_a_stop_are_read_once(spark):
    folder, root = tempfile.mkdtemp(prefix="feed-arriving-"), tempfile.mkdtemp(prefix="feed-run-")

    def listed() -> dict:
        found = run_feed_folder_stream(spark, folder, root, files_per_batch=1)
        return {r["mac"]: (r["hostname"], r["n_lines"]) for r in found.collect()}

    assert listed() == {}
    # Made-up allow-lists; the later file by name arrives first.
    _write(folder, "2020-02.csv", b"m1,new\r\nm2,only\nno comma\nm1,newest")
    assert listed() == {"m1": ("newest", 2), "m2": ("only", 1)}
    _write(folder, "2020-01.csv", b"m1,old\nm3,x\n")
    _write(folder, "notes.txt", b"m9,ignored\n")
    assert listed() == {"m1": ("newest", 3), "m2": ("only", 1), "m3": ("x", 1)}
    assert listed() == {"m1": ("newest", 3), "m2": ("only", 1), "m3": ("x", 1)}
