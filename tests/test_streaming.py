"""Streaming jobs: whole-table results, and batches arriving out of line
order across a stop and a restart from the checkpoint."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from regshift.operators import feed as feed_ops
from regshift.plans import streams
from regshift.sources.tables import Snapshot
from regshift.streaming.allowlist import run_allowlist_stream
from regshift.streaming.registrations import run_registration_check
from regshift.streaming.sinks import batch_writer, latest_per_key
from tests.conftest import assert_same


def test_allowlist_stream_whole_table(spark, small_dir):
    df = streams.feed_allowlist_stream(spark, small_dir)
    assert_same(df, streams.FEED_ALLOWLIST_STREAM_SQL, small_dir, ["mac", "hostname", "n_lines"])


def test_registration_stream_whole_table(spark, odd_dir):
    df = streams.mac_registration_stream_check(spark, odd_dir)
    assert_same(df, streams.MAC_REGISTRATION_STREAM_CHECK_SQL, odd_dir, ["mac", "n_rows", "n_serials"])


def _arrive(df, folder: str, chunks: range, n: int = 6):
    """Append the given hash chunks of ``df`` as new files of ``folder``."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    for i in chunks:
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def test_allowlist_stream_resumes_without_double_counting(spark, odd_dir):
    lines = Snapshot(spark, odd_dir).feed_line
    source, root = tempfile.mkdtemp(prefix="feed-src-"), tempfile.mkdtemp(prefix="feed-run-")
    _arrive(lines, source, range(0, 3))
    run_allowlist_stream(spark, source, root, files_per_batch=1)
    _arrive(lines, source, range(3, 6))
    df = run_allowlist_stream(spark, source, root, files_per_batch=1)
    assert_same(df, streams.FEED_ALLOWLIST_STREAM_SQL, odd_dir, ["mac", "hostname", "n_lines"])
    rejected = spark.read.parquet(f"{root}/quarantine").count()
    assert rejected == feed_ops.rejected_lines(lines).count()


def test_registration_stream_resumes_without_double_counting(spark, odd_dir):
    snap = Snapshot(spark, odd_dir)
    source, root = tempfile.mkdtemp(prefix="macs-src-"), tempfile.mkdtemp(prefix="macs-run-")
    listed = feed_ops.feed_macs(snap.feed_line)
    _arrive(snap.macs, source, range(0, 2))
    run_registration_check(spark, source, listed, root, files_per_batch=1)
    _arrive(snap.macs, source, range(2, 6))
    df = run_registration_check(spark, source, listed, root, files_per_batch=2)
    assert_same(df, streams.MAC_REGISTRATION_STREAM_CHECK_SQL, odd_dir, ["mac", "n_rows", "n_serials"])


def test_replayed_batch_adds_an_attempt_and_counts_once(spark):
    folder = tempfile.mkdtemp(prefix="regshift-batches-") + "/updates"
    write = batch_writer(folder)
    # Made-up per-MAC updates; batch 1 is written twice, as after a restart.
    first = spark.createDataFrame([("aa", "h1", 1), ("bb", "h2", 2)], "mac string, hostname string, n_lines bigint")
    second = spark.createDataFrame([("aa", "h3", 3)], "mac string, hostname string, n_lines bigint")
    write(first, 0)
    write(second, 1)
    write(second, 1)
    got = {tuple(r) for r in latest_per_key(spark, folder, ["mac"], ["hostname", "n_lines"]).collect()}
    assert got == {("aa", "h3", 3), ("bb", "h2", 2)}
    assert spark.read.parquet(folder).where("batch_id = 1").select("attempt").distinct().count() == 2
