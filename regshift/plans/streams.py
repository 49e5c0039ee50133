"""Streaming jobs over a snapshot folder: the snapshot's table is read as a
stream (all files that have arrived are one micro-batch) until all rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regshift.operators import feed as feed_ops
from regshift.plans.common import RunFolder, open_snapshot
from regshift.plans.feed import FEED_ACCEPTED_CTE
from regshift.session import saved
from regshift.sources.tables import table_path
from regshift.streaming.allowlist import run_allowlist_stream
from regshift.streaming.registrations import run_registration_check

FEED_ALLOWLIST_STREAM_SQL = f"""
WITH {FEED_ACCEPTED_CTE}
SELECT mac,
       arg_max(hostname, file_name || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS hostname,
       count(*) AS n_lines
FROM feed_ok GROUP BY mac
"""

MAC_REGISTRATION_STREAM_CHECK_SQL = f"""
WITH {FEED_ACCEPTED_CTE}
SELECT mac, count(*) AS n_rows, count(DISTINCT serial) AS n_serials FROM macs m
WHERE mac IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feed_mac f WHERE f.mac = m.mac)
GROUP BY mac
"""


def feed_allowlist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-MAC allow-list with line counts, kept by a streaming query
    over the feed lines; rejected lines are quarantined."""
    open_snapshot(spark, data_dir)
    run = RunFolder(spark, "allowlist-stream")
    return run_allowlist_stream(spark, table_path(data_dir, "feed_line"), run.root)


def mac_registration_stream_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered MACs the allow-list lacks, counted by a streaming query
    over the registrations."""
    snap = open_snapshot(spark, data_dir)
    run = RunFolder(spark, "registration-stream")
    return run_registration_check(spark, table_path(data_dir, "macs"), saved(feed_ops.feed_macs(snap.feed_line)), run.root)
