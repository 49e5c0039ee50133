"""Allow-list ("feed") reconciliation.

The feed is every line of every allow-list file; line order is file name,
then line number. All per-MAC results aggregate map-side first, so a MAC
listed millions of times never reaches one task as raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.functions.feed import first_field, has_comma, second_field, strip_one_cr


def line_position():
    """Sort key of a line: file name, then line number."""
    return F.struct("file_name", "line_no")


def parse_feed(lines: DataFrame) -> DataFrame:
    """One row per feed line: file_name, line_no, mac, hostname, rejected.

    A line without a comma is rejected and gets NULL mac and hostname.
    """
    line = F.col("line")
    ok = has_comma(line)
    return lines.select(
        "file_name",
        "line_no",
        F.when(ok, first_field(line)).alias("mac"),
        F.when(ok, second_field(strip_one_cr(line))).alias("hostname"),
        (~ok).alias("rejected"),
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines only: file_name, line_no, mac, hostname."""
    return parse_feed(lines).where(~F.col("rejected")).drop("rejected")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of lines that cannot be parsed, with their file and line number."""
    return lines.where(~has_comma(F.col("line")))


def feed_macs(lines: DataFrame) -> DataFrame:
    """Distinct MAC texts (field 1, exact) of accepted lines: column ``mac``."""
    return accepted_lines(lines).select("mac").distinct()


def last_wins(lines: DataFrame) -> DataFrame:
    """One row per MAC with the hostname of its last accepted line."""
    return (
        accepted_lines(lines)
        .groupBy("mac")
        .agg(F.max_by("hostname", line_position()).alias("hostname"))
    )


def split_known(allow_list: DataFrame, target_macs: DataFrame) -> DataFrame:
    """Per-MAC allow-list with ``known``: whether the target already holds the MAC."""
    held = target_macs.select("mac").distinct().withColumn("known", F.lit(True))
    return (
        allow_list.join(held, "mac", "left")
        .select("mac", "hostname", F.coalesce("known", F.lit(False)).alias("known"))
    )


def hostname_conflicts(lines: DataFrame) -> DataFrame:
    """MACs listed with at least two distinct hostnames."""
    per_name = (
        accepted_lines(lines)
        .groupBy("mac", "hostname")
        .agg(F.min(line_position()).alias("first_pos"), F.max(line_position()).alias("last_pos"))
    )
    return (
        per_name.groupBy("mac")
        .agg(
            F.count("*").alias("n_hostnames"),
            F.min_by("hostname", "first_pos").alias("first_hostname"),
            F.max_by("hostname", "last_pos").alias("last_hostname"),
        )
        .where(F.col("n_hostnames") >= 2)
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, accepted, rejected and distinct accepted MACs."""
    parsed = parse_feed(lines)
    per_mac = parsed.groupBy("file_name", "rejected", "mac").agg(F.count("*").alias("n"))
    return per_mac.groupBy("file_name").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(~F.col("rejected"), F.col("n"))), F.lit(0)).alias("accepted"),
        F.coalesce(F.sum(F.when(F.col("rejected"), F.col("n"))), F.lit(0)).alias("rejected"),
        F.count(F.when(~F.col("rejected"), F.lit(1))).alias("distinct_macs"),
    ).select(
        "file_name",
        F.col("lines").cast("long"),
        F.col("accepted").cast("long"),
        F.col("rejected").cast("long"),
        F.col("distinct_macs").cast("long"),
    )


def mac_history(lines: DataFrame) -> DataFrame:
    """Per MAC: first and last listing file, number of files and of lines."""
    per_file = accepted_lines(lines).groupBy("mac", "file_name").agg(F.count("*").alias("n"))
    return per_file.groupBy("mac").agg(
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.count("*").alias("n_files"),
        F.sum("n").cast("long").alias("n_lines"),
    )


def approx_distinct_macs_per_file(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per file, a HyperLogLog++ estimate of its distinct accepted MACs."""
    parsed = parse_feed(lines)
    return parsed.groupBy("file_name").agg(
        F.approx_count_distinct(F.when(~F.col("rejected"), F.col("mac")), rsd)
        .cast("double").alias("distinct_macs")
    )
