"""Allow-list files read as feed lines: (file_name, line_no, line).

Every file of a folder matching a glob (or an explicit list of files) is
read as text, split on line feeds only, so a trailing carriage return stays
on its line for the parser to remove, and a file without a final newline is
never fused with the next file. Line numbers restart at 1 in every file:
a line's number is its position in its file split, plus the lines of the
same file's earlier splits, so large files are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regshift.session import saved


def scan_feed_files(spark: SparkSession, paths: str | list[str], glob: str | None = "*.csv",
                    name_from_folder: bool = False) -> DataFrame:
    """Feed lines of the files under ``paths`` (a folder, or a list of files).

    With ``name_from_folder`` the allow-list name is the folder holding each
    file (``name`` or ``key=name``), as when the lines were written by a
    partitioned text writer.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob and isinstance(paths, str):
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(reader.text(paths).select(*line_columns(name_from_folder)))


def line_columns(name_from_folder: bool = False) -> list[Column]:
    """What ``number_lines`` needs of a text source: each line, its file and where its split begins."""
    name = F.col("_metadata.file_name")
    if name_from_folder:
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
        name = F.url_decode(F.regexp_replace(folder, "^[^=]*=", ""))
    return [F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"), name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block")]


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of whole files read with ``line_columns``.

    The lines are saved with their positions first. Spark sizes splits by the cores it has at
    that moment, so a second read of the files could be split in other places.
    """
    raw = saved(lines.withColumn("_pos", F.monotonically_increasing_id()))
    splits = raw.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(splits, ["_path", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )
