"""';'-separated text without a header, as the migration's lists and reports use.

Two flavours:

* ``write_delimited`` / ``read_delimited`` stage a table between jobs. Values
  are quoted only when they must be (a separator, quote or line break inside,
  an empty string), so ordinary rows read as plain ``a;b`` while every value,
  including leading and trailing spaces and ';', survives the round trip.
* ``write_report`` renders each row with ``format_record`` (NULL as None, ISO
  dates) for people to read; it is not meant to be parsed back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regshift.functions.records import format_record

# Marker for NULL in staged text; a NUL character never occurs in real values.
NULL_MARKER = "\u0000"


def _options(sep: str) -> dict[str, str]:
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "header": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": NULL_MARKER,
        "lineSep": "\n",
    }


def write_delimited(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists", compression: str = "none") -> str:
    """Write ``df`` as headerless delimited text (one part file per partition)."""
    df.write.mode(mode).options(**_options(sep), emptyValue='""', compression=compression).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read text written by ``write_delimited`` back with a declared schema.

    Quoted values may hold line breaks, so each part file is parsed whole
    (``multiLine``); parallelism comes from the number of part files.
    """
    return (
        spark.read.schema(schema)
        .options(**_options(sep), multiLine="true", mode="FAILFAST")
        .csv(path)
    )


def write_report(df: DataFrame, path: str, fields: list[str | Column], sep: str = ";",
                 mode: str = "errorifexists", compression: str = "none") -> str:
    """Write one rendered line per row of ``df``."""
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    df.select(format_record(*cols, sep=sep).alias("value")).write.mode(mode).text(path, compression=compression)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written report, column ``value``."""
    return spark.read.text(path)
