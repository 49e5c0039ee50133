"""Rendering of rows as ';'-separated report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "None"


def field_text(value: Column) -> Column:
    """A value as report text: ISO dates, decimal integers, NULL as None,
    carriage returns and line feeds removed."""
    return F.coalesce(F.regexp_replace(value.cast("string"), "[\r\n]", ""), F.lit(NULL_TEXT))


def format_record(*values: Column, sep: str = ";") -> Column:
    """One report line; it always has one field per value."""
    return F.concat_ws(sep, *[field_text(v) for v in values])
