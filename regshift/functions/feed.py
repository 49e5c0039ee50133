"""Parsing of allow-list lines (``mac,hostname``; no header, no quoting).

A line is accepted when, after one trailing carriage return is removed, it
holds a comma. Field 1 is the MAC and field 2 the hostname; further fields
are ignored and nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_comma(text: Column) -> Column:
    return F.instr(text, ",") > 0


def first_field(text: Column) -> Column:
    return F.substring_index(text, ",", 1)


def second_field(text: Column) -> Column:
    """Text between the first and second comma ('' when the second field is empty)."""
    return F.substring_index(F.substring_index(text, ",", 2), ",", -1)
