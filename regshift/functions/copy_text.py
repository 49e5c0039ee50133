"""Rows as data lines of PostgreSQL's COPY text format, and back.

Tabs part the fields and ``\\N`` is NULL. Backslashes, tabs and line breaks inside
a value are written as a backslash and a letter, so a row is always one line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_FIELD = "\\N"
#: The letter that stands for each character after a backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r", "\b": "b", "\f": "f", "\v": "v"}


def copy_field(value: Column) -> Column:
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for char, letter in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + letter))
    return F.coalesce(text, F.lit(NULL_FIELD))


def copy_line(*values: Column) -> Column:
    """One data line; integers in decimal, dates as yyyy-mm-dd."""
    return F.concat_ws("\t", *(copy_field(v) for v in values))


def _plain(field: Column) -> Column:
    # An escaped backslash parts the field into pieces in which every other backslash starts an escape.
    def restore(piece: Column) -> Column:
        for char, letter in ESCAPES.items():
            piece = F.replace(piece, F.lit("\\" + letter), F.lit(char))
        return piece

    return F.when(field != NULL_FIELD, F.array_join(F.transform(F.split(field, r"\\\\"), restore), "\\"))


def copy_fields(line: Column) -> Column:
    """The fields of a data line as an array of texts, NULL where the value was."""
    return F.transform(F.split(line, "\t"), _plain)
