"""Top-1 per group without a window.

``top_one`` keeps, per group, the row that is smallest by a list of
expressions (ascending, NULLs last). It is one ``min`` over a packed struct,
so it aggregates map-side: a group holding a third of all rows is reduced
in every task before anything is shuffled, unlike ``row_number`` over a
window, which sorts each group whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(order: list[Column | str]) -> list[Column]:
    """Struct fields that sort ascending with NULLs last."""
    fields = []
    for i, item in enumerate(order):
        c = F.col(item) if isinstance(item, str) else item
        fields += [c.isNull().alias(f"_n{i}"), c.alias(f"_v{i}")]
    return fields


def top_one(df: DataFrame, by: list[str], order: list[Column | str],
            columns: list[str] | None = None) -> DataFrame:
    """One row per ``by`` group: the row smallest by ``order``.

    ``columns`` (default: all but ``by``) are returned from that row. Rows
    equal in ``order`` must be equal in ``columns`` for the result to be
    unique; callers add tie-breaking columns to ``order`` otherwise.
    """
    columns = columns or [c for c in df.columns if c not in by]
    # Columns that order the rows are packed once, as the packed rows are shuffled.
    packed = {item: f"_best._v{i}" for i, item in enumerate(order) if isinstance(item, str)}
    others = [F.struct(*rest).alias("_row")] if (rest := [c for c in columns if c not in packed]) else []
    best = F.min(F.struct(*nulls_last_key(order), *others)).alias("_best")
    return df.groupBy(*by).agg(best).select(*by, *(F.col(packed.get(c, f"_best._row.`{c}`")).alias(c) for c in columns))


def descending(c: Column | str) -> Column:
    """Sort key that orders a date column latest first (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return -F.unix_date(col)
