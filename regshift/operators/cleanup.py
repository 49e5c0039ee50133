"""Clean-up of target users: placeholders, duplicate loads and survivorship.

Per-person work never sorts a whole person's rows in one task: duplicate
groups are counted map-side, and the "k earliest rows" of a person are cut
with a window whose row limit is a literal bound, which Spark applies
inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regshift.functions.rut import PLACEHOLDER_TARGET_RUTS
from regshift.operators.ordering import descending, top_one
from regshift.session import saved

USER_COLUMNS = ["id", "rut", "idtipousuario", "idestadousuario", "fechainicio", "fechatermino"]
# Cut-off date of the enrolment period: users ending strictly before it are expired.
DEFAULT_CUTOFF = dt.date(2015, 8, 31)
# Role ids that win survivorship, best first (administrative, then teaching).
SURVIVOR_ROLE_PRIORITY = (3, 2)


def split_placeholders(users: DataFrame, placeholders=PLACEHOLDER_TARGET_RUTS) -> tuple[DataFrame, DataFrame]:
    """(kept, removed) users by placeholder RUT."""
    is_placeholder = F.coalesce(F.col("rut").isin(*placeholders), F.lit(False))
    return users.where(~is_placeholder), users.where(is_placeholder)


def duplicate_groups(users: DataFrame) -> DataFrame:
    """(rut, idtipousuario, n) for role groups holding more than one row."""
    return (
        users.groupBy("rut", "idtipousuario").agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )


def earliest_duplicates(users: DataFrame) -> DataFrame:
    """Rows removed because their person was loaded more than once.

    For a RUT with k duplicate role groups, its k rows with the smallest ids,
    across all its roles, are removed. Placeholders must be removed first.
    """
    k_per_rut = saved(duplicate_groups(users).groupBy("rut").agg(F.count("*").alias("_k")))
    bound_row = k_per_rut.agg(F.max("_k")).first()
    bound = int(bound_row[0]) if bound_row and bound_row[0] is not None else 0
    if bound == 0:
        return users.limit(0)
    candidates = users.join(k_per_rut.select("rut"), "rut", "left_semi")
    ranked = candidates.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("rut").orderBy("id"))
    ).where(F.col("_rn") <= F.lit(bound))
    return ranked.join(k_per_rut, "rut").where(F.col("_rn") <= F.col("_k")).select(*users.columns)


def user_cleanup(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, removed with ``reason``): placeholders first, then duplicates."""
    kept, placeholders = split_placeholders(users)
    duplicates = saved(earliest_duplicates(kept))
    removed = placeholders.withColumn("reason", F.lit("placeholder")).unionByName(
        duplicates.withColumn("reason", F.lit("duplicate"))
    )
    final = kept.join(duplicates.select("id"), "id", "left_anti").select(*users.columns)
    return final, removed


def survivors(users: DataFrame, priority=SURVIVOR_ROLE_PRIORITY) -> DataFrame:
    """One row per person: best role, then latest start date, then smallest id."""
    kept, _ = split_placeholders(users)
    rank = F.lit(len(priority))
    for i, role in reversed(list(enumerate(priority))):
        rank = F.when(F.col("idtipousuario") == role, F.lit(i)).otherwise(rank)
    return top_one(kept, ["rut"], [rank, descending("fechainicio"), "id"],
                   [c for c in users.columns if c != "rut"]).select(*users.columns)


def expired(users: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Users whose validity ended strictly before ``cutoff`` (NULL end is not expired)."""
    return users.where(F.col("fechatermino") < F.lit(cutoff))


def unreferenced(users: DataFrame, links: DataFrame) -> DataFrame:
    """Users linked to no device."""
    return users.join(links.select(F.col("idusuario").alias("id")).distinct(), "id", "left_anti")
