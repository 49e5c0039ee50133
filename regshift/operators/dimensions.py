"""Dimension conformance: legacy labels to target ids.

Labels that differ only in case map to one target row: distinct upper-cased
labels are numbered 1..n in the order of the smallest legacy id carrying
each. Dimension tables are small and fixed; their numbering uses one global
ordering, and they are broadcast only after their size is checked.

A target that already holds some labels is extended, not rebuilt: only the
labels it lacks are added, numbered after its largest id, and legacy ids are
re-keyed through the labels the target then holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regshift.functions.labels import NO_EQUIPMENT_STATE_LABEL, role_label, state_class

# Legacy dimension tables as (table, id column, label column).
LEGACY_DIMENSIONS = {
    "tipo_usuario": ("id", "nombre"),
    "tipo_dispositivo": ("id", "nombre"),
    "marca": ("id", "nombre"),
    "estado": ("id", "nombre"),
}
# Target dimension tables and the legacy table each is built from.
TARGET_DIMENSIONS = {
    "tipousuario": "tipo_usuario",
    "tipodispositivo": "tipo_dispositivo",
    "marca": "marca",
    "estadodispositivo": "estado",
    "estadousuario": "estado",
}
# Label column of each target dimension table.
LABEL_COLUMN = {
    "tipousuario": "tipo",
    "tipodispositivo": "tipo",
    "marca": "marca",
    "estadodispositivo": "descripcion",
    "estadousuario": "descripcion",
}


def conform_labels(dim: DataFrame, id_col: str = "id", label_col: str = "nombre") -> DataFrame:
    """One row per distinct upper-cased label: new_id, label, min_id and
    first_label (the original text of the smallest id)."""
    groups = dim.groupBy(F.upper(label_col).alias("label")).agg(
        F.min(id_col).alias("min_id"),
        F.min_by(label_col, id_col).alias("first_label"),
    )
    numbered = groups.withColumn("new_id", F.row_number().over(Window.orderBy("min_id")).cast("long"))
    return numbered.select("new_id", "label", "min_id", "first_label")


def crosswalk(dim: DataFrame, id_col: str = "id", label_col: str = "nombre") -> DataFrame:
    """legacy_id -> new_id through the upper-cased label."""
    conformed = conform_labels(dim, id_col, label_col)
    return dim.select(F.col(id_col).alias("legacy_id"), F.upper(label_col).alias("label")).join(
        conformed.select("label", "new_id"), "label"
    ).select("legacy_id", "new_id")


def target_dimension(dim: DataFrame, with_class: bool) -> DataFrame:
    """Target rows of one dimension: id, label, nombre (state class or NULL)."""
    conformed = conform_labels(dim)
    nombre = state_class(F.col("first_label")) if with_class else F.lit(None).cast("string")
    return conformed.select(F.col("new_id").alias("id"), "label", nombre.alias("nombre"))


def load_dimensions(legacy: dict[str, DataFrame]) -> DataFrame:
    """All five target dimensions as (table_name, id, label, nombre).

    ``legacy`` maps each legacy table name to its DataFrame.
    """
    parts = []
    for target, source in TARGET_DIMENSIONS.items():
        rows = target_dimension(legacy[source], with_class=source == "estado")
        parts.append(rows.select(F.lit(target).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_labels(dim: DataFrame, held: DataFrame, id_col: str = "id",
                   label_col: str = "nombre") -> DataFrame:
    """Upper-cased legacy labels that ``held`` (column ``label``) lacks:
    label, min_id and first_label, as ``conform_labels`` gives them."""
    have = held.select("label").where(F.col("label").isNotNull()).distinct()
    return conform_labels(dim, id_col, label_col).join(have, "label", "left_anti").select(
        "label", "min_id", "first_label")


def missing_dimension_labels(legacy: dict[str, DataFrame], held: dict[str, DataFrame]) -> DataFrame:
    """Per target dimension table, the upper-cased legacy labels it does not
    hold yet: (table_name, label, min_id, first_label). ``legacy`` maps each
    legacy table name to its rows, ``held`` each target table to its (id,
    label) rows."""
    parts = [
        missing_labels(legacy[source], held[target]).select(F.lit(target).alias("table_name"), "*")
        for target, source in TARGET_DIMENSIONS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extend_dimension(dim: DataFrame, held: DataFrame, with_class: bool) -> DataFrame:
    """Rows to append to a target dimension holding ``held`` (id, label):
    id, label, nombre for each label it lacks, numbered after its largest id
    in the order of the label's smallest legacy id."""
    top = held.agg(F.max("id")).first()[0] or 0
    numbered = missing_labels(dim, held).withColumn(
        "id", F.lit(top).cast("long") + F.row_number().over(Window.orderBy("min_id", "label")).cast("long"))
    nombre = state_class(F.col("first_label")) if with_class else F.lit(None).cast("string")
    return numbered.select("id", "label", nombre.alias("nombre"))


def extend_dimensions(legacy: dict[str, DataFrame], held: dict[str, DataFrame]) -> DataFrame:
    """Rows to append to all five target dimensions, as (table_name, id,
    label, nombre). ``held`` maps each target table to its (id, label) rows;
    an empty frame stands for an empty table."""
    parts = []
    for target, source in TARGET_DIMENSIONS.items():
        rows = extend_dimension(legacy[source], held[target], with_class=source == "estado")
        parts.append(rows.select(F.lit(target).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crosswalk_to(dim: DataFrame, target: DataFrame, id_col: str = "id",
                 label_col: str = "nombre") -> DataFrame:
    """legacy_id -> new_id through the upper-cased label and the (id, label)
    rows a target dimension holds; the smallest id wins if a label repeats."""
    ids = target.groupBy("label").agg(F.min("id").alias("new_id"))
    return dim.select(F.col(id_col).alias("legacy_id"), F.upper(label_col).alias("label")).join(
        ids, "label"
    ).select("legacy_id", "new_id")


def user_state_lookup(estado: DataFrame) -> DataFrame:
    """Per legacy state row: its class and the user state id of that class
    (the smallest new state id whose class matches)."""
    states = target_dimension(estado, with_class=True)
    per_class = states.groupBy(F.col("nombre").alias("class")).agg(F.min("id").alias("user_state_id"))
    rows = estado.select(F.col("id").alias("legacy_id"), state_class(F.col("nombre")).alias("class"))
    return rows.join(per_class, "class", "left").select(
        "legacy_id", "class", "user_state_id"
    )


def no_equipment_state_id(estado: DataFrame) -> int:
    """New id of the 'DESACTIVADO OTRA CAUSA' state, 0 when absent."""
    row = (
        conform_labels(estado)
        .where(F.col("label") == NO_EQUIPMENT_STATE_LABEL)
        .agg(F.min("new_id"))
        .first()
    )
    return int(row[0]) if row and row[0] is not None else 0


def role_numbering(tipo_usuario: DataFrame) -> DataFrame:
    """label -> new role id for the target role table."""
    return conform_labels(tipo_usuario).select("label", F.col("new_id").alias("new_role_id"))


def with_new_role(df: DataFrame, tipo_usuario: DataFrame, role_col: str = "id_tipo_us") -> DataFrame:
    """``df`` plus role_label and new_role_id of its legacy role column."""
    labelled = df.withColumn("role_label", role_label(F.col(role_col)))
    numbering = role_numbering(tipo_usuario).withColumnRenamed("label", "role_label")
    return labelled.join(numbering, "role_label", "left")


def decode_role(usuario: DataFrame, tipo_usuario: DataFrame) -> DataFrame:
    """Per distinct legacy role id: fixed label, new role id and row count."""
    counts = usuario.groupBy("id_tipo_us").agg(F.count("*").alias("n_rows"))
    return with_new_role(counts, tipo_usuario).select(
        "id_tipo_us", "role_label", "new_role_id", "n_rows"
    )


def label_case_collisions(legacy: dict[str, DataFrame]) -> DataFrame:
    """Labels that collide once upper-cased, per legacy dimension."""
    parts = []
    for name, (id_col, label_col) in LEGACY_DIMENSIONS.items():
        parts.append(legacy[name].select(
            F.lit(name).alias("dimension"), F.col(id_col).alias("id"), F.upper(label_col).alias("label")
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.groupBy("dimension", "label")
        .agg(F.count("*").alias("n_ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("n_ids") >= 2)
    )
