"""Label rules for dimensions: state classes, interface kinds and roles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First words that mark a device state as disabled; case matters, so an
# all-capitals DESACTIVADO label counts as enabled.
DISABLED_FIRST_WORDS = ("desactivado", "Desactivado")
# Class names stored in the state tables (the first keeps its historic spelling).
DISABLED_CLASS = "DESHABILIDATO"
ENABLED_CLASS = "HABILITADO"
# Upper-cased state label given to users reported without equipment.
NO_EQUIPMENT_STATE_LABEL = "DESACTIVADO OTRA CAUSA"

# Fixed labels of the legacy role ids that migrate, in id order.
ROLE_LABELS = {
    1: "ALUMNO",
    2: "DOCENTE",
    3: "ADMINISTRATIVO",
    4: "VISITA",
    5: "TRANSICION",
    6: "ALUMNO INTERCAMBIO",
}
MIGRATING_ROLES = tuple(ROLE_LABELS)


def first_word(text: Column) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.substring_index(text, " ", 1)


def state_class(label: Column) -> Column:
    return (
        F.when(first_word(label).isin(*DISABLED_FIRST_WORDS), F.lit(DISABLED_CLASS))
        .otherwise(F.lit(ENABLED_CLASS))
    )


def interface_kind(type_name: Column) -> Column:
    """Upper-cased first word of an interface type name; '' when unknown."""
    return F.upper(first_word(F.coalesce(type_name, F.lit(""))))


def role_label(role_id: Column) -> Column:
    """Fixed label of a legacy role id; NULL for roles that do not migrate."""
    expr = None
    for rid, label in ROLE_LABELS.items():
        expr = (F.when if expr is None else expr.when)(role_id == rid, F.lit(label))
    return expr
