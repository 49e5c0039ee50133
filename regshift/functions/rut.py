"""Canonical national id (RUT) of the target database.

The legacy registry stores RUTs as typed text. The target stores an integer:
surrounding white space is trimmed, the empty text becomes -1, plain ASCII
digits give their value with 0 remapped to 44444444, and anything else
(dots, hyphen and check digit, letters, more than 64 bits, NULL) is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RUT values with a fixed meaning in the registry.
BLANK_RUT = -1           # stored for an empty RUT
ZERO_RUT = 44444444      # stored for a RUT of zero
CATCH_ALL_RUT = 11111111  # owner of devices whose real owner is unknown
PLACEHOLDER_TARGET_RUTS = (44444444, 22222222)  # target users removed as placeholders
# Legacy owner texts that stand for "no real owner"; matched exactly, untrimmed.
PLACEHOLDER_OWNER_TEXTS = ("22222222", "0", "00000000", "")
# Owner texts left out of owner rankings.
NON_PERSON_OWNER_TEXTS = ("22222222", "0", "00000000", "11111111", "")


def trim_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def canonical_rut(text: Column) -> Column:
    """Target RUT (bigint) for a legacy RUT text, NULL when invalid."""
    t = trim_space(text)
    value = t.try_cast("long")
    return (
        F.when(t == "", F.lit(BLANK_RUT))
        .when(t.rlike("^[0-9]+$") & value.isNotNull(),
              F.when(value == 0, F.lit(ZERO_RUT)).otherwise(value))
        .otherwise(F.lit(None).cast("long"))
    )


def is_placeholder_owner(text: Column) -> Column:
    """True for the exact owner texts that mean "no real owner" (NULL is not one)."""
    return F.coalesce(text.isin(*PLACEHOLDER_OWNER_TEXTS), F.lit(False))
