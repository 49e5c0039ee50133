"""Canonical MAC address form: six lower-case hex pairs joined by ':'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regshift.functions.rut import trim_space

# Accepted spellings: 12 bare hex digits, or six pairs all joined by ':' or all by '-'.
MAC_PATTERN = (
    "^([0-9A-Fa-f]{12}"
    "|[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}"
    "|[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5})$"
)


def canonical_mac(text: Column) -> Column:
    """Canonical form of a MAC text, NULL when it is not a MAC."""
    t = trim_space(text)
    digits = F.lower(F.regexp_replace(t, "[:-]", ""))
    paired = F.regexp_replace(digits, "(..)(?=.)", "$1:")
    return F.when(t.rlike(MAC_PATTERN), paired)
