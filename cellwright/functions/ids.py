"""Whole-number parsing and the prefixed id text form (U0000001, D0000010)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_PREFIX = "U"
ITEM_PREFIX = "D"
ID_WIDTH = 7


def whole_number(col: Column) -> Column:
    """Read text as a signed 32-bit integer, or null.

    Characters up to U+0020 are ignored at either end; what remains must be an
    optional sign and ASCII digits within the int range. ``1.0``, ``1_0``,
    full-width digits and overflowing values give null.
    """
    return F.when(col.rlike(r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"), col.try_cast("int"))


def decode_id(col: Column, prefix: str) -> Column:
    """Remove every occurrence of the (case-sensitive) prefix, then read a whole number."""
    return whole_number(F.replace(col, F.lit(prefix), F.lit("")))


def encode_id(col: Column, prefix: str) -> Column:
    """Prefix plus the number zero-padded to at least seven characters, sign first.

    Longer numbers are never cut (12345678 -> U12345678); null stays null.
    """
    return F.when(col.isNotNull(), F.format_string(f"{prefix}%0{ID_WIDTH}d", col))
