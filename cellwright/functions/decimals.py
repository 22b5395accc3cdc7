"""Sensor readings as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwright.functions.text import strip_ascii_space

READING_TYPE = "decimal(38,24)"

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ZERO = r"^[+-]?[0.]+([eE]|\z)"


def reading_decimal(value: Column) -> Column:
    """Text to decimal(38,24): plain or exponent notation, half-up rounding to 24 places.

    ASCII whitespace around the number is ignored. ``nan``, empty text, a comma
    decimal mark and numbers needing more than 14 integer digits give null.
    """
    body = strip_ascii_space(value)
    number = F.when(body.rlike(_ZERO), F.lit(0).cast(READING_TYPE)).otherwise(
        body.try_cast(READING_TYPE))
    return F.when(body.rlike(_NUMBER), number)
