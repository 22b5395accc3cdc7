"""Times without a zone: strict reading of texts, and differences that no clock change touches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_time(text: Column) -> Column:
    """The time that a ``yyyy-MM-dd HH:mm:ss`` text states in ASCII digits, or null if it is not exactly that."""
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def micros_between(start: Column, stop: Column) -> Column:
    """Microseconds from one timestamp_ntz to another, whatever the session's time zone."""
    return ((stop - start).cast("interval second").cast("decimal(24,6)") * 1_000_000).cast("bigint")
