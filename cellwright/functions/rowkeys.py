"""Salted sensor row keys: a reading time prefixed with its own two-digit seconds.

00:01:07 on 2019-01-01 becomes ``072019-01-01 00:01:07``. The salt spreads
consecutive seconds over 60 key ranges, so key order is not time order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwright.functions.times import valid_time

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SALTED_FORMAT = "ssyyyy-MM-dd HH:mm:ss"


def salted_rowkey(ts: Column) -> Column:
    """Row key of a reading taken at ``ts``."""
    return F.date_format(ts, SALTED_FORMAT)


def rowkey_time(rowkey: Column) -> Column:
    """The reading time inside a salted key (third character on), or null if invalid."""
    return valid_time(F.substring(rowkey, 3, 1 << 30))


def salt_matches(rowkey: Column) -> Column:
    """Whether the two-character salt equals the time's seconds; null if no valid time."""
    reading_time = rowkey_time(rowkey)
    return F.when(reading_time.isNotNull(),
                  F.substring(rowkey, 1, 2) == F.date_format(reading_time, "ss"))


def salted_range(rowkey: Column, start: str, stop: str) -> Column:
    """Whether a key can hold a time from ``start`` on and before ``stop``, by key ranges only.

    One range for each of the 60 salts. Keys with any other two characters in front
    pass too, wherever they sort; there are few.
    """
    ranges = [rowkey.between(f"{salt:02d}{start}", f"{salt:02d}{stop}") for salt in range(60)]
    # "0:" is what follows "09..." in byte order, so these are the gaps between the salts.
    gaps = [rowkey < "00", *[(rowkey >= f"{tens}:") & (rowkey < f"{tens + 1}0") for tens in range(5)], rowkey >= "5:"]
    return reduce(Column.__or__, ranges + gaps)
