"""Dense numbering 0, 1, 2, ... in a total order without a single-task window.

Rows are numbered inside fixed ranges of the last order column and shifted by the
number of rows in all earlier ranges. A row's range depends only on its own
values, so every run, retry and copy of the plan agrees on the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 10_000
_RANGE = "_seq_range"
_LOCAL = "_seq_local"
_START = "_seq_start"


def dense_sequence(df: DataFrame, order_cols: list[str], seq_col: str = "seq",
                   start: int = 0, dedupe: bool = False, ties: tuple[str, ...] = (),
                   within: int = 0) -> DataFrame:
    """Add ``seq_col`` numbering rows densely from ``start`` in ``order_cols`` order.

    The order keys, with ``ties`` behind them, must be unique and not null, and the last
    order key a whole number such as an offset or a line number. With ``dedupe=True`` rows with equal keys are
    first reduced to one (they must be copies); the same shuffle and sort serve both steps.
    Numbers begin anew for each value of the first ``within`` order columns.
    """
    return shift_ranges(number_ranges(df, order_cols, dedupe, ties), order_cols, seq_col, start, within)


def number_ranges(df: DataFrame, order_cols: list[str], dedupe: bool = False, ties: tuple[str, ...] = ()) -> DataFrame:
    """The first half of ``dense_sequence``: rows numbered inside their ranges.

    A caller that persists them has the rows read and sorted only once. Giving the number of
    partitions keeps Spark from joining them: these rows shuffle small, but sort large.
    """
    *groups, position = order_cols
    keys = [*groups, _RANGE]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn(_RANGE, F.floor(F.col(position) / RANGE_WIDTH))
              .repartition(partitions, *keys))
    if dedupe:
        copies = Window.partitionBy(*keys, position, *ties).orderBy(position)
        ranged = ranged.withColumn(_LOCAL, F.row_number().over(copies)).where(F.col(_LOCAL) == 1)
    return ranged.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(*keys).orderBy(position, *ties)) - 1)


def shift_ranges(numbered: DataFrame, order_cols: list[str], seq_col: str = "seq", start: int = 0,
                 within: int = 0, few: bool = False) -> DataFrame:
    """The second half: each range's numbers go on after those of all earlier ranges.

    ``few`` says that the ranges, not the rows, are few enough to be sent to every task.
    """
    groups = order_cols[:-1]
    keys = [*groups, _RANGE]
    # Rows before each range: first within its group, then those of earlier groups.
    counts = numbered.groupBy(*keys).agg((F.max(_LOCAL) + 1).cast("bigint").alias("_n"))
    starts = counts.select(*keys, _rows_before(groups, _RANGE).alias("_in_group"))
    if groups:
        totals = counts.groupBy(*groups).agg(F.sum("_n").alias("_n"))
        totals = totals.select(*groups, _rows_before(groups[:within], *groups[within:]).alias("_earlier"))
        starts = starts.join(totals, groups)
    else:
        starts = starts.withColumn("_earlier", F.lit(0))
    starts = starts.select(*keys, (F.col("_in_group") + F.col("_earlier")).alias(_START))
    return (numbered.join(F.broadcast(starts) if few else starts, keys)
            .withColumn(seq_col, F.lit(start).cast("bigint") + F.col(_START) + F.col(_LOCAL))
            .drop(_RANGE, _LOCAL, _START))


def _rows_before(groups: list[str], *order: str):
    window = Window.partitionBy(*groups).orderBy(*order)
    return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
