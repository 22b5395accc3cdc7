"""Bulk cell lines: ``rowkey,family,qualifier,value`` text loaded into a cell table.

Lines apply in load order (source, then line number); a later line for the same
cell replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.functions.text import drop_leading_bom, drop_trailing_cr

BULK_FIELDS = ("rowkey", "family", "qualifier", "value")
REJECT_FIELD_COUNT = "field_count"
REJECT_EMPTY_KEY = "empty_key"
CELL_KEY = ["rowkey", "family", "qualifier"]


def parse_bulk_lines(lines: DataFrame) -> DataFrame:
    """Split each line into its four fields, or name why it is rejected.

    One trailing CR goes, and a byte-order mark at the start of a source's first
    line; nothing else is trimmed. Every comma splits, and empty fields count.
    """
    text = drop_trailing_cr(F.col("line"))
    text = F.when(F.col("line_no") == 1, drop_leading_bom(text)).otherwise(text)
    parts = F.split(text, ",", -1)
    reason = (F.when(F.size(parts) != 4, F.lit(REJECT_FIELD_COUNT))
              .when((F.get(parts, 0) == "") | (F.get(parts, 1) == ""), F.lit(REJECT_EMPTY_KEY)))
    return (lines.withColumn("reject_reason", reason)
            .withColumns({name: F.when(F.col("reject_reason").isNull(), F.get(parts, i))
                          for i, name in enumerate(BULK_FIELDS)})
            .select("source", "line_no", *BULK_FIELDS, "reject_reason"))


def reject_counts(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reject_reason").isNotNull())
            .groupBy("source", "reject_reason").agg(F.count(F.lit(1)).alias("lines")))


def file_report(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per listed source: lines, accepted, rejected, and the cells whose value it wrote last."""
    verdicts = parsed.groupBy("source").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    cells = load_result(parsed).groupBy("source").agg(F.count("*").alias("cells"))
    return (listing.select("source", "lines").join(verdicts, "source", "left").join(cells, "source", "left")
            .fillna(0, ["accepted", "rejected", "cells"]))


def load_result(parsed: DataFrame) -> DataFrame:
    """Each cell's value from its last accepted line in load order."""
    order = F.struct("source", "line_no")
    return (parsed.where(F.col("reject_reason").isNull())
            .groupBy(*CELL_KEY)
            .agg(F.max_by(F.struct("value", "source", "line_no"), order).alias("_c"))
            .select(*CELL_KEY, "_c.value", "_c.source", "_c.line_no"))
