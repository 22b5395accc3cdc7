"""Scanned rows: a row key plus one JSON object per stored cell, newline-separated.

A row is rejected as a whole when any of its lines is not a JSON object. All
work happens inside each row (array functions), so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.functions.ids import ITEM_PREFIX, USER_PREFIX, decode_id, whole_number
from cellwright.functions.json import json_object

CELL_LINE_SCHEMA = "struct<columnFamily: string, qualifier: string, value: string>"


def _valid_rows(rows: DataFrame) -> DataFrame:
    lines = F.split("text", "\n", -1)
    return (rows.withColumn("_lines", lines)
            .where(F.forall("_lines", lambda x: json_object(x).isNotNull())))


def scanned_cells(rows: DataFrame) -> DataFrame:
    """One output row per line of each valid row: position from 1, family, qualifier, value."""
    exploded = _valid_rows(rows).select("rowkey", F.posexplode("_lines").alias("_pos", "_line"))
    cell = F.from_json("_line", CELL_LINE_SCHEMA)
    return exploded.select("rowkey", (F.col("_pos") + 1).cast("int").alias("position"),
                           cell["columnFamily"].alias("family"),
                           cell["qualifier"].alias("qualifier"), cell["value"].alias("value"))


def scanned_fields(rows: DataFrame, qualifiers=("Uid", "Aid", "behavior")) -> DataFrame:
    """Per valid row, the value of the last line holding each qualifier (family ignored)."""
    valid = _valid_rows(rows).withColumn(
        "_cells", F.transform("_lines", lambda x: F.from_json(x, CELL_LINE_SCHEMA)))

    def last_value(name):
        hits = F.filter("_cells", lambda c: c["qualifier"] == name)
        return F.try_element_at(hits, F.lit(-1))["value"]

    return valid.select("rowkey", *[last_value(q).alias(q) for q in qualifiers])


def scanned_ratings(rows: DataFrame) -> DataFrame:
    """(user, item, rating) per scanned row, as the recommender reads its source table."""
    fields = scanned_fields(rows)
    return fields.select(
        "rowkey", decode_id(F.col("Uid"), USER_PREFIX).alias("user"),
        decode_id(F.col("Aid"), ITEM_PREFIX).alias("item"),
        whole_number(F.col("behavior")).alias("rating"),
    ).where(F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("rating").isNotNull())
