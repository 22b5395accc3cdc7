"""Sensor envelopes: ``{"data": {rowkey: {"family:qualifier": value}}, "filename", "tablename"}``.

Each message is accepted as an envelope with exactly one row key, or rejected
with the first failing check. Acceptance decides everything downstream: only
accepted envelopes write cells and acknowledge (filename, rowkey).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.functions.json import (all_strings, as_object_map, field, json_object, let,
                                       string_field)
from cellwright.functions.text import utf8_text

COORDINATES = ["topic", "partition", "offset"]

# Reject reasons, in the order the checks run.
REJECT_NULL = "null_value"
REJECT_UTF8 = "not_utf8"
REJECT_JSON = "bad_json"
REJECT_MISSING = "missing_field"
REJECT_ROW_COUNT = "row_count"
REJECT_CELLS = "bad_cells"
REJECT_TABLE = "bad_table"

# Destination table names: optional namespace of letters, digits and underscores
# plus a colon, then a name starting with a letter, digit or underscore and
# continuing with those, '.' or '-'.
TABLE_NAME_PATTERN = r"^([A-Za-z0-9_]+:)?[A-Za-z0-9_][A-Za-z0-9_.-]*\z"


# A family, one colon and a qualifier, which may be empty.
COLUMN_NAME_PATTERN = r"^[^:]+:[^:]*\z"


def _verdict(obj):
    """Everything decided from one parsed message, as a single struct.

    Fields: json_filename, json_tablename (string fields of any parsable message),
    data_keys, reason (JSON-level reject reason or null), rowkey, cells, columns.
    """
    def with_data(data, filename, tablename):
        rowkey = F.get(F.map_keys(data), 0)
        value = F.try_element_at(data, rowkey)

        def with_row(row):
            cells_ok = (row.isNotNull() & all_strings(row)
                        & F.forall(F.map_keys(row), lambda name: name.rlike(COLUMN_NAME_PATTERN)))
            reason = (F.when(obj.isNull(), F.lit(REJECT_JSON))
                      .when(filename.isNull() | tablename.isNull() | data.isNull(),
                            F.lit(REJECT_MISSING))
                      .when(F.size(data) != 1, F.lit(REJECT_ROW_COUNT))
                      .when(~cells_ok, F.lit(REJECT_CELLS))
                      .when(~tablename.rlike(TABLE_NAME_PATTERN), F.lit(REJECT_TABLE)))
            return F.struct(
                filename.alias("json_filename"), tablename.alias("json_tablename"),
                F.map_keys(data).alias("data_keys"), reason.alias("reason"),
                rowkey.alias("rowkey"), F.size(row).cast("int").alias("cells"),
                F.try_variant_get(value, "$", "map<string,string>").alias("columns"))

        return let(as_object_map(value), with_row)

    return let(as_object_map(field(obj, "data")), lambda data: let(
        string_field(obj, "filename"), lambda filename: let(
            string_field(obj, "tablename"), lambda tablename: with_data(data, filename, tablename))))


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Validate messages (one row each) as envelopes.

    Adds ``filename, tablename, rowkey, cells`` (column count), ``columns``
    (map of column name to string value) and ``reject_reason``; accepted rows
    have a null reason, rejected rows null envelope fields. ``json_filename`` and
    ``json_tablename`` keep the string fields of any parsable message, and
    ``data_keys`` the keys of its data object, for diagnosing rejects. The verdict
    is a generated column: filters on it stay above, so each message is parsed once,
    however many columns and filters read it.
    """
    text = utf8_text(F.col("value"))
    verdict = let(json_object(text), _verdict)
    reason = (F.when(F.col("value").isNull(), F.lit(REJECT_NULL))
              .when(text.isNull(), F.lit(REJECT_UTF8))
              .otherwise(F.col("_v.reason")))
    parsed = messages.select("*", F.explode(F.array(verdict)).alias("_v")).withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return parsed.withColumns({
        "filename": F.when(ok, F.col("_v.json_filename")),
        "tablename": F.when(ok, F.col("_v.json_tablename")),
        "rowkey": F.when(ok, F.col("_v.rowkey")),
        "cells": F.when(ok, F.col("_v.cells")),
        "columns": F.when(ok, F.col("_v.columns")),
        "json_filename": F.col("_v.json_filename"),
        "json_tablename": F.col("_v.json_tablename"),
        "data_keys": F.col("_v.data_keys"),
    }).drop("_v")


def envelope_records(messages: DataFrame) -> DataFrame:
    """Messages validated as envelopes, one row per (topic, partition, offset).

    Copies go after parsing: the shuffle carries only the columns that a query reads,
    and filters on them stay above it, so each message is parsed once. ``value`` is
    kept for rejected messages.
    """
    rejected = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    return parse_envelopes(messages).withColumn("value", rejected).dropDuplicates(COORDINATES)


def accepted(envelopes: DataFrame) -> DataFrame:
    return envelopes.where(F.col("reject_reason").isNull())


def reject_counts(envelopes: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason."""
    return (envelopes.where(F.col("reject_reason").isNotNull())
            .groupBy("topic", "reject_reason").agg(F.count(F.lit(1)).alias("messages")))


def envelope_cells(envelopes: DataFrame) -> DataFrame:
    """One row per column of each accepted envelope: family before the colon, qualifier after."""
    return (accepted(envelopes)
            .select(*COORDINATES, "publish_ts", "filename", "tablename", "rowkey",
                    F.explode("columns").alias("_name", "value"))
            .withColumns({"family": F.substring_index("_name", ":", 1),
                          "qualifier": F.substring_index("_name", ":", -1)})
            .drop("_name"))


def latest_envelope_cells(cells: DataFrame) -> DataFrame:
    """Reduce cell puts to one per cell: latest publish time, then greatest coordinates."""
    order = F.struct("publish_ts", "topic", "partition", "offset")
    return (cells.groupBy("tablename", "rowkey", "family", "qualifier")
            .agg(F.max_by(F.col("value"), order).alias("value")))


def acks(envelopes: DataFrame) -> DataFrame:
    """Distinct (filename, rowkey) acknowledged, with delivery count and first arrival.

    Envelopes without columns acknowledge too.
    """
    return (accepted(envelopes).groupBy("filename", "rowkey")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("publish_ts").alias("first_ts")))


def ack_sets(ack_rows: DataFrame) -> DataFrame:
    """Each file's acknowledged row keys, sorted."""
    return (ack_rows.groupBy("filename")
            .agg(F.sort_array(F.collect_list("rowkey")).alias("rowkeys")))


def ack_counts(ack_rows: DataFrame) -> DataFrame:
    """Distinct acknowledged row keys per file."""
    return ack_rows.groupBy("filename").agg(F.count(F.lit(1)).alias("acked"))


def approx_ack_counts(envelopes: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct acknowledged row keys per file.

    Fixed-size sketches merge map-side, so no per-key data is shuffled; repeated
    deliveries hash to the same register and do not raise the estimate.
    """
    return (accepted(envelopes).groupBy("filename")
            .agg(F.approx_count_distinct("rowkey", relative_sd).alias("acked_estimate")))


def destination_tables(envelopes: DataFrame) -> DataFrame:
    """Tables named by accepted envelopes with their envelope and column counts."""
    return (accepted(envelopes).groupBy("tablename")
            .agg(F.count(F.lit(1)).alias("envelopes"), F.sum("cells").cast("bigint").alias("cells")))


def table_cell_counts(envelopes: DataFrame) -> DataFrame:
    """Distinct cells and row keys with cells per destination table (0 when none).

    ``envelopes`` may hold copies of messages: they have the same cells.
    """
    names = accepted(envelopes).select("tablename", "rowkey", F.explode_outer(F.map_keys("columns")).alias("_name"))
    per_row = names.distinct().groupBy("tablename", "rowkey").agg(F.count("_name").alias("_cells"))
    return per_row.groupBy("tablename").agg(F.sum("_cells").alias("cells"),
                                            F.count_if(F.col("_cells") > 0).alias("rowkeys"))


def unknown_file_messages(envelopes: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted envelopes naming a file absent from the listing, per such file."""
    strays = accepted(envelopes).join(files.select("filename"), "filename", "left_anti")
    per_key = strays.groupBy("filename", "rowkey").agg(F.count(F.lit(1)).alias("_m"))
    return per_key.groupBy("filename").agg(F.sum("_m").alias("messages"),
                                           F.count(F.lit(1)).alias("rowkeys"))


def unsafe_table_names(envelopes: DataFrame) -> DataFrame:
    """Table names that failed the name check, with message count and first arrival."""
    return (envelopes.where(F.col("reject_reason") == REJECT_TABLE)
            .groupBy(F.col("json_tablename").alias("tablename"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("publish_ts").alias("first_ts")))
