"""Sensor files: one JSON line per reading row, published as envelopes.

A line is publishable when it is one JSON object whose ``data`` field is an
object with at least one key. A file's manifest is the set of first row keys of
its publishable lines: the keys the ingest must acknowledge before the file is
complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.functions.json import as_object_map, field, first_data_key, json_object, let
from cellwright.functions.text import strip_unicode

SENSOR_TABLE_PREFIX = "vib:"

LINE_BLANK = "blank"
LINE_PUBLISHABLE = "publishable"
REJECT_JSON = "bad_json"
REJECT_NO_DATA = "no_data"
REJECT_EMPTY_DATA = "empty_data"


def scan_lines(lines: DataFrame) -> DataFrame:
    """Stripped non-blank lines; a blank line is skipped and reading goes on."""
    return (lines.select("filename", "line_no", strip_unicode(F.col("line")).alias("line"))
            .where(F.col("line") != ""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its status: blank, a reject reason, or publishable with its row key.

    Status and row key come from one generated column: filters on the status stay
    above it, so each line is parsed once.
    """
    stripped = lines.select("filename", "line_no", strip_unicode(F.col("line")).alias("line"))

    def with_data(data, obj):
        status = (F.when(obj.isNull(), F.lit(REJECT_JSON))
                  .when(data.isNull(), F.lit(REJECT_NO_DATA))
                  .when(F.size(data) == 0, F.lit(REJECT_EMPTY_DATA))
                  .otherwise(F.lit(LINE_PUBLISHABLE)))
        # Only several keys need another look at the text, for their order.
        first = F.when(F.size(data) == 1, F.get(F.map_keys(data), 0)).when(F.size(data) > 1, first_data_key(F.col("line")))
        return F.struct(status.alias("status"), first.alias("rowkey"))

    verdict = let(json_object(F.col("line")),
                  lambda obj: let(as_object_map(field(obj, "data")),
                                  lambda data: with_data(data, obj)))
    blank = F.struct(F.lit(LINE_BLANK).alias("status"), F.lit(None).cast("string").alias("rowkey"))
    classified = stripped.select("*", F.explode(F.array(F.when(F.col("line") == "", blank).otherwise(verdict))).alias("_v"))
    return classified.select("filename", "line_no", "line", F.col("_v.status").alias("status"),
                             F.col("_v.rowkey").alias("rowkey"))


def listed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of files present in the listing (a semi join on the file name)."""
    return lines.join(files.select("filename"), "filename", "left_semi")


def publish_rejects(classified: DataFrame) -> DataFrame:
    return (classified.where(~F.col("status").isin(LINE_BLANK, LINE_PUBLISHABLE))
            .select("filename", "line_no", F.col("status").alias("reject_reason")))


def destination_table(filename):
    """``vib:`` plus the name of the folder holding the file."""
    folder = F.regexp_extract(filename, r"([^/]+)/[^/]*$", 1)
    return F.concat(F.lit(SENSOR_TABLE_PREFIX), folder)


def envelopes(classified: DataFrame) -> DataFrame:
    """Publishable lines as envelopes: the line's object plus filename and tablename.

    The two fields are appended to the object text, so every other field passes
    through untouched; a reader keeping the last of repeated keys sees ours.
    """
    publishable = classified.where(F.col("status") == LINE_PUBLISHABLE) \
        .withColumn("tablename", destination_table(F.col("filename")))
    body = F.expr("substring(line, 1, length(line) - 1)")
    added = F.expr("substring(to_json(struct(filename, tablename)), 2)")
    return publishable.select("filename", "line_no", "rowkey", "tablename",
                              F.concat(body, F.lit(","), added).alias("envelope"))


def manifest(classified: DataFrame) -> DataFrame:
    """Distinct (filename, rowkey) expected, with the number of lines carrying each key."""
    return (classified.where(F.col("status") == LINE_PUBLISHABLE)
            .groupBy("filename", "rowkey").agg(F.count(F.lit(1)).alias("lines")))


def manifest_counts(files: DataFrame, classified: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Per listed file: expected keys, publishable, rejected and blank lines (0 when none)."""
    line_counts = classified.groupBy("filename").agg(
        F.count_if(F.col("status") == LINE_PUBLISHABLE).alias("publishable"),
        F.count_if(~F.col("status").isin(LINE_BLANK, LINE_PUBLISHABLE)).alias("rejected"),
        F.count_if(F.col("status") == LINE_BLANK).alias("blank"))
    expected = manifest_rows.groupBy("filename").agg(F.count(F.lit(1)).alias("expected"))
    zero = F.lit(0).cast("bigint")
    return (files.select("filename")
            .join(expected, "filename", "left")
            .join(line_counts, "filename", "left")
            .select("filename",
                    *[F.coalesce(c, zero).alias(c)
                      for c in ("expected", "publishable", "rejected", "blank")]))


def manifest_text(files: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Each listed file's expected keys as ``;``-joined sorted text ('' when none)."""
    joined = (manifest_rows.groupBy("filename")
              .agg(F.array_join(F.sort_array(F.collect_list("rowkey")), ";").alias("keys")))
    return (files.select("filename").join(joined, "filename", "left")
            .select("filename", F.coalesce("keys", F.lit("")).alias("keys")))


def manifest_keys_from_text(keys):
    """Back from the stored text to the key set (empty parts dropped)."""
    return F.array_distinct(F.filter(F.split(keys, ";", -1), lambda k: k != ""))
