"""Dense numbering, stream sources in both layouts, and text that ends in a line break."""

import os

import pytest
from pyspark.sql import functions as F

from cellwright.functions.decimals import reading_decimal
from cellwright.functions.rowkeys import rowkey_time
from cellwright.functions.text import drop_trailing_cr
from cellwright.operators.envelopes import TABLE_NAME_PATTERN
from cellwright.operators.sequence import dense_sequence
from cellwright.plans import queries
from cellwright.sources.tables import MESSAGE_SCHEMA, read_table, stream_table
from cellwright.streaming.behavior_ingest import BehaviorIngest
from tests.conftest import table_folder


def test_numbers_are_dense_and_ordered_at_any_size(spark):
    rows = spark.range(700_000).selectExpr("concat('t', id % 2) topic", "id % 3 part", "id * 7 offset", "uuid() value")
    numbered = dense_sequence(rows.union(rows), ["topic", "part", "offset"], "seq", start=10, dedupe=True).cache()
    found = numbered.agg(F.count("*"), F.min("seq"), F.max("seq"), F.count_distinct("seq")).first()
    assert tuple(found) == (700_000, 10, 700_009, 700_000)
    key = F.struct("topic", "part", "offset")
    ends = numbered.groupBy(F.floor(F.col("seq") / 1000).alias("block")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    previous = None
    for row in ends.orderBy("block").collect():
        assert previous is None or tuple(previous) < tuple(row.low)
        previous = row.high


def test_copies_go_in_the_sort_that_numbers_rows(spark):
    rows = spark.range(10).selectExpr("'t' topic", "id offset", "uuid() value")
    plan = dense_sequence(rows, ["topic", "offset"], dedupe=True)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_partitions_to_sort_are_not_joined(spark):
    rows = spark.range(10).selectExpr("id offset", "uuid() value")
    plan = dense_sequence(rows, ["offset"])._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_ingest_reads_payloads_twice_at_most(spark, scratch_dir):
    """Once for the accepted messages and once for the rejected ones."""
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        parsed.add(1)
        return value

    messages = read_table(spark, table_folder("sf0.001"), "behavior_messages")
    BehaviorIngest(scratch_dir).process_batch(messages.withColumn("value", counted("value")), 0)
    assert parsed.value <= 2 * messages.count()


def test_behavior_ingest_keeps_every_message(spark):
    folder = table_folder("sf0.01")
    accepted = queries.behavior_parse(spark, folder).where("reject_reason is null").count()
    keys = queries.behavior_ingest(spark, folder).agg(
        F.count("*"), F.count_distinct("rowkey"), F.max(F.col("rowkey").cast("long"))).first()
    assert tuple(keys) == (4 * accepted, accepted, accepted - 1)


def test_streams_read_files_and_directories(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(table_folder("sf0.001"), "behavior_messages.parquet"))
    source.repartition(3).write.parquet(os.path.join(scratch_dir, "behavior_messages.parquet"))
    counts = []
    for i, folder in enumerate((table_folder("sf0.001"), scratch_dir)):
        stream = stream_table(spark, folder, "behavior_messages", MESSAGE_SCHEMA)
        out = os.path.join(scratch_dir, f"out{i}")
        (stream.writeStream.option("checkpointLocation", out + "-ckpt").trigger(availableNow=True)
         .start(out, format="parquet").awaitTermination())
        counts.append(spark.read.parquet(out).count())
    assert counts == [source.count()] * 2
    with pytest.raises(FileNotFoundError):
        stream_table(spark, scratch_dir, "absent", MESSAGE_SCHEMA)


def test_patterns_end_with_the_text(spark):
    text = lambda value: F.lit(value)
    row = spark.range(1).select(
        text("vib:m1\n").rlike(TABLE_NAME_PATTERN), text("vib:m1").rlike(TABLE_NAME_PATTERN),
        drop_trailing_cr(text("v\r\r")), drop_trailing_cr(text("v\r\n")),
        rowkey_time(text("072026-10-05 00:01:07\n")), reading_decimal(text("0e99")), reading_decimal(text("-0.0"))).first()
    assert tuple(row) == (False, True, "v\r", "v\r\n", None, 0, 0)
