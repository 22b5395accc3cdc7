"""Batch jobs end to end: SQL output, manifest registration and publishing, bulk upsert."""

import json
import os

from pyspark.sql import functions as F

from cellwright.operators.envelopes import parse_envelopes
from cellwright.plans import jobs, queries
from cellwright.sources.lines import read_line_files
from cellwright.sources.messages import message_files_stream
from cellwright.streaming.sensor_ingest import SensorIngest
from tests.compare import spark_rows
from tests.conftest import table_folder

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_recommend_replaces_sql_table(spark, scratch_dir):
    folder = table_folder("sf0.001")
    url = "jdbc:derby:memory:recs;create=true"
    store = spark.read.parquet(os.path.join(folder, "store_cells.parquet"))
    assert jobs.recommend_to_sql(spark, store, url, "RECS", DERBY)
    assert jobs.recommend_to_sql(spark, store, url, "RECS", DERBY)
    written = spark.read.jdbc(url, "RECS", properties=DERBY)
    top = queries.top_users(spark, folder)
    assert written.count() == top.count()
    want = {f"U{u:07d}" for (u,) in top.select("user").collect()}
    assert {r.UID if "UID" in r else r.Uid for r in written.collect()} == want
    # Nothing to train on: the table stays as it was.
    empty = store.where(F.lit(False))
    assert not jobs.recommend_to_sql(spark, empty, url, "RECS", DERBY)
    assert spark.read.jdbc(url, "RECS", properties=DERBY).count() == top.count()


def test_file_publish_registers_then_publishes(spark, scratch_dir):
    folder = table_folder("sf0.001")
    listing = spark.read.parquet(os.path.join(folder, "sensor_files.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "sensor_file_lines.parquet"))
    registry = os.path.join(scratch_dir, "registry")
    out = os.path.join(scratch_dir, "topic")
    regs = jobs.file_publish(spark, listing, lines, registry, "vib_main", folder=out)
    assert regs.count() == listing.count()
    published = spark.read.parquet(out)
    assert published.count() == queries.file_publish(spark, folder).count()
    first = json.loads(published.orderBy("offset").first().value.decode())
    assert set(first) >= {"data", "filename", "tablename"}
    jobs.file_publish(spark, listing, lines, registry, "vib_main", folder=out)
    versions = spark.read.parquet(os.path.join(registry, "registrations")) \
        .groupBy("filename").agg(F.max("manifest_version").alias("v"))
    assert {r.v for r in versions.collect()} == {2}


def test_bulk_load_upsert_is_idempotent(spark, scratch_dir):
    folder = table_folder("sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "bulk_cell_lines.parquet"))
    target = os.path.join(scratch_dir, "cells")
    written = jobs.bulk_load(spark, lines, target, "people")
    assert written == queries.bulk_load(spark, folder).count()
    assert jobs.bulk_load(spark, lines, target, "people") == 0
    stored = spark.read.parquet(target)
    got = spark_rows(stored.select("rowkey", "family", "qualifier", "value"))
    want = spark_rows(queries.bulk_load(spark, folder).select("rowkey", "family", "qualifier",
                                                              "value"))
    assert got == want


def test_behavior_replay_from_text_files(spark, scratch_dir):
    logs = os.path.join(scratch_dir, "logs")
    os.makedirs(logs)
    # Made-up log lines for the test: padded, blank and a trailing empty field.
    with open(os.path.join(logs, "a.log"), "w", encoding="utf-8") as fh:
        fh.write("  U0000001\x011\x01D0000002\x012026-01-01 00:00:00\t\r\n\n　x\x01\n")
    lines = read_line_files(spark, logs)
    out = os.path.join(scratch_dir, "topic")
    jobs.behavior_replay(spark, lines, "user_actions", folder=out)
    values = [r.value.decode() for r in spark.read.parquet(out).orderBy("offset").collect()]
    assert values == ["U0000001\x011\x01D0000002\x012026-01-01 00:00:00", "", "x\x01"]


def test_published_folder_is_ingested_whole(spark, scratch_dir):
    folder = table_folder("sf0.001")
    listing = spark.read.parquet(os.path.join(folder, "sensor_files.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "sensor_file_lines.parquet"))
    registry, out = os.path.join(scratch_dir, "registry"), os.path.join(scratch_dir, "topic")
    for _ in range(2):  # the second run continues the offsets
        jobs.file_publish(spark, listing, lines, registry, "vib_main", folder=out)
    published = spark.read.parquet(out)
    assert published.select("topic", "partition", "offset").distinct().count() == published.count()
    root = os.path.join(scratch_dir, "sensor")
    jobs.sensor_ingest(message_files_stream(spark, out), root, registry, os.path.join(scratch_dir, "ckpt"),
                       {"availableNow": True}, show_progress=False).awaitTermination()
    job = SensorIngest(root, registry)
    parsed = parse_envelopes(published)
    accepted = parsed.where("reject_reason is null")
    assert job.rejects(spark).count() == published.count() - accepted.count()
    assert (job.acks(spark).select("filename", "rowkey").distinct().count()
            == accepted.select("filename", "rowkey").distinct().count() > 0)


def test_recommend_reads_the_named_store_table(spark):
    store = spark.read.parquet(os.path.join(table_folder("sf0.001"), "store_cells.parquet"))
    renamed = store.where("tablename = 'user_behavior'").withColumn("tablename", F.lit("other"))
    url = "jdbc:derby:memory:named;create=true"
    assert not jobs.recommend_to_sql(spark, renamed, url, "RECS", DERBY)
    assert jobs.recommend_to_sql(spark, renamed, url, "RECS", DERBY, k=400, store_table="other")
