"""Sensor stream to routed cell tables, with per-file completion tracking.

Per micro-batch, in this order:

1. validate envelopes once and keep them for the outputs below;
2. write the cells, partitioned by destination table (the routing);
3. write rejected messages with their reason (they acknowledge nothing);
4. write acknowledgements (filename, rowkey), only after the cells are written;
5. store which expected keys arrived, one bit each, and the status of their files;
6. record per-file counts of distinct acknowledged keys for progress displays.

A batch reads what it holds, the manifests of its files and their bitmaps so far, which
``BatchTable`` keeps in a few parts. So it takes as long after a million batches as at the
start. A file registered again (a newer manifest version) starts from its full manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwright.functions.decimals import reading_decimal
from cellwright.operators.envelopes import (COORDINATES, accepted, envelope_cells,
                                            latest_envelope_cells, parse_envelopes)
from cellwright.operators.registry import current_manifest, current_registrations, file_bucket
from cellwright.session import ensure_settings, join_path
from cellwright.streaming.batches import BatchTable, OffsetLog

CELLS_SCHEMA = ("topic string, partition int, offset bigint, publish_ts timestamp_ntz, "
                "filename string, rowkey string, family string, qualifier string, value string, "
                "tablename string, batch_id bigint")
REJECTS_SCHEMA = ("topic string, partition int, offset bigint, publish_ts timestamp_ntz, "
                  "value binary, reject_reason string, batch_id bigint")
ACKS_SCHEMA = ("filename string, rowkey string, deliveries bigint, first_ts timestamp_ntz, "
               "batch_id bigint")
RECEIVED_SCHEMA = "filename string, manifest_version bigint, bitmap int, bits binary"
STATUS_SCHEMA = ("filename string, manifest_version bigint, expected bigint, pending bigint, "
                 "complete boolean, batch_id bigint")
PROGRESS_SCHEMA = "filename string, acked bigint, batch_id bigint"


VERSION = ["filename", "manifest_version"]


def merge_received(rows: DataFrame) -> DataFrame:
    """One bitmap for each (file, version, bitmap), with the bits of all."""
    return rows.groupBy(*VERSION, "bitmap").agg(F.bitmap_or_agg("bits").alias("bits"))


def merge_cells(rows: DataFrame) -> DataFrame:
    """Each file's newest put of every cell; no other can decide the cell's value."""
    cell = ["filename", "tablename", "rowkey", "family", "qualifier"]
    newest = F.max_by(F.struct("publish_ts", *COORDINATES, "value", "batch_id"), F.struct("publish_ts", *COORDINATES))
    return rows.groupBy(*cell).agg(newest.alias("put")).select(*cell, "put.*")


def merge_status(rows: DataFrame) -> DataFrame:
    """The newest status of every file."""
    return rows.groupBy("filename").agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("s")).select("s.*")


@dataclass
class SensorIngest:
    """Paths of the job's tables; ``process_batch`` is the foreachBatch function."""

    output_root: str
    registry: str
    show_progress: bool = False

    def table(self, name: str) -> BatchTable:
        """One of the job's tables: cells, rejects, acks, received, status or progress."""
        schema, options = {
            "cells": (CELLS_SCHEMA, {"partition_by": ("tablename",), "sort_by": ("rowkey",), "merge": merge_cells,
                                     "varied": ("offset", "rowkey", "value")}),
            "rejects": (REJECTS_SCHEMA, {}), "acks": (ACKS_SCHEMA, {}), "progress": (PROGRESS_SCHEMA, {}),
            "received": (RECEIVED_SCHEMA, {"merge": merge_received, "sort_by": ("filename",)}),
            "status": (STATUS_SCHEMA, {"merge": merge_status})}[name]
        return BatchTable(join_path(self.output_root, name), schema, **options)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_settings(spark)
        bid = F.lit(batch_id).cast("bigint")
        repeated = OffsetLog(join_path(self.output_root, "offsets")).note(batch, batch_id)
        envelopes = parse_envelopes(batch.dropDuplicates(COORDINATES)).persist()
        try:
            # Totals are counted while the rows are written.
            written, refused = Observation(), Observation()
            # Envelopes are fewer than their cells, so they are the ones to gather by table.
            cells = envelope_cells(self.table("cells").gathered(accepted(envelopes))).withColumn("batch_id", bid)
            self.table("cells").write(cells.observe(written, F.count(F.lit(1)).alias("n")), batch_id)
            rejects = envelopes.where(F.col("reject_reason").isNotNull())
            if repeated:  # a message delivered again is rejected only once
                known = self.table("rejects").first(spark, batch_id).where(F.col("batch_id").isin(repeated))
                rejects = rejects.join(known, COORDINATES, "left_anti")
            rejects = rejects.withColumn("batch_id", bid).observe(refused, F.count(F.lit(1)).alias("n"))
            self.table("rejects").write(rejects, batch_id)
            acks = (accepted(envelopes).groupBy("filename", "rowkey")
                    .agg(F.count(F.lit(1)).alias("deliveries"),
                         F.min("publish_ts").alias("first_ts"))
                    .withColumn("batch_id", bid))
            self.table("acks").write(acks, batch_id)
            progress = (self.table("acks").batch(spark, batch_id).groupBy("filename")
                        .agg(F.count(F.lit(1)).alias("acked")).withColumn("batch_id", bid))
            self.table("progress").write(progress, batch_id)
            self._update_status(spark, batch_id)
            if self.show_progress:
                print(f"batch {batch_id}: {written.get['n']} cells written, {refused.get['n']} messages rejected")
                self.table("progress").batch(spark, batch_id).orderBy("filename").show(10, truncate=False)
        finally:
            envelopes.unpersist()

    def _update_status(self, spark, batch_id: int) -> None:
        """Set the bits of the keys that arrived, and write the status of their files."""
        names = self.table("progress").batch(spark, batch_id).select("filename")
        buckets = [row[0] for row in names.select(file_bucket()).distinct().collect()]
        acked = self.table("acks").batch(spark, batch_id).select("filename", "rowkey")
        arrived = (current_manifest(spark, self.registry).where(F.col("bucket").isin(buckets))
                   .join(acked, ["filename", "rowkey"])
                   .groupBy(*VERSION, "bitmap").agg(F.bitmap_construct_agg("bit").alias("bits")))
        self.table("received").write(arrived, batch_id)
        so_far = self.table("received").first(spark, batch_id + 1).join(F.broadcast(names), "filename", "left_semi")
        counts = merge_received(so_far).groupBy(*VERSION).agg(F.sum(F.bitmap_count("bits")).alias("arrived"))
        pending = F.col("expected") - F.coalesce("arrived", F.lit(0))
        status = (current_registrations(spark, self.registry).join(F.broadcast(names), "filename", "left_semi")
                  .join(counts, VERSION, "left")
                  .select(*VERSION, "expected", pending.alias("pending"), (pending == 0).alias("complete"),
                          F.lit(batch_id).cast("bigint").alias("batch_id")))
        self.table("status").write(status, batch_id)

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
        """Start the stream; ``trigger`` is e.g. {"processingTime": "5 seconds"}."""
        writer = (messages.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "5 seconds"})))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    # Readers -------------------------------------------------------------------

    def final_cells(self, spark, table: str | None = None) -> DataFrame:
        """Current cells of every destination table with their decimal readings."""
        cells = self.table("cells").read(spark)
        if table is not None:
            cells = cells.where(F.col("tablename") == table)
        latest = latest_envelope_cells(cells)
        return latest.select("tablename", "rowkey", "family", "qualifier", "value",
                             reading_decimal(F.col("value")).alias("reading"))

    def completion_status(self, spark) -> DataFrame:
        """Per registered file: expected, pending, complete, as of its newest batch.

        Files without one, or registered since then, are pending in full.
        """
        regs = current_registrations(spark, self.registry)
        latest = merge_status(self.table("status").read(spark)).select(
            "filename", F.struct("manifest_version", "pending").alias("_s"))
        joined = regs.join(latest, "filename", "left")
        same = F.col("_s.manifest_version") == F.col("manifest_version")
        pending = F.when(same, F.col("_s.pending")).otherwise(F.col("expected"))
        return joined.select("filename", "expected", pending.alias("pending"),
                             (pending == 0).alias("complete"))

    def cells_per_file(self, spark) -> DataFrame:
        """How many distinct cells the envelopes of each file have written."""
        cells = self.table("cells").read(spark)
        return (cells.select("filename", "tablename", "rowkey", "family", "qualifier").distinct()
                .groupBy("filename").agg(F.count("*").alias("cells")))

    def pending_rowkeys(self, spark) -> DataFrame:
        """The expected keys whose bit is not set yet, of every file's newest manifest."""
        received = merge_received(self.table("received").read(spark))
        byte = F.conv(F.hex(F.expr("substring(bits, bit div 8 + 1, 1)")), 16, 10).cast("int")
        is_set = F.expr("shiftright(byte, bit % 8)").bitwiseAND(1) == 1
        return (current_manifest(spark, self.registry).join(received, [*VERSION, "bitmap"], "left")
                .withColumn("byte", byte).where(F.col("bits").isNull() | ~is_set).select("filename", "rowkey"))

    def progress(self, spark) -> DataFrame:
        return self.table("progress").read(spark)

    def rejects(self, spark) -> DataFrame:
        return self.table("rejects").read(spark)

    def acks(self, spark) -> DataFrame:
        return self.table("acks").read(spark)
