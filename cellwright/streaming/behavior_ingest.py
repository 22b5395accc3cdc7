"""Behaviour stream to the ``user_behavior`` cell table.

Each accepted message becomes four cells (INFO:Uid, INFO:behavior, INFO:Aid,
INFO:Time) under a dense decimal row key: the N accepted messages get 0 to N-1.
A batch's first number
follows from the entry of the batch before it in a sequence log, so a replayed batch gets
the same numbers and a restart goes on where the last committed batch stopped. Copies of
an already ingested message (same topic, partition and offset) are dropped: only batches
with overlapping offsets are searched, which a broker does not deliver. No batch reads
more than a few parts of what earlier ones wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwright.operators.behavior import (BEHAVIOR_FIELDS, COORDINATES, behavior_cells,
                                           parse_behavior, ratings_from_fields, user_activity)
from cellwright.operators.sequence import number_ranges, shift_ranges
from cellwright.session import ensure_settings, join_path
from cellwright.streaming.batches import BatchTable, OffsetLog

BEHAVIOR_TABLE = "user_behavior"
CELLS_SCHEMA = ("topic string, partition int, offset bigint, tablename string, rowkey string, "
                "family string, qualifier string, value string, version bigint, batch_id bigint")
REJECTS_SCHEMA = ("topic string, partition int, offset bigint, publish_ts timestamp_ntz, "
                  "value binary, reject_reason string, batch_id bigint")
SEQUENCE_SCHEMA = "first_seq bigint, accepted bigint, batch_id bigint"


ACTIVITY_SCHEMA = "user int, events bigint"


def merge_activity(counts: DataFrame) -> DataFrame:
    """Events per user over several batches."""
    return counts.groupBy("user").agg(F.sum("events").alias("events"))


@dataclass
class BehaviorIngest:
    """Paths of the job's tables; ``process_batch`` is the foreachBatch function."""

    output_root: str
    table: str = BEHAVIOR_TABLE

    def stored(self, name: str) -> BatchTable:
        """One of the job's tables: cells, rejects, activity or sequence_log."""
        schema, options = {
            "cells": (CELLS_SCHEMA, {"sort_by": ("rowkey",), "varied": ("offset", "rowkey", "value", "version")}), "rejects": (REJECTS_SCHEMA, {}),
            "activity": (ACTIVITY_SCHEMA, {"merge": merge_activity}), "sequence_log": (SEQUENCE_SCHEMA, {})}[name]
        return BatchTable(join_path(self.output_root, name), schema, **options)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_settings(spark)
        parsed = parse_behavior(self._not_yet_ingested(batch, batch_id))
        before = self.stored("sequence_log").batch(spark, batch_id - 1).first() if batch_id else None
        first_seq = before.first_seq + before.accepted if before else 0

        # The fields are kept as one value, which Spark caches as it is instead of looking for an encoding of each.
        accepted = (parsed.where(F.col("reject_reason").isNull())
                    .select(*COORDINATES, F.struct(*BEHAVIOR_FIELDS).alias("event")))
        events = number_ranges(accepted, COORDINATES, dedupe=True).persist()
        try:
            # A broker's offsets have few gaps, so there are far fewer ranges than messages.
            numbered = shift_ranges(events, COORDINATES, "seq", start=first_seq, few=True)
            cells = (behavior_cells(numbered.select(*COORDINATES, "seq", "event.*"))
                     .withColumns({"tablename": F.lit(self.table),
                                   "version": F.col("rowkey").cast("bigint"),
                                   "batch_id": F.lit(batch_id).cast("bigint")}))
            self.stored("cells").write(cells, batch_id)
            self.stored("activity").write(user_activity(ratings_from_fields(events.select("event.*"))), batch_id)
            rejects = (parsed.where(F.col("reject_reason").isNotNull())
                       .dropDuplicates(COORDINATES).withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            self.stored("rejects").write(rejects, batch_id)
            log = spark.createDataFrame([(first_seq, events.count(), batch_id)], SEQUENCE_SCHEMA)
            self.stored("sequence_log").write(log, batch_id)
        finally:
            events.unpersist()

    def _not_yet_ingested(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Remove messages that an earlier batch stored or rejected."""
        spark = batch.sparkSession
        overlapping = OffsetLog(join_path(self.output_root, "offsets")).note(batch, batch_id)
        if not overlapping:
            return batch
        cells, rejects = (self.stored(name).first(spark, batch_id).select(*COORDINATES, "batch_id")
                          for name in ("cells", "rejects"))
        seen = cells.unionByName(rejects).where(F.col("batch_id").isin(overlapping))
        return batch.join(seen, COORDINATES, "left_anti")

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
        """Start the stream; ``trigger`` is e.g. {"processingTime": "60 seconds"}."""
        writer = (messages.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "60 seconds"})))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    def cells(self, spark) -> DataFrame:
        return self.stored("cells").read(spark)

    def user_activity(self, spark) -> DataFrame:
        """Valid events per user, from the counts of the batches; no event is read again."""
        return merge_activity(self.stored("activity").read(spark))

    def rejects(self, spark) -> DataFrame:
        return self.stored("rejects").read(spark)

    def sequence_log(self, spark) -> DataFrame:
        return self.stored("sequence_log").read(spark)
