"""A cell store that streams merge into: newest version of every cell, past batches compacted.

The store is a ``BatchTable``. Its first batch is the table it started with; every later
one holds the cells of one micro-batch of sensor envelopes, versioned by publish time.
Merging levels keeps only the newest put of each cell, sorted by row key, so the store
stays as small as its contents and a range of row keys touches few files. Readers never
wait: a part counts from the moment it is complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwright.operators.cells import CELL_KEY, publish_version
from cellwright.operators.envelopes import COORDINATES, envelope_cells, parse_envelopes
from cellwright.session import ensure_settings, join_path
from cellwright.streaming.batches import BatchTable

PUTS = ("tablename string, rowkey string, family string, qualifier string, value string, version bigint, "
        "publish_ts timestamp_ntz, topic string, partition int, offset bigint")
REJECTS = "topic string, partition int, offset bigint, publish_ts timestamp_ntz, value binary, reject_reason string"
# A stored cell has no publish time; null sorts lowest, so a message of the same version replaces it.
NEWER = ["version", "publish_ts", *COORDINATES]


def newest_puts(puts: DataFrame) -> DataFrame:
    """The put that decides each cell's value; it doesn't matter how often this is applied."""
    rest = F.struct(*NEWER, "value")
    return puts.groupBy(*CELL_KEY).agg(F.max_by(rest, F.struct(*NEWER)).alias("put")).select(*CELL_KEY, "put.*")


@dataclass
class CellStore:
    """The store below a folder; ``process_batch`` is the foreachBatch function."""

    path: str

    @property
    def puts(self) -> BatchTable:
        return BatchTable(join_path(self.path, "cells"), PUTS, ("tablename",), ("rowkey",), newest_puts)

    @property
    def rejected(self) -> BatchTable:
        return BatchTable(join_path(self.path, "rejects"), REJECTS, merge=lambda rows: rows.dropDuplicates(COORDINATES))

    def create(self, cells: DataFrame) -> None:
        """Start the store with a cell table, unless it has been started before."""
        if not self.puts.written(cells.sparkSession):
            unset = [F.lit(None).cast(kind).alias(name) for name, kind in (
                field.split() for field in PUTS.split(", ")[6:])]
            self.puts.write(self.puts.gathered(newest_puts(cells.select(*CELL_KEY, "value", "version", *unset))), 0)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        ensure_settings(batch.sparkSession)
        envelopes = parse_envelopes(batch).persist()
        try:
            puts = newest_puts(publish_version(envelope_cells(envelopes)))
            self.puts.write(self.puts.gathered(puts), batch_id + 1)
            self.rejected.write(envelopes.where(F.col("reject_reason").isNotNull()).dropDuplicates(COORDINATES), batch_id)
        finally:
            envelopes.unpersist()

    def merge_stream(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start merging a message stream into the store."""
        return (messages.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "60 seconds"})).start())

    def merge_messages(self, messages: DataFrame) -> None:
        """Merge a table of messages as one more batch. Doing it again changes no cell."""
        self.process_batch(messages, max(self.puts.written(messages.sparkSession) - 1, 0))

    def cells(self, spark: SparkSession) -> DataFrame:
        """The current cells."""
        return newest_puts(self.puts.read(spark)).select(*CELL_KEY, "value", "version")

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self.rejected.read(spark).dropDuplicates(COORDINATES)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Per table: cells at the start, cells added and changed since, and cells now."""
        start = self.puts.batch(spark, 0).select(*CELL_KEY, F.struct("value").alias("old"), F.lit(None).alias("new"))
        now = self.cells(spark).select(*CELL_KEY, F.lit(None).alias("old"), F.struct("value").alias("new"))
        both = start.unionByName(now).groupBy(*CELL_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        return both.groupBy("tablename").agg(
            F.count("old").alias("before"), F.count_if(F.col("old").isNull()).alias("added"),
            F.count_if(F.col("old") != F.col("new")).alias("changed"), F.count("new").alias("after"))
