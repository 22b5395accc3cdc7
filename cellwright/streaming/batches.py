"""Tables that a stream writes batch by batch, with costs that do not grow with its past.

Every batch has a folder of its own, so a replay replaces it. Whenever ``FAN`` parts of a
level are complete, they are merged into one part of the next level. Any number of
batches is therefore covered by a few parts, whose paths follow from the number alone:
nobody lists the folders of past batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.session import join_path
from cellwright.streaming.tables import path_exists

FAN = 16
Part = tuple[int, int]  # level, and number in it


def cover(batches: int) -> list[Part]:
    """The largest parts that hold the first ``batches`` batches, oldest first."""
    found, start = [], 0
    while start < batches:
        level = 0
        while start % FAN ** (level + 1) == 0 and start + FAN ** (level + 1) <= batches:
            level += 1
        found.append((level, start // FAN ** level))
        start += FAN ** level
    return found


@dataclass
class BatchTable:
    """A table below ``path``. ``merge`` reduces rows of several batches; it must not matter how often.

    Values of the ``varied`` columns rarely repeat, so no dictionary is built for them.
    """

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    varied: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    def folder(self, part: Part) -> str:
        return join_path(self.path, f"level={part[0]}", f"part={part[1]}")

    def complete(self, spark: SparkSession, part: Part) -> bool:
        return path_exists(spark, join_path(self.folder(part), "_SUCCESS"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, then merge the levels that it completes. Past batches never change."""
        self._write(rows, (0, batch_id))
        level, number = 0, batch_id
        while (number + 1) % FAN == 0:
            parts = [(level, number + 1 - FAN + i) for i in range(FAN)]
            level, number = level + 1, number // FAN
            if not self.complete(rows.sparkSession, (level, number)):
                merged = self.gathered(self.merge(self._read(rows.sparkSession, parts)))
                if self.sort_by:
                    merged = merged.sortWithinPartitions(*self.partition_by, *self.sort_by)
                self._write(merged, (level, number))

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rows dealt out by partition: each gets few files, however many tasks and partitions there are."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _write(self, rows: DataFrame, part: Part) -> None:
        rows.select(*self.columns).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .options(**{f"parquet.enable.dictionary#{name}": "false" for name in self.varied}).partitionBy(*self.partition_by).parquet(self.folder(part))

    def _read(self, spark: SparkSession, parts: list[Part]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.schema)
        # A partition named by Spark's own null marker, which a table name may equal, is read as null.
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(*map(self.folder, parts)).fillna(
            "__HIVE_DEFAULT_PARTITION__", list(self.partition_by)).select(*self.columns)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        return self._read(spark, [(0, batch_id)])

    def first(self, spark: SparkSession, batches: int) -> DataFrame:
        """The rows of the first ``batches`` batches, merged or not.

        A part that a stopped or running merge has not finished yet is read in its smaller ones.
        """
        parts, found = cover(batches), []
        while parts:
            level, number = part = parts.pop(0)
            if level and not self.complete(spark, part):
                parts = [(level - 1, number * FAN + i) for i in range(FAN)] + parts
            else:
                found.append(part)
        return self._read(spark, found)

    def written(self, spark: SparkSession) -> int:
        """How many batches there are; they are numbered from 0 without gaps."""
        if not self.complete(spark, (0, 0)):
            return 0
        reach = 1
        while self.complete(spark, (0, reach)):
            reach *= 2
        low, high = reach // 2, reach
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.complete(spark, (0, middle)) else (low, middle)
        return low + 1

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, also while the stream runs."""
        return self.first(spark, self.written(spark))


RANGES = "topic string, partition int, low bigint, high bigint, first bigint, last bigint, batch_id bigint"


@dataclass
class OffsetLog:
    """Which offsets every batch held, to find the few batches that can hold copies of a message."""

    path: str

    def note(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Log a batch, and return the earlier ones whose offsets overlap with its own.

        Each entry also has the offsets of all batches up to it. A broker does not repeat
        offsets, so comparing with the entry before is usually all it takes.
        """
        spark, table = batch.sparkSession, BatchTable(self.path, RANGES)
        own = {(r.topic, r.partition): (r.low, r.high) for r in batch.groupBy("topic", "partition").agg(
            F.min("offset").alias("low"), F.max("offset").alias("high")).collect()}
        past = {(r.topic, r.partition): (r.first, r.last) for r in table.batch(spark, batch_id - 1).collect()} \
            if batch_id else {}
        rows = []
        for key in own.keys() | past.keys():
            ends = [*own.get(key, ()), *past.get(key, ())]
            rows.append((*key, *own.get(key, (None, None)), min(ends), max(ends), batch_id))
        table.write(spark.createDataFrame(rows, RANGES), batch_id)
        near = [k for k, (low, high) in own.items() if k in past and low <= past[k][1] and high >= past[k][0]]
        if not near:
            return []
        now = spark.createDataFrame([(*k, *own[k]) for k in near], "topic string, partition int, low_ bigint, high_ bigint")
        return [r.batch_id for r in table.first(spark, batch_id).join(F.broadcast(now), ["topic", "partition"])
                .where("low <= high_ and high >= low_").select("batch_id").distinct().collect()]
