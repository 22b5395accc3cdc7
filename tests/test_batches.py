"""Tables written batch by batch: same rows whatever was merged, and few parts to read."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cellwright.plans import queries
from cellwright.sources.messages import message_files_stream
from cellwright.sources.tables import read_table
from cellwright.streaming.batches import FAN, BatchTable, OffsetLog, cover
from cellwright.streaming.sensor_ingest import SensorIngest
from tests.compare import diff, spark_rows
from tests.conftest import table_folder


def test_any_number_of_batches_has_few_parts():
    for batches in [*range(600), 4095, 4096, 4097, 10**6]:
        held = [range(n * FAN**level, (n + 1) * FAN**level) for level, n in cover(batches)]
        assert all(a.stop == b.start for a, b in zip(held, held[1:]))
        assert not batches or (held[0].start, held[-1].stop) == (0, batches)
        assert len(held) <= (FAN - 1) * 6


def put(spark, cell, batch_id):
    return spark.createDataFrame([(cell, batch_id), ("all", batch_id)], "cell string, batch_id bigint")


def test_merging_changes_no_row(spark, scratch_dir):
    newest = lambda rows: rows.groupBy("cell").agg(F.max("batch_id").alias("batch_id"))
    table = BatchTable(os.path.join(scratch_dir, "t"), "cell string, batch_id bigint", merge=newest)
    assert table.written(spark) == 0 and table.read(spark).count() == 0
    want = {}
    for i in range(FAN + 3):
        table.write(put(spark, f"c{i % 5}", i), i)
        want |= {f"c{i % 5}": i, "all": i}
    assert table.written(spark) == FAN + 3 and table.complete(spark, (1, 0))
    assert dict(newest(table.read(spark)).collect()) == want
    table.write(put(spark, "c3", 3), 3)  # a replay
    assert dict(newest(table.read(spark)).collect()) == want


def test_a_stopped_merge_is_made_up_for(spark, scratch_dir):
    def stop(rows):
        raise RuntimeError("stopped while merging")

    path, schema = os.path.join(scratch_dir, "t"), "cell string, batch_id bigint"
    table, stopping = BatchTable(path, schema), BatchTable(path, schema, merge=stop)
    for i in range(FAN - 1):
        table.write(put(spark, "c", i), i)
    with pytest.raises(RuntimeError):
        stopping.write(put(spark, "c", FAN - 1), FAN - 1)
    # A merge that ends half-way leaves a folder without its mark; readers pass it over.
    os.makedirs(table.folder((1, 0)))
    with open(os.path.join(table.folder((1, 0)), "part-00000.parquet"), "w") as cut_short:
        cut_short.write("PAR1")
    before = spark_rows(table.read(spark))
    assert len(before) == 2 * FAN and not table.complete(spark, (1, 0))
    table.write(put(spark, "c", FAN - 1), FAN - 1)
    assert table.complete(spark, (1, 0)) and spark_rows(table.read(spark)) == before


def test_offsets_that_come_again_are_found(spark, scratch_dir):
    log = OffsetLog(os.path.join(scratch_dir, "offsets"))
    held = [(0, 9), (10, 19), (20, 29), (12, 14), (30, 31), (0, 40)]
    found = [log.note(spark.createDataFrame([("t", 0, a), ("t", 0, b)], "topic string, partition int, offset long"), i)
             for i, (a, b) in enumerate(held)]
    assert [sorted(f) for f in found] == [[], [], [], [1], [], [0, 1, 2, 3, 4]]


def ingest(spark, folder, root, source):
    registry = os.path.join(root, "registry")
    queries._register_listed_files(spark, folder, registry)
    job = SensorIngest(os.path.join(root, "tables"), registry)
    stream = message_files_stream(spark, source, max_files_per_trigger=1)
    job.start(stream, os.path.join(root, "checkpoint"), {"availableNow": True}).awaitTermination()
    return job


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bitmaps_give_the_pending_keys(spark, scratch_dir, name):
    folder = table_folder(name)
    source = os.path.join(scratch_dir, "in")
    read_table(spark, folder, "sensor_messages").repartition(3).write.parquet(source)
    job = ingest(spark, folder, scratch_dir, source)
    got, want = spark_rows(job.pending_rowkeys(spark)), spark_rows(queries.pending_rowkeys(spark, folder))
    assert got == want, diff(got, want)
    assert spark_rows(job.completion_status(spark)) == spark_rows(queries.completion_tracking(spark, folder))


def test_batch_reads_little_of_a_long_past(spark, scratch_dir, monkeypatch):
    """Messages come again and again; the 273rd batch reads three parts at most and changes nothing."""
    folder = table_folder("sf0.001")
    messages = read_table(spark, folder, "sensor_messages")
    source = os.path.join(scratch_dir, "in")
    messages.coalesce(1).write.parquet(source)
    job = ingest(spark, folder, scratch_dir, source)
    before = [spark_rows(x(spark)) for x in (job.final_cells, job.completion_status)]
    rejected = job.rejects(spark).count()
    past = FAN**2 + FAN
    for name in ("cells", "rejects", "acks", "received", "status", "progress", "offsets"):
        table = os.path.join(job.output_root, name)
        first = os.path.join(table, "level=0", "part=0")
        for level, parts in ((0, range(1, past)), (1, range(FAN + 1)), (2, range(1))):
            for part in parts:
                shutil.copytree(first, os.path.join(table, f"level={level}", f"part={part}"))

    read, opened = BatchTable._read, []
    monkeypatch.setattr(BatchTable, "_read", lambda self, spark, parts: opened.append(len(parts)) or read(self, spark, parts))
    job.process_batch(messages, past)
    assert max(opened) <= 3
    assert job.table("rejects").batch(spark, past).count() == 0 < rejected  # all were recorded before
    assert [spark_rows(x(spark)) for x in (job.final_cells, job.completion_status)] == before
