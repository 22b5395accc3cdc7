"""The cell store: merged in place, whatever the batches, and read by time range."""

import os

import pytest
from pyspark.sql import functions as F

from cellwright.operators.cells import sensor_cells, sensor_range
from cellwright.functions.rowkeys import rowkey_time
from cellwright.plans import queries
from cellwright.sources.messages import message_files_stream
from cellwright.sources.tables import read_table
from cellwright.streaming.cell_store import CellStore
from tests.compare import diff, spark_rows
from tests.conftest import table_folder


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stream_merges_like_one_batch(spark, scratch_dir, name):
    folder = table_folder(name)
    start, want = read_table(spark, folder, "store_cells"), spark_rows(queries.cell_upsert(spark, folder))
    source = os.path.join(scratch_dir, "in")
    read_table(spark, folder, "sensor_messages").repartition(18).write.parquet(source)
    store = CellStore(os.path.join(scratch_dir, "store"))
    store.create(start)
    stream = message_files_stream(spark, source, max_files_per_trigger=1)
    store.merge_stream(stream, os.path.join(scratch_dir, "checkpoint"), {"availableNow": True}).awaitTermination()
    assert store.puts.complete(spark, (1, 0))  # the first sixteen batches are compacted
    got = spark_rows(store.cells(spark))
    assert got == want, diff(got, want)
    store.process_batch(spark.read.parquet(source), 3)  # a replayed batch
    store.create(start)
    assert spark_rows(store.cells(spark)) == want

    key = ("tablename", "rowkey", "family", "qualifier")
    values = lambda cells: {tuple(r[c] for c in key): r.value for r in cells.collect()}
    old, new = values(queries.cell_latest(spark, folder)), values(queries.cell_upsert(spark, folder))
    count = lambda table, cells: sum(c[0] == table for c in cells)
    report = {r.tablename: tuple(r)[1:] for r in store.changes(spark).collect()}
    assert report == {table: (count(table, old), count(table, new.keys() - old.keys()),
                              count(table, [c for c in old if old[c] != new[c]]), count(table, new))
                      for table in {c[0] for c in new}}
    assert spark_rows(queries.store_stream_merge(spark, folder)) == spark_rows(store.changes(spark))


def test_time_range_equals_the_filtered_scan(spark):
    rows = [("vib:a", salt + time, "INFO", "c", str(i), 1)
            for i, salt in enumerate(["00", "07", "59", "60", "99", "0:", "0-", "1 ", "5:", "5/", "éé", "  ", "a1"])
            for time in ("2026-10-06 23:59:59", "2026-10-07 00:00:00", "2026-10-07 23:59:59", "2026-10-08 00:00:00", "x")]
    made_up = spark.createDataFrame(rows, "tablename string, rowkey string, family string, qualifier string, "
                                          "value string, version long")
    assert sensor_range(made_up, "2026-10-07 00:00:00", "2026-10-08 00:00:00").count() == 26
    assert sensor_range(made_up, "2026-10-08 00:00:00", "2026-10-07 00:00:00").count() == 0
    for name in ("sf0.001", "odd"):
        cells = read_table(spark, table_folder(name), "store_cells")
        timed = sensor_cells(cells).withColumn("reading_time", rowkey_time(F.col("rowkey")))
        want = timed.where("reading_time >= '2026-10-07' and reading_time < '2026-10-08'")
        got = queries.sensor_range_scan(spark, table_folder(name))
        assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_time_range_reaches_the_files(spark):
    """The key ranges are pushed down, so files sorted by row key are read in part only."""
    setting = "spark.sql.maxMetadataStringLength"
    spark.conf.set(setting, "1000000")
    try:
        plan = queries.sensor_range_scan(spark, table_folder("sf0.001"))._jdf.queryExecution().toString()
    finally:
        spark.conf.unset(setting)
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(rowkey,592026-10-07 00:00:00)" in pushed
