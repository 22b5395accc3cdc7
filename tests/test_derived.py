"""Lateness, resending, restoring and hourly summaries, against plain-Python readings."""

import datetime
import math
import os

from cellwright.operators.cells import hourly_readings, restored_events
from cellwright.operators.envelopes import acks, parse_envelopes
from cellwright.operators.tracking import file_lateness, pending_rowkeys
from cellwright.plans import jobs, queries
from cellwright.streaming.cell_store import CellStore
from tests.conftest import table_folder


def test_file_lateness(spark):
    folder = table_folder("sf0.001")
    arrived = {(r.filename, r.rowkey): r.first_ts for r in queries.ack_project(spark, folder).collect()}
    keys = [(r.filename, r.rowkey) for r in queries.manifest_build(spark, folder).collect()]
    rows = queries.file_lateness(spark, folder).collect()
    assert len(rows) == spark.read.parquet(os.path.join(folder, "sensor_files.parquet")).count()
    for row in rows:
        mine = [arrived.get(k) for k in keys if k[0] == row.filename]
        last = max((t for t in mine if t), default=None)
        delay = None if last is None else (last - row.modified_at) // datetime.timedelta(microseconds=1)
        assert (row.last_arrival, row.delay_us, row.pending) == (last, delay, mine.count(None))


def test_lateness_ignores_clock_changes(spark):
    """New York's clocks go forward between these two times; the times themselves have no zone."""
    at = lambda text: datetime.datetime.fromisoformat(text)
    files = spark.createDataFrame([("f", at("2026-03-08 00:30:00"))], "filename string, modified_at timestamp_ntz")
    keys = spark.createDataFrame([("f", "k", at("2026-03-08 03:30:00"))],
                                 "filename string, rowkey string, first_ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert file_lateness(files, keys, keys).first().delay_us == 3 * 3600 * 10**6
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_resending_leaves_only_lines_that_need_repair(spark, scratch_dir):
    folder = table_folder("sf0.01")
    lines = queries.pending_resend(spark, folder)
    out, repair = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "repair")
    jobs.resend_pending(spark, lines, "vib_main", repair, folder=out)
    sent = acks(parse_envelopes(spark.read.parquet(out)))
    still = pending_rowkeys(queries.pending_rowkeys(spark, folder), sent)
    ready = {(r.filename, r.rowkey) for r in lines.where("reject_reason is null").collect()}
    broken = {(r.filename, r.rowkey) for r in lines.collect()} - ready
    assert ready and {(r.filename, r.rowkey) for r in still.collect()} == broken
    assert spark.read.parquet(repair).count() == lines.where("reject_reason is not null").count()


def test_overwritten_events_are_restored(spark, scratch_dir):
    put = lambda key, version, **cells: [("user_behavior", key, "INFO", q, v, version) for q, v in cells.items()]
    rows = [*put("9", 5, Uid="U1", Aid="D1"), *put("9", 7, Uid="U1"), *put("9", 8, Uid="U2", Aid="D1"),
            *put("10", 5, Uid="U3", Time="t"), ("other", "1", "INFO", "Uid", "U9", 1),
            ("user_behavior", "10", "META", "Uid", "U4", 5)]
    store = spark.createDataFrame(rows, "tablename string, rowkey string, family string, qualifier string, value string, version long")
    got = {(r.rowkey, r.version): (r.new_rowkey, r.Uid, r.Aid, r.Time, r.overwritten) for r in restored_events(store).collect()}
    assert got == {("10", 5): ("0", "U4", None, "t", False), ("9", 5): ("1", "U1", "D1", None, True),
                   ("9", 8): ("2", "U2", "D1", None, False)}
    target = os.path.join(scratch_dir, "restored")
    for _ in range(2):
        jobs.restore_behavior(spark, store, target, "restored")
        restored = CellStore(target).cells(spark)
        assert restored.count() == 7 and restored.select("rowkey").distinct().count() == 3


def test_hourly_summary(spark):
    rows = [("t", "072026-10-05 00:01:07", "INFO", "c", "3"), ("t", "992026-10-05 00:59:59", "INFO", "c", "-4"),
            ("t", "002026-10-05 00:00:00", "INFO", "c", None), ("t", "002026-10-05 01:00:00", "INFO", "c", None),
            ("t", "bad", "INFO", "c", "1")]
    table = spark.createDataFrame(rows, "tablename string, rowkey string, family string, qualifier string, r string")
    got = hourly_readings(table.selectExpr("*", "cast(r as decimal(38,24)) reading")).orderBy("hour").collect()
    first, second = [tuple(r)[3:] for r in got]
    assert first[:5] == (datetime.datetime(2026, 10, 5), 2, 1, -4, 3) and first[5] == -0.5
    assert math.isclose(first[6], math.sqrt(12.5)) and second[1:] == (0, 1, None, None, None, None)
