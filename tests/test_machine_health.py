"""Silent hours and vibration drift, against plain Python over the ingest's cells."""

import datetime
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellwright.functions.rowkeys import rowkey_time
from cellwright.operators.cells import silent_seconds
from cellwright.operators.envelopes import envelope_cells, parse_envelopes
from cellwright.operators.files import classify_lines, manifest
from cellwright.plans import queries
from cellwright.sources.tables import read_table
from tests.conftest import table_folder

HOUR = datetime.timedelta(hours=1)


def full_hour(time):
    return time.replace(minute=0, second=0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_silent_seconds(spark, name):
    folder = table_folder(name)
    seconds = defaultdict(set)
    for row in queries.envelope_to_cells(spark, folder).select(
            "tablename", rowkey_time(F.col("rowkey")).alias("time")).where("time is not null").collect():
        seconds[row.tablename].add(row.time)
    last = max(full_hour(t) for times in seconds.values() for t in times)
    want = {}
    for table, times in seconds.items():
        hour = full_hour(min(times))
        while hour <= last:
            silent = 3600 - sum(full_hour(t) == hour for t in times)
            want[table, hour] = (silent, silent / 3600)
            hour += HOUR
    rows = queries.sensor_rate(spark, folder).collect()
    assert {(r.tablename, r.hour): (r.silent, r.silent_share) for r in rows} == want and len(rows) == len(want)


def test_hours_do_not_depend_on_the_time_zone(spark):
    """Made-up readings around the hour that New York's clocks skip."""
    cells = spark.createDataFrame([("t", "002026-03-08 01:00:00"), ("t", "002026-03-08 02:30:00"),
                                   ("t", "002026-03-08 03:30:00")], "tablename string, rowkey string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = silent_seconds(cells).orderBy("hour").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.hour.hour, r.silent) for r in got] == [(1, 3599), (2, 3599), (3, 3599)]


def test_drift_compares_with_the_past_only(spark):
    folder = table_folder("sf0.001")
    past = defaultdict(list)
    want = {}
    for r in queries.vibration_hourly(spark, folder).where("readings > 0").orderBy("hour").collect():
        earlier = past[r.tablename, r.family, r.qualifier]
        usual = statistics.median(earlier) if earlier else None
        want[r.tablename, r.family, r.qualifier, r.hour] = (len(earlier), usual, r.rms / usual if usual else None)
        earlier.append(r.rms)
    got = {tuple(r)[:4]: tuple(r)[5:] for r in queries.vibration_drift(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) if want[k][1] is not None else got[k] == want[k] for k in want)


def test_silent_hours_parse_each_message_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        parsed.add(1)
        return value

    messages = read_table(spark, table_folder("sf0.001"), "sensor_messages").repartition(4)
    silent_seconds(envelope_cells(parse_envelopes(messages.withColumn("value", counted("value"))))).collect()
    assert parsed.value == messages.count()
