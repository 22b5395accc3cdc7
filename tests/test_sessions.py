"""Visits are told apart by event time alone; time differences ignore clock changes."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellwright.functions.times import micros_between
from cellwright.operators.behavior import sessions
from cellwright.plans import queries
from tests.conftest import table_folder


def expected(messages, users, gap):
    """Plain Python over (uid, behavior, aid, time) rows; ``users`` maps uid texts to ids."""
    events = defaultdict(set)
    for uid, behavior, aid, time in messages:
        if users.get(uid) is not None and re.fullmatch(r"[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}", time):
            try:
                events[users[uid]].add((dt.datetime.fromisoformat(time), behavior, aid))
            except ValueError:
                pass
    found = set()
    for user, rows in events.items():
        visit = []
        for event in [*sorted(rows), None]:
            if visit and (event is None or (event[0] - visit[-1][0]).total_seconds() > gap):
                found.add((user, visit[0][0], visit[-1][0], len(visit), len({aid for _, _, aid in visit})))
                visit = []
            visit.append(event)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visits_of_the_stream(spark, folder):
    parsed = queries.behavior_parse(spark, table_folder(folder)).where("reject_reason is null").collect()
    users = {}
    for uid in {r.uid for r in parsed}:
        digits = re.fullmatch(r"[+-]?[0-9]+", uid.replace("U", "").strip("".join(map(chr, range(33)))))
        value = int(digits[0]) if digits else None
        users[uid] = value if value is not None and -2**31 <= value < 2**31 else None
    want = expected([(r.uid, r.behavior, r.aid, r.time) for r in parsed], users, 1800)
    got = queries.behavior_sessions(spark, table_folder(folder))
    assert got.columns == ["user", "started", "ended", "events", "items"]
    assert {tuple(r) for r in got.collect()} == want and want


def test_gaps_at_the_limit(spark):
    start = dt.datetime(1969, 12, 31, 23, 0)
    offsets = [0, 600, 1200, 1801, 2402, 2402, 5000, 5600]  # one gap of 601 s, then 601 s, then more
    lines = [f"U0000007\x011\x01D{i % 2}\x01{start + dt.timedelta(seconds=s)}" for i, s in enumerate(offsets)]
    table = spark.createDataFrame([("t", 0, i, bytearray(x, "utf-8")) for i, x in enumerate(lines * 2)],
                                  "topic string, partition int, offset long, value binary")
    for gap in (599, 600, 601, 2598):
        rows = [tuple(line.split("\x01")) for line in lines]
        assert {tuple(r) for r in sessions(table, gap).collect()} == expected(rows, {"U0000007": 7}, gap)
    assert sessions(table.limit(0)).count() == 0


def test_differences_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_ntz'2026-03-08 00:30:00' a, timestamp_ntz'2026-03-08 03:30:00.000001' b")
        assert times.select(micros_between(F.col("a"), F.col("b"))).first()[0] == 3 * 3600 * 10**6 + 1
        assert times.select(micros_between(F.col("b"), F.col("a"))).first()[0] == -3 * 3600 * 10**6 - 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
