"""Summaries, merges and readings of sensor data against a plain-Python restatement."""

import datetime
import decimal
import json
import re
from collections import Counter, defaultdict

import pytest

from cellwright.plans import queries
from tests.conftest import table_folder
from tests.test_envelopes_bruteforce import (FOLDERS, check, classify_envelope, distinct_messages, expected_acks,
                                             expected_lines, expected_manifest, load_object, rows_of)

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
EPOCH = datetime.datetime(1970, 1, 1)


class Sensors:
    """One folder's sensor tables, read once."""

    def __init__(self, folder):
        self.folder = folder
        self.messages = [(m, *classify_envelope(m["value"])) for m in distinct_messages(folder)]
        self.accepted = [(m, *env) for m, reason, env in self.messages if reason is None]
        self.files = [r["filename"] for r in rows_of(folder, "sensor_files")]
        self.acked = defaultdict(dict)
        for filename, rowkey, _, first in expected_acks(folder):
            self.acked[filename][rowkey] = first
        self.manifest = defaultdict(set)
        for filename, rowkey, _ in expected_manifest(folder):
            self.manifest[filename].add(rowkey)

    def completed(self, filename):
        keys, arrived = self.manifest[filename], self.acked[filename]
        return max(arrived[k] for k in keys) if keys and keys <= set(arrived) else None

    def incoming_cells(self):
        """The winning (publish_ts, coordinates, value) of every cell that envelopes write."""
        cells = {}
        for m, _, tablename, rowkey, columns in self.accepted:
            for name, value in columns.items():
                key = (tablename, rowkey, *name.split(":"))
                put = (m["publish_ts"], m["topic"], m["partition"], m["offset"], value)
                cells[key] = max(cells.get(key, put), put)
        return {key: (put[0], put[-1]) for key, put in cells.items()}

    def stored_cells(self):
        cells = {}
        for r in rows_of(self.folder, "store_cells"):
            key = (r["tablename"], r["rowkey"], r["family"], r["qualifier"])
            cells[key] = max(cells.get(key, (r["version"], r["value"])), (r["version"], r["value"]))
        return cells


@pytest.fixture(scope="module", params=FOLDERS)
def sensors(request):
    return Sensors(request.param)


def reading(text):
    with decimal.localcontext(prec=100_000):
        if text is None or not NUMBER.fullmatch(text.strip(" \t\n\x0b\x0c\r")):
            return None
        value = decimal.Decimal(text.strip()).quantize(decimal.Decimal(1).scaleb(-24), decimal.ROUND_HALF_UP)
        return value if abs(value) < 10**14 else None


def result(spark, sensors, name):
    return getattr(queries, name)(spark, table_folder(sensors.folder))


def test_acknowledged_keys_of_each_file(spark, sensors):
    acked = {f: sorted(keys, key=str.encode) for f, keys in sensors.acked.items() if keys}
    check(result(spark, sensors, "ack_sets"), acked.items())
    check(result(spark, sensors, "ack_counts"), [(f, len(keys)) for f, keys in acked.items()])
    estimates = dict(result(spark, sensors, "approx_ack_counts").collect())
    assert estimates.keys() == acked.keys()
    assert all(abs(estimates[f] - len(keys)) <= max(2, 0.05 * len(keys)) for f, keys in acked.items())


def test_batches_report_the_acknowledged_keys(spark, sensors):
    rows = result(spark, sensors, "batch_progress").collect()
    assert {r.batch_id for r in rows} == {0}  # one stored file makes one batch
    assert {r.filename: r.acked for r in rows} == {f: len(k) for f, k in sensors.acked.items() if k}


def test_destination_tables(spark, sensors):
    messages, columns, cells = Counter(), Counter(), defaultdict(set)
    for _, _, tablename, rowkey, found in sensors.accepted:
        messages[tablename] += 1
        columns[tablename] += len(found)
        cells[tablename] |= {(rowkey, name) for name in found}
    check(result(spark, sensors, "destination_tables"), [(t, n, columns[t]) for t, n in messages.items()])
    check(result(spark, sensors, "table_cell_counts"),
          [(t, len(cells[t]), len({rowkey for rowkey, _ in cells[t]})) for t in messages])


def test_messages_that_name_unlisted_files(spark, sensors):
    keys = defaultdict(list)
    for _, filename, _, rowkey, _ in sensors.accepted:
        if filename not in sensors.files:
            keys[filename].append(rowkey)
    check(result(spark, sensors, "unknown_file_messages"), [(f, len(k), len(set(k))) for f, k in keys.items()])


def test_rejected_messages(spark, sensors):
    counts = Counter((m["topic"], reason) for m, reason, _ in sensors.messages if reason)
    check(result(spark, sensors, "envelope_reject_counts"), [(*k, n) for k, n in counts.items()])
    arrivals = defaultdict(list)
    for m, reason, _ in sensors.messages:
        if reason == "bad_table":
            arrivals[json.loads(m["value"])["tablename"]].append(m["publish_ts"])
    check(result(spark, sensors, "unsafe_table_names"), [(t, len(ts), min(ts)) for t, ts in arrivals.items()])


def test_manifest_summaries(spark, sensors):
    statuses = Counter((f, "rejected" if s not in ("blank", "publishable") else s)
                       for f, _, _, s, _ in expected_lines(sensors.folder))
    check(result(spark, sensors, "manifest_counts"),
          [(f, len(sensors.manifest[f]), *[statuses[f, s] for s in ("publishable", "rejected", "blank")])
           for f in sensors.files])
    check(result(spark, sensors, "manifest_text"),
          [(f, ";".join(sorted(sensors.manifest[f], key=str.encode))) for f in sensors.files])


def test_causes_of_pending_keys(spark, sensors):
    reasons = defaultdict(set)
    for m, reason, _ in sensors.messages:
        if reason not in (None, "null_value", "not_utf8", "bad_json"):
            message = load_object(m["value"].decode())
            if isinstance(message.get("filename"), str) and isinstance(message.get("data"), dict):
                for rowkey in message["data"]:
                    reasons[message["filename"], rowkey].add(reason)
    check(result(spark, sensors, "pending_diagnosis"),
          [(f, k, "rejected" if reasons[f, k] else "never_arrived", sorted(reasons[f, k]))
           for f in sensors.files for k in sensors.manifest[f] - set(sensors.acked[f])])


def test_delivery_of_each_file(spark, sensors):
    times = defaultdict(list)
    for m, filename, _, rowkey, _ in sensors.accepted:
        times[filename].append((m["publish_ts"], rowkey))
    report, late = [], []
    for f in sensors.files:
        expected, acked, mine, done = sensors.manifest[f], set(sensors.acked[f]), times[f], sensors.completed(f)
        report.append((f, len(expected), len(expected & acked), len(acked - expected), len(mine),
                       len(mine) - len(acked), min(mine)[0] if mine else None, max(mine)[0] if mine else None, done))
        after = [k for ts, k in mine if done and ts > done]
        if after:
            late.append((f, len(after), len({k for k in after if sensors.acked[f][k] > done})))
    check(result(spark, sensors, "file_delivery_report"), report)
    check(result(spark, sensors, "after_completion_messages"), late)


def test_merged_store(spark, sensors):
    merged = {key: (version, False, value) for key, (version, value) in sensors.stored_cells().items()}
    for key, (ts, value) in sensors.incoming_cells().items():
        put = ((ts - EPOCH) // datetime.timedelta(milliseconds=1), True, value)
        merged[key] = max(merged.get(key, put), put)
    check(result(spark, sensors, "cell_upsert"), [(*k, value, version) for k, (version, _, value) in merged.items()])


def test_readings(spark, sensors):
    check(result(spark, sensors, "decimal_value"), [(*k, value, reading(value)) for k, (_, value)
                                                    in sensors.stored_cells().items() if k[0].startswith("vib:")])
    check(result(spark, sensors, "sensor_ingest"), [(*k, value, reading(value)) for k, (_, value)
                                                    in sensors.incoming_cells().items()])


@pytest.mark.parametrize("name, source", [("recommend_from_scan", "scanned_ratings"),
                                          ("stream_to_recommendations", "message_ratings")])
def test_recommendations_cover_the_most_active_users(spark, name, source):
    folder = table_folder("sf0.001")
    ratings = getattr(queries, source)(spark, folder).collect()
    events, items = Counter(r.user for r in ratings), {f"D{r.item:07d}" for r in ratings}
    users = sorted(events, key=lambda u: (-events[u], u))[:1000]
    got = {r.Uid: r.results.split(", ") for r in getattr(queries, name)(spark, folder).collect()}
    assert got.keys() == {f"U{u:07d}" for u in users}
    assert all(len(set(found)) == len(found) == 3 and set(found) <= items for found in got.values())


def test_custom_recommendations_are_ranked(spark):
    folder = table_folder("sf0.001")
    events = Counter(r.user for r in queries.ratings_extract(spark, folder).collect())
    users = sorted(events, key=lambda u: (-events[u], u))[:20]
    found = defaultdict(list)
    for r in queries.recommend_custom(spark, folder, rank=4, n_users=20, k=5).sort("user", "rank").collect():
        found[r.user].append((r.rank, -r.score, r.item))
    assert found.keys() == set(users)
    for rows in found.values():
        assert [rank for rank, _, _ in rows] == [1, 2, 3, 4, 5]
        assert [row[1:] for row in rows] == sorted(row[1:] for row in rows)
