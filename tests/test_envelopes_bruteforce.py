"""Envelope and sensor-file queries against a plain-Python restatement of their rules."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from cellwright.plans import queries
from tests.compare import diff, normalise, sort_key, spark_rows
from tests.conftest import table_folder

FOLDERS = ["sf0.001", "odd"]
TABLE_NAME = re.compile(r"([A-Za-z0-9_]+:)?[A-Za-z0-9_][A-Za-z0-9_.-]*")


def _reject_constant(name):
    raise ValueError(name)


def load_object(text):
    """Standard JSON object or None (no NaN/Infinity, nothing after the value)."""
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def classify_envelope(value):
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    obj = load_object(text)
    if obj is None:
        return "bad_json", None
    filename, tablename, data = obj.get("filename"), obj.get("tablename"), obj.get("data")
    if not isinstance(filename, str) or not isinstance(tablename, str) or not isinstance(data, dict):
        return "missing_field", None
    if len(data) != 1:
        return "row_count", None
    rowkey, columns = next(iter(data.items()))
    if (not isinstance(columns, dict) or any(not isinstance(v, str) for v in columns.values())
            or any(k.count(":") != 1 or k.split(":")[0] == "" for k in columns)):
        return "bad_cells", None
    if not TABLE_NAME.fullmatch(tablename):
        return "bad_table", None
    return None, (filename, tablename, rowkey, columns)


def rows_of(folder, table):
    return pq.read_table(os.path.join(table_folder(folder), f"{table}.parquet")).to_pylist()


def distinct_messages(folder):
    seen = {}
    for row in rows_of(folder, "sensor_messages"):
        seen.setdefault((row["topic"], row["partition"], row["offset"]), row)
    return list(seen.values())


def expected_envelope_parse(folder):
    out = []
    for m in distinct_messages(folder):
        reason, env = classify_envelope(m["value"])
        fields = (env[0], env[1], env[2], len(env[3])) if env else (None, None, None, None)
        out.append((m["topic"], m["partition"], m["offset"], m["publish_ts"], *fields, reason))
    return out


def expected_acks(folder):
    acks = {}
    for m in distinct_messages(folder):
        reason, env = classify_envelope(m["value"])
        if reason is None:
            key = (env[0], env[2])
            n, first = acks.get(key, (0, m["publish_ts"]))
            acks[key] = (n + 1, min(first, m["publish_ts"]))
    return [(f, r, n, t) for (f, r), (n, t) in acks.items()]


def strip(text):
    return text.strip()


def expected_lines(folder):
    listed = {r["filename"] for r in rows_of(folder, "sensor_files")}
    out = []
    for r in rows_of(folder, "sensor_file_lines"):
        if r["filename"] not in listed:
            continue
        line = strip(r["line"])
        if line == "":
            status, rowkey = "blank", None
        else:
            obj = load_object(line)
            if obj is None:
                status, rowkey = "bad_json", None
            elif not isinstance(obj.get("data"), dict):
                status, rowkey = "no_data", None
            elif len(obj["data"]) == 0:
                status, rowkey = "empty_data", None
            else:
                status, rowkey = "publishable", next(iter(obj["data"]))
        out.append((r["filename"], r["line_no"], line, status, rowkey))
    return out


def expected_manifest(folder):
    counts = {}
    for filename, _, _, status, rowkey in expected_lines(folder):
        if status == "publishable":
            counts[(filename, rowkey)] = counts.get((filename, rowkey), 0) + 1
    return [(f, r, n) for (f, r), n in counts.items()]


def check(got_df, want):
    got = spark_rows(got_df)
    want = sorted((tuple(normalise(v) for v in row) for row in want), key=sort_key)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_parse(spark, folder):
    check(queries.envelope_parse(spark, table_folder(folder)), expected_envelope_parse(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_to_cells(spark, folder):
    want = []
    for m in distinct_messages(folder):
        reason, env = classify_envelope(m["value"])
        if reason is None:
            for name, value in env[3].items():
                family, qualifier = name.split(":")
                want.append((m["topic"], m["partition"], m["offset"], env[1], env[2],
                             family, qualifier, value))
    check(queries.envelope_to_cells(spark, table_folder(folder)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ack_project(spark, folder):
    check(queries.ack_project(spark, table_folder(folder)), expected_acks(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_rejects(spark, folder):
    want = [(f, n, s) for f, n, _, s, _ in expected_lines(folder)
            if s not in ("blank", "publishable")]
    check(queries.publish_rejects(spark, table_folder(folder)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_manifest_build(spark, folder):
    check(queries.manifest_build(spark, table_folder(folder)), expected_manifest(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_publish_envelopes(spark, folder):
    got = queries.file_publish(spark, table_folder(folder)).collect()
    want = {(f, n): (line, rowkey) for f, n, line, s, rowkey in expected_lines(folder)
            if s == "publishable"}
    assert len(got) == len(want)
    for row in got:
        line, rowkey = want[(row["filename"], row["line_no"])]
        expected = json.loads(line)
        expected["filename"] = row["filename"]
        expected["tablename"] = "vib:" + row["filename"].split("/")[-2]
        assert json.loads(row["envelope"]) == expected
        assert row["rowkey"] == rowkey and row["tablename"] == expected["tablename"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_pending_and_completion(spark, folder):
    acked = {(f, r) for f, r, _, _ in expected_acks(folder)}
    manifest = expected_manifest(folder)
    pending = [(f, r) for f, r, _ in manifest if (f, r) not in acked]
    check(queries.pending_rowkeys(spark, table_folder(folder)), pending)
    status = []
    for r in rows_of(folder, "sensor_files"):
        expected = sum(1 for f, _, _ in manifest if f == r["filename"])
        missing = sum(1 for f, _ in pending if f == r["filename"])
        status.append((r["filename"], expected, missing, missing == 0))
    check(queries.completion_tracking(spark, table_folder(folder)), status)
