"""Hand-made rows for the edge cases of each rule."""

import datetime
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwright.functions.ids import encode_id, whole_number
from cellwright.functions.json import json_object
from cellwright.functions.rowkeys import salted_rowkey
from cellwright.operators import behavior, bulk, cells, envelopes, scanned
from cellwright.operators import recommend as rec
from cellwright.plans import queries
from tests.conftest import table_folder

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, publish_ts timestamp_ntz, value binary"
T0 = datetime.datetime(2026, 1, 1)
SEP = "\x01"


def messages(spark, values):
    rows = [("t", 0, i, T0, None if v is None else (v if isinstance(v, bytes) else v.encode()))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_behavior_parse_and_ratings(spark):
    values = [
        f"U0000001{SEP}1{SEP}D0000010{SEP}t1",
        f"U0000002{SEP}1{SEP}D0000010",                 # three fields
        f"U0000002{SEP}1{SEP}D0000010{SEP}t3{SEP}z",    # five fields
        "",                                            # one field
        f"U0000002{SEP}1{SEP}D0000010{SEP}",           # empty fourth field
        f"U0000003{SEP}x{SEP}D0000010{SEP}t4",         # not a rating
        f"U0000003{SEP}1.0{SEP}D0000010{SEP}t5",
        f"UU7{SEP} 2{SEP}9{SEP}t6",
        f"U12345678{SEP}+3{SEP}D0000001{SEP}t7",
        f"U3000000000{SEP}1{SEP}D0000001{SEP}t8",      # beyond 32 bits
        f"u0000001{SEP}1{SEP}D0000001{SEP}t9",         # lower-case prefix
        f"U００１{SEP}1{SEP}D0000001{SEP}t10",           # full-width digits
        None,
        b"\xff\xfe",
    ]
    parsed = {r.offset: r for r in behavior.behavior_records(messages(spark, values)).collect()}
    assert [parsed[i].reject_reason for i in (1, 2, 3, 12, 13)] == \
        ["field_count", "field_count", "field_count", "null_value", "not_utf8"]
    assert parsed[4].time == "" and parsed[4].reject_reason is None
    ratings = {r.offset: (r.user, r.item, r.rating)
               for r in behavior.message_ratings(messages(spark, values)).collect()}
    assert ratings == {0: (1, 10, 1), 4: (2, 10, 1), 7: (7, 9, 2), 8: (12345678, 1, 3)}


def test_whole_number_and_id_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("\t-5\r",), ("07",), ("1_0",), ("0x10",), ("",),
                                ("2147483648",), ("-2147483648",)], "s string")
    assert [r[0] for r in df.select(whole_number(F.col("s"))).collect()] == \
        [12, -5, 7, None, None, None, None, -2147483648]
    ids = spark.createDataFrame([(7,), (12345678,), (-5,), (None,)], "n int")
    assert [r[0] for r in ids.select(encode_id(F.col("n"), "U")).collect()] == \
        ["U0000007", "U12345678", "U-000005", None]


def test_envelope_checks(spark):
    good = {"data": {"072019-01-01 00:01:07": {"INFO:0x00010001": "0.25", "INFO:q": "1e-05"}},
            "filename": "data/csv_0.txt", "tablename": "csv:t0"}

    def env(**changes):
        obj = dict(good, **changes)
        return json.dumps({k: v for k, v in obj.items() if v is not ...})

    values = [
        env(),
        env(data={"k": {}}),                                   # no columns: accepted, acked
        env(data={}),                                          # zero row keys
        env(data={"a": {}, "b": {}}),                          # two row keys
        env(filename=...),                                     # missing field
        env(filename=3),                                       # not a string
        env(data={"k": {"INFO": "1"}}),                        # no colon
        env(data={"k": {"a:b:c": "1"}}),                       # two colons
        env(data={"k": {":x": "1"}}),                          # nothing before the colon
        env(data={"k": {"INFO:x": 1}}),                        # value not a string
        env(tablename="bad name"),
        env(tablename="..") ,
        '{"data": {"k": {}}, "filename": "f", "tablename": "t"} trailing',
        '{"data": {"k": {}}, "filename": "f", "tablename": "t"',
        '{"data": {"k": {"INFO:a": "1"}, "k": {"INFO:b": "2"}}, "filename": "f", "tablename": "t"}',
        env(data={"k": {"INFO:": ""}}),                        # empty qualifier is fine
    ]
    got = {r.offset: r for r in envelopes.envelope_records(messages(spark, values)).collect()}
    reasons = [got[i].reject_reason for i in range(len(values))]
    assert reasons == [None, None, "row_count", "row_count", "missing_field", "missing_field",
                       "bad_cells", "bad_cells", "bad_cells", "bad_cells", "bad_table",
                       "bad_table", "bad_json", "bad_json", None, None]
    assert got[0].cells == 2 and got[1].cells == 0 and got[14].columns == {"INFO:b": "2"}
    cell_rows = envelopes.envelope_cells(envelopes.envelope_records(messages(spark, values)))
    assert {(r.family, r.qualifier) for r in cell_rows.where("offset = 15").collect()} == \
        {("INFO", "")}


def test_bulk_lines(spark):
    rows = [("a.csv", 1, "﻿3,A,name,alpha\r"), ("a.csv", 2, "13,A,name,beta"),
            ("a.csv", 3, "5,A,name"), ("a.csv", 4, "5,A,name,x,y"), ("a.csv", 5, ",A,name,x"),
            ("b.csv", 1, "3,A,name,gamma"), ("b.csv", 2, " 3,A,name,delta")]
    lines = spark.createDataFrame(rows, "source string, line_no bigint, line string")
    parsed = {(r.source, r.line_no): r for r in bulk.parse_bulk_lines(lines).collect()}
    assert parsed[("a.csv", 1)].rowkey == "3" and parsed[("a.csv", 1)].value == "alpha"
    assert [parsed[("a.csv", n)].reject_reason for n in (3, 4, 5)] == \
        ["field_count", "field_count", "empty_key"]
    loaded = {(r.rowkey, r.qualifier): r.value
              for r in bulk.load_result(bulk.parse_bulk_lines(lines)).collect()}
    assert loaded == {("3", "name"): "gamma", ("13", "name"): "beta", (" 3", "name"): "delta"}


def test_cells_pivot_latest_and_family(spark):
    schema = "tablename string, rowkey string, family string, qualifier string, value string, version bigint"
    rows = [("user_behavior", "0", "INFO", "Uid", "U0000001", 1),
            ("user_behavior", "0", "INFO", "Uid", "U0000009", 5),
            ("user_behavior", "0", "META", "Uid", "U0000002", 2),
            ("user_behavior", "0", "INFO", "Aid", "D0000010", 1),
            ("user_behavior", "0", "INFO", "behavior", "1", 1),
            ("user_behavior", "1", "INFO", "uid", "U0000003", 1),
            ("user_behavior", "1", "INFO", "Src", "x", 1)]
    df = spark.createDataFrame(rows, schema)
    got = {r.rowkey: r for r in cells.cells_to_row(df).collect()}
    assert got["0"].Uid == "U0000002" and got["1"].Uid is None and got["1"].Aid is None
    assert [(r.rowkey, r.user, r.item, r.rating) for r in cells.stored_ratings(df).collect()] == \
        [("0", 2, 10, 1)]
    scan = cells.scan_rows(df).where("rowkey = '1'").first()
    assert [c.qualifier for c in scan.cells] == ["Src", "uid"]


def test_scanned_rows(spark):
    # Made-up scanned rows for the test, one with a line cut short.
    good = "\n".join([json.dumps({"columnFamily": "INFO", "qualifier": "Aid", "value": "D0000010"}),
                      json.dumps({"columnFamily": "INFO", "qualifier": "Uid", "value": "U0000001"}),
                      json.dumps({"columnFamily": "INFO", "qualifier": "behavior", "value": "1"}),
                      json.dumps({"columnFamily": "META", "qualifier": "Uid", "value": "U0000002"})])
    bad = good + '\n{"qualifier": "Ti'
    rows = spark.createDataFrame([("r1", good), ("r2", bad)], "rowkey string, text string")
    assert scanned.scanned_cells(rows).where("rowkey = 'r2'").count() == 0
    assert scanned.scanned_cells(rows).count() == 4
    assert [(r.user, r.item, r.rating) for r in scanned.scanned_ratings(rows).collect()] == \
        [(2, 10, 1)]


def test_salted_rowkey(spark):
    df = spark.createDataFrame([(datetime.datetime(2019, 1, 1, 0, 1, 7),)], "ts timestamp_ntz")
    assert df.select(salted_rowkey(F.col("ts"))).first()[0] == "072019-01-01 00:01:07"


def test_recommendation_format(spark):
    recs = spark.createDataFrame([(1, 2, 2), (1, 1, 10), (1, 3, 12345678)],
                                 "user int, rank int, item int")
    assert rec.format_recommendations(recs).collect()[0].asDict() == \
        {"Uid": "U0000001", "results": "D0000010, D0000002, D12345678"}


@pytest.fixture(scope="module")
def fitted(spark):
    folder = table_folder("sf0.001")
    training = rec.active_user_ratings(queries.ratings_extract(spark, folder))
    model = rec.train(training)
    return training.toPandas(), model


def test_als_user_factor_law(spark, fitted):
    ratings, model = fitted
    users = {r.id: r.features[0] for r in model.userFactors.collect()}
    items = {r.id: r.features[0] for r in model.itemFactors.collect()}
    s2 = sum(y * y for y in items.values())
    for user, group in ratings.groupby("user"):
        y = np.array([items[i] for i in group["item"]], dtype=float)
        r = group["rating"].to_numpy(dtype=float)
        pos = r > 0
        s1 = ((1 + 0.01 * r[pos]) * y[pos]).sum()
        s3 = (np.abs(r) * y * y).sum()
        x = s1 / (s2 + 0.01 * s3 + 0.01 * pos.sum())
        assert abs(users[user] - x) <= 1e-4 * max(abs(x), 1e-12)


def test_rank1_top_k_equals_brute_force(spark, fitted):
    _, model = fitted
    items = sorted((r.id, r.features[0]) for r in model.itemFactors.collect())
    got = {}
    for r in rec.top_k(model, 3).collect():
        got.setdefault(r.user, []).append((r.rank, r.item, r.score))
    for u in model.userFactors.collect():
        x = u.features[0]
        best = sorted(items, key=lambda it: (-(x * it[1]), it[0]))[:3]
        listed = sorted(got[u.id])
        assert [i for _, i, _ in listed] == [i for i, _ in best]
        for (_, item, score), (_, y) in zip(listed, best):
            assert abs(score - x * y) <= 1e-5 * max(abs(x * y), 1e-12)


def test_plans_have_no_python_udf(spark):
    folder = table_folder("sf0.001")
    for name in ["envelope_parse", "message_ratings", "cells_to_row", "scanned_ratings",
                 "bulk_load", "file_publish", "sequence_rowkey"]:
        plan = getattr(queries, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sequence_numbering_spreads_over_partitions(spark):
    """Messages are numbered within offset ranges; only one count per topic partition meets in one task."""
    plan = queries.sequence_rowkey(spark, table_folder("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString().splitlines()
    numbering = [line for line in plan if "row_number()" in line and "Window [" in line]
    assert numbering and all("_seq_range#" in line.split("windowspecdefinition(")[1] for line in numbering)
    assert any("hashpartitioning(topic#" in line and "_seq_range#" in line for line in plan)
    single = [i for i, line in enumerate(plan) if "Exchange SinglePartition" in line]
    assert len(single) == 1 and "HashAggregate" in plan[single[0] + 1]


def test_envelope_build_repeated_names_and_whole_table(spark):
    schema = "tablename string, rowkey string, family string, qualifier string, value string, version bigint"
    rows = [("vib:m1", "k", "a:b", "c", "1", 1), ("vib:m1", "k", "a", "b:c", "2", 1),
            ("vib:m1", "k", "INFO", "x", "3", 1), ("vib:m1", "k", "INFO", "x", "4", 2)]
    got = cells.envelopes_from_cells(cells.latest_cells(spark.createDataFrame(rows, schema)))
    assert json.loads(got.first().envelope) == {"data": {"k": {"a:b:c": "1", "INFO:x": "4"}}}

    folder = table_folder("sf0.001")
    latest = queries.cell_latest(spark, folder).where(F.col("tablename").startswith("vib:"))
    want = {}
    for r in latest.collect():
        want.setdefault((r.tablename, r.rowkey), {})[f"{r.family}:{r.qualifier}"] = r.value
    built = {(r.tablename, r.rowkey): json.loads(r.envelope)
             for r in queries.envelope_build(spark, folder).collect()}
    assert built == {k: {"data": {k[1]: v}} for k, v in want.items()}


def test_json_object_must_be_the_whole_text(spark):
    whole = ['{}', ' {"a":1} ', '{"a":[1]}', '{"a":"]"}']
    more = ['{"a":1} x', '{"a":1},null', '{"a":1},{}', '{"a":1}]', '{"a":1}],[1', '{"a":[1]},2', '{"a":1}}', '{"a":', '[{}]']
    rows = spark.createDataFrame([(t,) for t in whole + more], "text string")
    assert {r.text for r in rows.where(json_object(F.col("text")).isNotNull()).collect()} == set(whole)
