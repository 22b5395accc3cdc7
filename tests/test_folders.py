"""Jobs over folders of text files, and how well recommendations predict."""

import os
from collections import Counter, defaultdict

from cellwright.operators.recommend import hit_rates
from cellwright.plans import jobs, queries
from cellwright.sources.lines import read_line_folder
from cellwright.streaming.cell_store import CellStore
from tests.compare import spark_rows
from tests.conftest import table_folder


def write(folder, files):
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)


def test_lines_are_numbered_in_each_file(spark, scratch_dir):
    write(scratch_dir, {"a b/x+1%20é.txt": b"one\r\n\nthree", "empty.txt": b"", "z.txt": b"only\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4b")  # several parts for one file
    try:
        listing, lines = read_line_folder(spark, scratch_dir)
        assert {tuple(r) for r in listing.collect()} == {
            ("a b/x+1%20é.txt", 11, 3), ("empty.txt", 0, 0), ("z.txt", 5, 1)}
        assert sorted(map(tuple, lines.collect())) == [
            ("a b/x+1%20é.txt", 1, "one\r"), ("a b/x+1%20é.txt", 2, ""), ("a b/x+1%20é.txt", 3, "three"),
            ("z.txt", 1, "only")]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_loading_cell_files_again_changes_nothing(spark, scratch_dir):
    source, target, rejects = (os.path.join(scratch_dir, name) for name in ("in", "cells", "rejects"))
    write(source, {"a.csv": b"k1,A,name,x\nk2,A,name,y\nshort,line\n", "b.csv": b"k1,A,name,x\r\n\n", "c.csv": b""})
    reports = []
    for _ in range(2):
        reports.append({tuple(r) for r in jobs.bulk_folder_load(spark, source, target, "people", rejects).collect()})
        assert spark.read.parquet(target).count() == 2
        assert spark.read.parquet(rejects).count() == 2
    assert reports[0] == reports[1] == {("a.csv", 3, 2, 1, 1), ("b.csv", 2, 1, 1, 1), ("c.csv", 0, 0, 0, 0)}


def test_loading_sensor_files_again_changes_nothing(spark, scratch_dir):
    path = lambda name: os.path.join(scratch_dir, name)
    # Made-up readings: one good line, one with a column name that the ingest rejects, one cut off.
    write(path("in"), {"incoming/m1/a.jsonl": b'{"data": {"k1": {"INFO:x": "1", "INFO:y": "2"}}}\n'
                                              b'{"data": {"k2": {"INFO": "1"}}}\n\n{"data": \n',
                       "incoming/m1/b.jsonl": b""})
    for _ in range(2):
        report = jobs.sensor_folder_load(spark, path("in"), path("out"), path("registry"), path("ckpt"), "vib",
                                         topic_folder=path("topic"))
        assert {tuple(r) for r in report.collect()} == {
            ("incoming/m1/a.jsonl", 92, 4, 2, 2, 1, False, 2), ("incoming/m1/b.jsonl", 0, 0, 0, 0, 0, True, 0)}
        assert spark.read.parquet(path("out/rejected_lines")).count() == 1


def test_merged_cells_are_written(spark, scratch_dir):
    folder, target = table_folder("sf0.001"), os.path.join(scratch_dir, "merged")
    stored, messages = (spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
                        for name in ("store_cells", "sensor_messages"))
    want = spark_rows(queries.cell_upsert(spark, folder))
    for _ in range(2):  # merging again changes nothing
        jobs.merge_cells(spark, stored, messages, target)
        assert spark_rows(CellStore(target).cells(spark)) == want


def test_newest_ratings_are_held_out(spark):
    folder = table_folder("sf0.001")
    version = defaultdict(int)
    for r in spark.read.parquet(os.path.join(folder, "store_cells.parquet")).where(
            "tablename = 'user_behavior'").collect():
        version[r.rowkey] = max(version[r.rowkey], r.version)
    rows = defaultdict(list)
    for r in queries.active_user_ratings(spark, folder).collect():
        rows[r.user].append((version[r.rowkey], r.rowkey, r.item))
    held = {user: max(mine) for user, mine in rows.items() if len(mine) > 1}
    trained = Counter(r[2] for user, mine in rows.items() for r in mine if r != held.get(user))
    popular = sorted(trained, key=lambda item: (-trained[item], item))[:3]
    evaluated = queries.recommend_evaluate(spark, folder).persist()
    got = {r.user: r for r in evaluated.collect()}
    assert set(got) == set(held)
    for user, r in got.items():
        assert (r.held_item, r.trained) == (held[user][2], len(rows[user]) - 1)
        assert len(set(r.items)) == 3 and set(r.items) <= set(trained)
        assert r.hit == (r.held_item in r.items) and r.popular_hit == (r.held_item in popular)
    assert hit_rates(evaluated).first().users == len(held)
