"""A watched folder takes every file once, also when a batch stops half-way."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from cellwright.streaming import drop_folder
from cellwright.streaming.drop_folder import FolderWatch

LINE = '{"data": {"%s": {"INFO:a": "1"}}}'  # made-up readings


def drop(root, files):
    for name, text in files.items():
        path = os.path.join(root, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(text)


@pytest.mark.parametrize("stop_at", ["file_publish", "path_exists"])
def test_stopped_batch_goes_on(spark, scratch_dir, monkeypatch, stop_at):
    """Stops before publishing, or after it and before the first file is moved."""
    path = lambda name: os.path.join(scratch_dir, name)
    first = {"m1/a b.jsonl": (LINE % "k1").encode() + b"\r\nnot JSON\n\n" + (LINE % "k2").encode(), "m1/empty.jsonl": b""}
    drop(scratch_dir, first)
    watch = FolderWatch(path("in"), path("done"), path("registry"), path("state"), "vib", topic_folder=path("topic"))
    run = lambda: watch.start(spark, path("checkpoint"), {"availableNow": True}).awaitTermination()

    def stop(*args, **settings):
        raise RuntimeError("stopped half-way")

    with monkeypatch.context() as patch:
        patch.setattr(drop_folder, stop_at, stop)
        with pytest.raises(StreamingQueryException, match="stopped half-way"):
            run()
    assert os.path.exists(path("in/m1/a b.jsonl"))
    later = {"m2/c.jsonl": (LINE % "k1").encode()}
    drop(scratch_dir, later)
    run()
    run()
    assert {tuple(r) for r in watch.report(spark).collect()} == {
        ("m1/a b.jsonl", 1, 2, 2, True), ("m1/empty.jsonl", 1, 0, 0, True), ("m2/c.jsonl", 1, 1, 1, True)}
    assert spark.read.parquet(path("state/rejected_lines")).count() == 1
    for name, text in {**first, **later}.items():
        with open(path("done/" + name), "rb") as file:
            assert file.read() == text
