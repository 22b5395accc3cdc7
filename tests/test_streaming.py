"""Stream jobs: results do not depend on batch boundaries, replays or restarts."""

import glob
import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellwright.plans import queries
from cellwright.sources.messages import message_files_stream
from cellwright.streaming.behavior_ingest import BehaviorIngest
from cellwright.streaming.sensor_ingest import SensorIngest
from tests.compare import diff, spark_rows
from tests.conftest import table_folder


def split_messages(table: str, out_dir: str, parts: int) -> str:
    """Write the table as ``parts`` files, oldest first, so a file stream sees several batches."""
    data = pq.read_table(os.path.join(table_folder("sf0.001"), f"{table}.parquet"))
    os.makedirs(out_dir, exist_ok=True)
    step = -(-data.num_rows // parts)
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))
    return out_dir


def run_behavior(spark, source, root, max_files, stop_after=None):
    job = BehaviorIngest(os.path.join(root, "tables"))
    stream = message_files_stream(spark, source, max_files_per_trigger=max_files)
    query = job.start(stream, os.path.join(root, "checkpoint"), {"availableNow": True})
    query.awaitTermination()
    return job


def test_behavior_ingest_is_dense_and_batch_independent(spark, scratch_dir):
    source = split_messages("behavior_messages", os.path.join(scratch_dir, "in"), 4)
    job = run_behavior(spark, source, os.path.join(scratch_dir, "a"), max_files=1)
    cells = job.cells(spark)
    assert job.sequence_log(spark).count() == 4

    # Dense keys 0..N-1, one per accepted message, four cells each.
    per_key = cells.groupBy("rowkey").agg(F.count(F.lit(1)).alias("n"),
                                          F.countDistinct("topic", "partition", "offset").alias("m"))
    n = per_key.count()
    assert per_key.where("n != 4 OR m != 1").count() == 0
    keys = sorted(int(r.rowkey) for r in per_key.select("rowkey").collect())
    assert keys == list(range(n))

    # Same cells as the batch parse, whatever the batch boundaries.
    single = run_behavior(spark, source, os.path.join(scratch_dir, "b"), max_files=100)
    coords = ["topic", "partition", "offset", "qualifier", "value"]
    assert spark_rows(cells.select(*coords)) == spark_rows(single.cells(spark).select(*coords))
    parsed = queries.behavior_parse(spark, table_folder("sf0.001")).where("reject_reason IS NULL")
    assert n == parsed.count()

    # Keys grow with offset inside each partition.
    msgs = cells.select("topic", "partition", "offset", F.col("rowkey").cast("long").alias("k")) \
        .distinct().orderBy("topic", "partition", "offset").collect()
    last = {}
    for r in msgs:
        assert last.get((r.topic, r.partition), -1) < r.k
        last[(r.topic, r.partition)] = r.k


def test_behavior_ingest_replayed_batch_changes_nothing(spark, scratch_dir):
    source = split_messages("behavior_messages", os.path.join(scratch_dir, "in"), 2)
    job = run_behavior(spark, source, os.path.join(scratch_dir, "a"), max_files=1)
    before = spark_rows(job.cells(spark).drop("batch_id"))
    first = spark.read.parquet(os.path.join(source, "part-000.parquet"))
    job.process_batch(first, 0)
    assert spark_rows(job.cells(spark).drop("batch_id")) == before
    # Counts kept per batch add up to a full count.
    want = spark_rows(queries.raw_user_activity(spark, table_folder("sf0.001")))
    assert spark_rows(job.user_activity(spark)) == want


def test_only_cell_columns_that_repeat_get_a_dictionary(spark, scratch_dir):
    messages = spark.read.parquet(os.path.join(table_folder("sf0.001"), "behavior_messages.parquet"))
    job = BehaviorIngest(os.path.join(scratch_dir, "tables"))
    job.process_batch(messages, 0)
    part = pq.ParquetFile(glob.glob(os.path.join(job.stored("cells").folder((0, 0)), "*.parquet"))[0]).metadata.row_group(0)
    columns = [part.column(i) for i in range(part.num_columns)]
    plain = {c.path_in_schema for c in columns if not any("DICTIONARY" in e for e in c.encodings)}
    assert plain == {"offset", "rowkey", "value", "version"}


def test_behavior_ingest_resumes_after_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    data = pq.read_table(os.path.join(table_folder("sf0.001"), "behavior_messages.parquet"))
    os.makedirs(source)
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), os.path.join(source, "part-000.parquet"))
    root = os.path.join(scratch_dir, "a")
    run_behavior(spark, source, root, max_files=1)
    pq.write_table(data.slice(half), os.path.join(source, "part-001.parquet"))
    job = run_behavior(spark, source, root, max_files=1)
    assert job.sequence_log(spark).count() == 2
    whole = run_behavior(spark, source, os.path.join(scratch_dir, "b"), max_files=100)
    assert job.cells(spark).count() == whole.cells(spark).count()
    keys = job.cells(spark).select(F.col("rowkey").cast("long")).distinct()
    n = keys.count()
    assert keys.agg(F.min("rowkey"), F.max("rowkey")).first() == (0, n - 1)


def test_sensor_ingest_matches_batch_queries(spark, scratch_dir):
    folder = table_folder("sf0.001")
    source = split_messages("sensor_messages", os.path.join(scratch_dir, "in"), 3)
    registry = os.path.join(scratch_dir, "registry")
    queries._register_listed_files(spark, folder, registry)
    job = SensorIngest(os.path.join(scratch_dir, "tables"), registry)
    stream = message_files_stream(spark, source, max_files_per_trigger=1)
    job.start(stream, os.path.join(scratch_dir, "checkpoint"),
              {"availableNow": True}).awaitTermination()

    got_status = spark_rows(job.completion_status(spark))
    want_status = spark_rows(queries.completion_tracking(spark, folder))
    assert got_status == want_status, diff(got_status, want_status)

    got_cells = spark_rows(job.final_cells(spark))
    want_cells = spark_rows(queries.sensor_ingest(spark, folder))
    assert got_cells == want_cells, diff(got_cells, want_cells)
    assert job.progress(spark).select("batch_id").distinct().count() == 3

    # A file registered again is pending in full until new acknowledgements arrive.
    regs = spark.read.parquet(os.path.join(registry, "registrations"))
    done = [r.filename for r in job.completion_status(spark)
            .where("complete AND expected > 0").collect()]
    assert done
    from cellwright.operators import files as file_ops
    from cellwright.operators import registry as registry_ops
    classified = file_ops.classify_lines(spark.read.parquet(
        os.path.join(folder, "sensor_file_lines.parquet")).where(F.col("filename") == done[0]))
    manifest_rows = file_ops.manifest(classified)
    registry_ops.register(spark, registry, manifest_rows.select("filename").distinct(), manifest_rows)
    again = job.completion_status(spark).where(F.col("filename") == done[0]).first()
    assert again.pending == again.expected and not again.complete
    assert regs.count() > 0


def test_progress_counts_what_is_written(spark, scratch_dir, capsys):
    folder = table_folder("sf0.001")
    registry = os.path.join(scratch_dir, "registry")
    queries._register_listed_files(spark, folder, registry)
    job = SensorIngest(os.path.join(scratch_dir, "tables"), registry, show_progress=True)
    messages = spark.read.parquet(os.path.join(folder, "sensor_messages.parquet"))
    job.process_batch(messages, 0)
    cells, rejects = job.table("cells").batch(spark, 0).count(), job.rejects(spark).count()
    assert f"batch 0: {cells} cells written, {rejects} messages rejected" in capsys.readouterr().out


def test_each_table_of_a_batch_has_one_file(spark, scratch_dir):
    """However many tasks read the messages, or files would grow with tables times tasks."""
    folder = table_folder("sf0.001")
    registry = os.path.join(scratch_dir, "registry")
    queries._register_listed_files(spark, folder, registry)
    job = SensorIngest(os.path.join(scratch_dir, "tables"), registry)
    job.process_batch(spark.read.parquet(os.path.join(folder, "sensor_messages.parquet")), 0)
    files = glob.glob(os.path.join(job.table("cells").folder((0, 0)), "tablename=*", "*.parquet"))
    assert len(files) == len({os.path.dirname(f) for f in files}) > 1


def test_sensor_ingest_replayed_batch_changes_nothing(spark, scratch_dir):
    folder = table_folder("sf0.001")
    source = split_messages("sensor_messages", os.path.join(scratch_dir, "in"), 2)
    registry = os.path.join(scratch_dir, "registry")
    queries._register_listed_files(spark, folder, registry)
    job = SensorIngest(os.path.join(scratch_dir, "tables"), registry)
    stream = message_files_stream(spark, source, max_files_per_trigger=1)
    job.start(stream, os.path.join(scratch_dir, "checkpoint"),
              {"availableNow": True}).awaitTermination()
    before = (spark_rows(job.final_cells(spark)), spark_rows(job.completion_status(spark)),
              spark_rows(job.acks(spark)))
    job.process_batch(spark.read.parquet(os.path.join(source, "part-000.parquet")), 0)
    after = (spark_rows(job.final_cells(spark)), spark_rows(job.completion_status(spark)),
             spark_rows(job.acks(spark)))
    assert before == after
