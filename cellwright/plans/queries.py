"""Named queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds ``<name>.parquet`` tables: behavior_messages, behavior_log_lines,
store_cells, scanned_rows, sensor_files, sensor_file_lines, sensor_messages and
bulk_cell_lines. Queries that train a model or run a stream do that work when
called and return a DataFrame over its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.functions.text import strip_unicode
from cellwright.operators import behavior, bulk, cells, envelopes, files, scanned, tracking
from cellwright.operators import recommend as rec
from cellwright.operators import registry as registry_ops
from cellwright.plans import jobs
from cellwright.session import fresh_work_dir, join_path
from cellwright.sources.tables import MESSAGE_SCHEMA, read_table, stream_table
from cellwright.streaming.behavior_ingest import BehaviorIngest
from cellwright.streaming.cell_store import CellStore
from cellwright.streaming.sensor_ingest import SensorIngest


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Behaviour stream ---------------------------------------------------------

def behavior_parse(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.behavior_records(_table(spark, folder, "behavior_messages"))


def behavior_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.reject_counts(behavior_parse(spark, folder))


def message_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.message_ratings(_table(spark, folder, "behavior_messages"))


def raw_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.user_activity(message_ratings(spark, folder))


def raw_top_users(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.top_users(raw_user_activity(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.duplicate_deliveries(_table(spark, folder, "behavior_messages"))


def behavior_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits by event time, a visit ending where 30 minutes pass without an event."""
    return behavior.sessions(_table(spark, folder, "behavior_messages"))


def user_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.user_item_counts(message_ratings(spark, folder))


def sequence_rowkey(spark: SparkSession, folder: str) -> DataFrame:
    numbered = behavior.sequence_accepted(_table(spark, folder, "behavior_messages"))
    return numbered.select(*behavior.COORDINATES, "seq",
                           F.col("seq").cast("string").alias("rowkey"))


def behavior_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a replay of the behaviour log files sends: each line stripped, blanks kept."""
    lines = _table(spark, folder, "behavior_log_lines")
    return lines.select("filename", "line_no", strip_unicode(F.col("line")).alias("value"))


# Cell store ----------------------------------------------------------------

def cell_latest(spark: SparkSession, folder: str) -> DataFrame:
    return cells.latest_cells(_table(spark, folder, "store_cells"))


def cell_scan(spark: SparkSession, folder: str, table: str = cells.BEHAVIOR_TABLE) -> DataFrame:
    return cells.scan_rows(_table(spark, folder, "store_cells"), table)


def cells_to_row(spark: SparkSession, folder: str) -> DataFrame:
    return cells.cells_to_row(_table(spark, folder, "store_cells"))


def ratings_extract(spark: SparkSession, folder: str) -> DataFrame:
    return cells.stored_ratings(_table(spark, folder, "store_cells"))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.user_activity(ratings_extract(spark, folder))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.top_users(user_activity(spark, folder))


def active_user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rec.active_user_ratings(ratings_extract(spark, folder)) \
        .select("rowkey", "user", "item", "rating")


def overwritten_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cells.overwritten_rows(_table(spark, folder, "store_cells"))


def store_table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return cells.table_sizes(_table(spark, folder, "store_cells"))


def id_decode(spark: SparkSession, folder: str) -> DataFrame:
    return cells.decoded_ids(_table(spark, folder, "store_cells"))


def id_encode(spark: SparkSession, folder: str) -> DataFrame:
    return cells.encoded_ids(ratings_extract(spark, folder))


def decimal_value(spark: SparkSession, folder: str) -> DataFrame:
    return cells.sensor_readings(cells.sensor_cells(_table(spark, folder, "store_cells")))


def envelope_build(spark: SparkSession, folder: str) -> DataFrame:
    return cells.envelopes_from_cells(cells.sensor_cells(_table(spark, folder, "store_cells")))


def rowkey_time(spark: SparkSession, folder: str) -> DataFrame:
    return cells.sensor_rowkey_times(_table(spark, folder, "store_cells"))


def cell_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store cells merged with the cells of accepted sensor envelopes."""
    return cells.merge_envelopes(_table(spark, folder, "store_cells"), _table(spark, folder, "sensor_messages"))


def sensor_range_scan(spark: SparkSession, folder: str, start: str = "2026-10-07 00:00:00",
                      stop: str = "2026-10-08 00:00:00") -> DataFrame:
    """Stored readings of a time range across all machines."""
    return cells.sensor_range(_table(spark, folder, "store_cells"), start, stop)


def store_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the sensor stream into the existing cell store and report what changed in each table."""
    root = fresh_work_dir(spark, "cell-store")
    store = CellStore(join_path(root, "store"))
    store.create(_table(spark, folder, "store_cells"))
    stream = stream_table(spark, folder, "sensor_messages", MESSAGE_SCHEMA)
    store.merge_stream(stream, join_path(root, "checkpoint"), {"availableNow": True}).awaitTermination()
    return store.changes(spark)


# Scanned rows ----------------------------------------------------------------

def scanned_cells(spark: SparkSession, folder: str) -> DataFrame:
    return scanned.scanned_cells(_table(spark, folder, "scanned_rows"))


def scanned_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return scanned.scanned_ratings(_table(spark, folder, "scanned_rows"))


# Recommendations ---------------------------------------------------------------

def _trained(ratings: DataFrame, n_users: int = rec.TOP_USERS, k: int = 3,
             settings: rec.AlsSettings = rec.AlsSettings()):
    result = rec.recommend(ratings, n_users, k, settings)
    if result is None:
        spark = ratings.sparkSession
        return (spark.createDataFrame([], "user int, rank int, item int, score float"), None)
    return result


def als_train(spark: SparkSession, folder: str) -> DataFrame:
    training = rec.active_user_ratings(ratings_extract(spark, folder))
    if training.isEmpty():
        return spark.createDataFrame([], "kind string, id int, factor float")
    return rec.factor_table(rec.train(training))


def recommend_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return _trained(ratings_extract(spark, folder))[0]


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    return rec.format_recommendations(recommend_top_k(spark, folder))


def recommend_custom(spark: SparkSession, folder: str, rank: int = 1, n_users: int = 1000,
                     k: int = 3) -> DataFrame:
    settings = rec.AlsSettings(rank=rank)
    return _trained(ratings_extract(spark, folder), n_users, k, settings)[0]


def recommend_from_scan(spark: SparkSession, folder: str) -> DataFrame:
    return rec.format_recommendations(_trained(scanned_ratings(spark, folder))[0])


def recommend_live(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend items to every user of the behaviour stream from factors trained on the stored table."""
    factors = fresh_work_dir(spark, "item-factors")
    messages = _table(spark, folder, "behavior_messages")
    if not jobs.train_items(spark, _table(spark, folder, "store_cells"), factors):
        return spark.createDataFrame([], "Uid string, results string, ratings bigint")
    return jobs.recommend_live(spark, messages, factors)


def recommend_everyone(spark: SparkSession, folder: str, rank: int = 8, k: int = 3) -> DataFrame:
    """The k best items of every stored user, with several factors each and without scoring every pair."""
    return rec.recommend_everyone(ratings_extract(spark, folder), rec.AlsSettings(rank=rank), k=k)


def recommend_evaluate(spark: SparkSession, folder: str, rank: int = 1, k: int = 3) -> DataFrame:
    """Whether each active user's newest item is among those recommended without it."""
    return rec.evaluate(_table(spark, folder, "store_cells"), k=k, settings=rec.AlsSettings(rank=rank))


# Sensor envelopes ----------------------------------------------------------------

def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.envelope_records(_table(spark, folder, "sensor_messages"))


def envelope_parse(spark: SparkSession, folder: str) -> DataFrame:
    return _envelopes(spark, folder).select(
        *envelopes.COORDINATES, "publish_ts", "filename", "tablename", "rowkey", "cells",
        "reject_reason")


def envelope_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.reject_counts(_envelopes(spark, folder))


def envelope_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.envelope_cells(_envelopes(spark, folder)).select(
        *envelopes.COORDINATES, "tablename", "rowkey", "family", "qualifier", "value")


def ack_project(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.acks(_envelopes(spark, folder))


def ack_sets(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.ack_sets(ack_project(spark, folder))


def ack_counts(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.ack_counts(ack_project(spark, folder))


def approx_ack_counts(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.approx_ack_counts(_envelopes(spark, folder))


def destination_tables(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.destination_tables(_envelopes(spark, folder))


def table_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.table_cell_counts(envelopes.parse_envelopes(_table(spark, folder, "sensor_messages")))


def unknown_file_messages(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.unknown_file_messages(_envelopes(spark, folder),
                                           _table(spark, folder, "sensor_files"))


def unsafe_table_names(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.unsafe_table_names(_envelopes(spark, folder))


# Sensor files and manifests ---------------------------------------------------------

def sensor_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    return files.scan_lines(_table(spark, folder, "sensor_file_lines"))


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    lines = files.listed_lines(_table(spark, folder, "sensor_file_lines"),
                               _table(spark, folder, "sensor_files"))
    return files.classify_lines(lines)


def publish_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return files.publish_rejects(_classified(spark, folder))


def file_publish(spark: SparkSession, folder: str) -> DataFrame:
    return files.envelopes(_classified(spark, folder))


def manifest_build(spark: SparkSession, folder: str) -> DataFrame:
    return files.manifest(_classified(spark, folder))


def manifest_counts(spark: SparkSession, folder: str) -> DataFrame:
    classified = _classified(spark, folder)
    return files.manifest_counts(_table(spark, folder, "sensor_files"), classified,
                                 files.manifest(classified))


def manifest_text(spark: SparkSession, folder: str) -> DataFrame:
    return files.manifest_text(_table(spark, folder, "sensor_files"), manifest_build(spark, folder))


def pending_rowkeys(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.pending_rowkeys(manifest_build(spark, folder), ack_project(spark, folder))


def pending_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.pending_diagnosis(pending_rowkeys(spark, folder), _envelopes(spark, folder))


def completion_tracking(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.completion_status(_table(spark, folder, "sensor_files"),
                                      manifest_build(spark, folder), ack_project(spark, folder))


def file_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    env = _envelopes(spark, folder)
    return tracking.delivery_report(_table(spark, folder, "sensor_files"),
                                    manifest_build(spark, folder), envelopes.acks(env),
                                    envelopes.accepted(env))


def file_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Publishing delay of every sensor file: last expected arrival against last modification."""
    return tracking.file_lateness(_table(spark, folder, "sensor_files"),
                                  manifest_build(spark, folder), ack_project(spark, folder))


def pending_resend(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor file lines to publish again, and those that need repair first."""
    return tracking.lines_to_resend(file_publish(spark, folder), pending_rowkeys(spark, folder))


def behavior_restore(spark: SparkSession, folder: str) -> DataFrame:
    """All stored behaviour events, overwritten ones too, each under its own row key."""
    return cells.restored_events(_table(spark, folder, "store_cells"))


def after_completion_messages(spark: SparkSession, folder: str) -> DataFrame:
    env = _envelopes(spark, folder)
    ack_rows = envelopes.acks(env)
    report = tracking.delivery_report(_table(spark, folder, "sensor_files"),
                                      manifest_build(spark, folder), ack_rows,
                                      envelopes.accepted(env))
    return tracking.after_completion_messages(report, envelopes.accepted(env), ack_rows)


# Bulk load -----------------------------------------------------------------------------

def bulk_parse(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.parse_bulk_lines(_table(spark, folder, "bulk_cell_lines"))


def bulk_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.reject_counts(bulk_parse(spark, folder))


def bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.load_result(bulk_parse(spark, folder))


# Registry and streams ----------------------------------------------------------------------
# These run a job into a fresh folder under the session's shared folder and
# return a DataFrame over what it wrote.

def _register_listed_files(spark: SparkSession, folder: str, registry: str) -> DataFrame:
    return registry_ops.register(spark, registry, _table(spark, folder, "sensor_files"),
                                 manifest_build(spark, folder))


def manifest_register(spark: SparkSession, folder: str) -> DataFrame:
    registry = fresh_work_dir(spark, "manifest-registry")
    _register_listed_files(spark, folder, registry)
    return registry_ops.read_registrations(spark, registry).select(
        "filename", "manifest_version", "expected", "open")


def _run_behavior_ingest(spark: SparkSession, folder: str) -> BehaviorIngest:
    root = fresh_work_dir(spark, "behavior-ingest")
    job = BehaviorIngest(join_path(root, "tables"))
    stream = stream_table(spark, folder, "behavior_messages", MESSAGE_SCHEMA)
    job.start(stream, join_path(root, "checkpoint"), {"availableNow": True}).awaitTermination()
    return job


def behavior_ingest(spark: SparkSession, folder: str) -> DataFrame:
    job = _run_behavior_ingest(spark, folder)
    return job.cells(spark).select("topic", "partition", "offset", "rowkey", "family",
                                   "qualifier", "value")


def ingested_top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The most active users by the counts that the ingest keeps, without reading events again."""
    return behavior.top_users(_run_behavior_ingest(spark, folder).user_activity(spark))


def ingested_pending_rowkeys(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys of sensor files that the ingest still waits for, from its bitmaps of received keys."""
    return _run_sensor_ingest(spark, folder).pending_rowkeys(spark)


def _run_sensor_ingest(spark: SparkSession, folder: str) -> SensorIngest:
    root = fresh_work_dir(spark, "sensor-ingest")
    registry = join_path(root, "registry")
    _register_listed_files(spark, folder, registry)
    job = SensorIngest(join_path(root, "tables"), registry)
    stream = stream_table(spark, folder, "sensor_messages", MESSAGE_SCHEMA)
    job.start(stream, join_path(root, "checkpoint"), {"availableNow": True}).awaitTermination()
    return job


def sensor_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _run_sensor_ingest(spark, folder).final_cells(spark)


def vibration_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Readings by machine table, channel and hour, as the ingest stores them."""
    return cells.hourly_readings(cells.sensor_readings(
        envelopes.latest_envelope_cells(envelopes.envelope_cells(_envelopes(spark, folder)))))


def vibration_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly vibration against the same channel's past, to find machines that begin to vibrate differently."""
    return cells.drift(vibration_hourly(spark, folder))


def sensor_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The share of seconds without a reading, per machine table and hour, to find machines that stop sending."""
    parsed = envelopes.parse_envelopes(_table(spark, folder, "sensor_messages"))
    return cells.silent_seconds(envelopes.envelope_cells(parsed))


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    return _run_sensor_ingest(spark, folder).progress(spark) \
        .select("batch_id", "filename", "acked")


def stream_to_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    job = _run_behavior_ingest(spark, folder)
    stored = job.cells(spark).select("tablename", "rowkey", "family", "qualifier", "value",
                                     "version")
    ratings = cells.stored_ratings(stored)
    return rec.format_recommendations(_trained(ratings)[0])
