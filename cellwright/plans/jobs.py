"""The runnable jobs: each reads its inputs, does its work on Spark, and writes its outputs.

Every location (folders, brokers, topics, checkpoints, tables, SQL targets and
credentials) is a parameter. ``cellwright.cli`` exposes each job as a command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.functions.text import strip_unicode
from cellwright.operators import behavior, bulk, cells, files
from cellwright.operators import recommend as rec
from cellwright.operators import registry as registry_ops
from cellwright.operators.sequence import dense_sequence
from cellwright.session import ensure_settings, join_path
from cellwright.sources import jdbc
from cellwright.sources.lines import read_line_folder
from cellwright.sources.messages import (message_files_stream, publish_to_folder, publish_to_topic,
                                         topic_stream)
from cellwright.sources.tables import CELL_SCHEMA
from cellwright.streaming.batches import BatchTable
from cellwright.streaming.behavior_ingest import BehaviorIngest
from cellwright.streaming.cell_store import CellStore
from cellwright.streaming.sensor_ingest import SensorIngest
from cellwright.streaming.tables import append_new, read_or_empty


# Characters of one recommended item: prefix, up to ten digits, comma and space.
ITEM_WIDTH = 13


def publish(messages: DataFrame, topic: str, bootstrap_servers: str | None = None,
            folder: str | None = None) -> None:
    """Send a ``value`` column to a broker topic, or to a message folder when no broker is given."""
    if bootstrap_servers:
        publish_to_topic(messages, bootstrap_servers, topic)
    elif folder:
        publish_to_folder(messages, folder, topic)
    else:
        raise ValueError("give a broker or a message folder")


def behavior_replay(spark: SparkSession, lines: DataFrame, topic: str,
                    bootstrap_servers: str | None = None, folder: str | None = None) -> None:
    """Publish log lines (filename, line_no or line_order, line) stripped, blank lines included.

    Each file's lines go to one task in file order, so one producer sends them in order.
    """
    ensure_settings(spark)
    order = "line_no" if "line_no" in lines.columns else "line_order"
    messages = (lines.repartition("filename").sortWithinPartitions("filename", order)
                .select(F.encode(strip_unicode(F.col("line")), "UTF-8").alias("value")))
    publish(messages, topic, bootstrap_servers, folder)


def recommend_to_sql(spark: SparkSession, store_cells: DataFrame, url: str, table: str,
                     properties: dict[str, str] | None = None, n_users: int = rec.TOP_USERS,
                     k: int = 3, settings: rec.AlsSettings = rec.AlsSettings(),
                     store_table: str = cells.BEHAVIOR_TABLE) -> bool:
    """Train on one stored behaviour table and replace the SQL table with (Uid, results).

    Returns False, leaving the SQL table untouched, when there is nothing to train on.
    """
    ensure_settings(spark)
    result = rec.recommend(cells.stored_ratings(store_cells, store_table), n_users, k, settings)
    if result is None:
        return False
    recs, _ = result
    jdbc.replace_table(rec.format_recommendations(recs), url, table, properties,
                       column_types=f"Uid VARCHAR(64), results VARCHAR({ITEM_WIDTH * k})")
    return True


def file_publish(spark: SparkSession, listing: DataFrame, lines: DataFrame, registry: str,
                 topic: str, bootstrap_servers: str | None = None, folder: str | None = None,
                 rejects_path: str | None = None, register: DataFrame | None = None) -> DataFrame:
    """Register each listed file's manifest, then publish its envelopes.

    ``register`` has the files to register where not all are.

    Registration comes first, so the ingest never sees a key of an unregistered
    version. Empty files are registered with no keys and count as complete.
    Returns the new registrations.
    """
    ensure_settings(spark)
    classified = files.classify_lines(files.listed_lines(lines, listing)).persist()
    try:
        regs = registry_ops.register(spark, registry, listing if register is None else register,
                                     files.manifest(classified))
        if rejects_path:
            append_new(files.publish_rejects(classified), rejects_path, ["filename", "line_no"])
        envelopes = (files.envelopes(classified)
                     .select(F.encode(F.col("envelope"), "UTF-8").alias("value")))
        publish(envelopes, topic, bootstrap_servers, folder)
        return regs
    finally:
        classified.unpersist()


def resend_pending(spark: SparkSession, lines: DataFrame, topic: str, repair_path: str,
                   bootstrap_servers: str | None = None, folder: str | None = None) -> None:
    """Publish the sendable lines of ``tracking.lines_to_resend`` again, each file in line order.

    Lines that would be rejected are added to the table at ``repair_path``. Manifests stay
    as they are, so earlier acknowledgements still count.
    """
    ensure_settings(spark)
    lines = lines.persist()
    try:
        append_new(lines.where(F.col("reject_reason").isNotNull()), repair_path, ["filename", "line_no"])
        ready = (lines.where(F.col("reject_reason").isNull())
                 .repartition("filename").sortWithinPartitions("filename", "line_no"))
        publish(ready.select(F.encode("envelope", "UTF-8").alias("value")), topic, bootstrap_servers, folder)
    finally:
        lines.unpersist()


def restore_behavior(spark: SparkSession, store_cells: DataFrame, target: str, target_table: str,
                     table: str = cells.BEHAVIOR_TABLE) -> None:
    """Start a cell store with every event of a behaviour table, all its cells under its own row key.

    A store that exists already stays as it is.
    """
    ensure_settings(spark)
    events = cells.restored_events(store_cells, table).select("rowkey", "version", "new_rowkey")
    CellStore(target).create(
        store_cells.where(F.col("tablename") == table).join(events, ["rowkey", "version"])
        .select(F.lit(target_table).alias("tablename"), F.col("new_rowkey").alias("rowkey"),
                "family", "qualifier", "value", "version"))


def bulk_load(spark: SparkSession, lines: DataFrame, target: str, table: str,
              rejects_path: str | None = None) -> int:
    """Upsert comma-separated cell lines into a cell table; returns the cells written.

    Only cells whose value changes are written, as new versions numbered in load
    order after the table's newest version, so loading the same lines again
    writes nothing.
    """
    ensure_settings(spark)
    parsed = bulk.parse_bulk_lines(lines).persist()
    try:
        if rejects_path:
            append_new(parsed.where(F.col("reject_reason").isNotNull()), rejects_path,
                       ["source", "line_no"])
        loaded = bulk.load_result(parsed)
        stored = read_or_empty(spark, target, CELL_SCHEMA).where(F.col("tablename") == table)
        current = cells.latest_cells(stored)
        newest = stored.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        changed = loaded.join(
            current.select("rowkey", "family", "qualifier", F.col("value").alias("_old")),
            ["rowkey", "family", "qualifier"], "left") \
            .where(F.col("_old").isNull() | (F.col("_old") != F.col("value")))
        versioned = dense_sequence(changed, ["source", "line_no"], "version", start=newest + 1)
        out = versioned.select(F.lit(table).alias("tablename"), "rowkey", "family", "qualifier",
                               "value", "version").persist()
        written = out.count()
        if written:
            out.write.mode("append").parquet(target)
        out.unpersist()
        return written
    finally:
        parsed.unpersist()


def bulk_folder_load(spark: SparkSession, folder: str, target: str, table: str,
                     rejects_path: str | None = None) -> DataFrame:
    """Upsert a folder of comma-separated text files, in order of their names; reports every file."""
    listing, lines = read_line_folder(spark, folder)
    lines = lines.withColumnRenamed("filename", "source")
    bulk_load(spark, lines, target, table, rejects_path)
    return bulk.file_report(listing.withColumnRenamed("filename", "source"), bulk.parse_bulk_lines(lines))


def merge_cells(spark: SparkSession, store_cells: DataFrame, messages: DataFrame, target: str) -> None:
    """Merge the cells of accepted sensor envelopes into a cell store, in place.

    A new store starts with ``store_cells``. Merging the same messages again changes nothing.
    """
    ensure_settings(spark)
    store = CellStore(target)
    store.create(store_cells)
    store.merge_messages(messages)


def train_items(spark: SparkSession, store_cells: DataFrame, target: str, n_users: int = rec.TOP_USERS,
                store_table: str = cells.BEHAVIOR_TABLE) -> bool:
    """Train on a stored behaviour table and keep the item factors, as one more generation of ``target``.

    Returns False when there is nothing to train on.
    """
    ensure_settings(spark)
    result = rec.recommend(cells.stored_ratings(store_cells, store_table), n_users)
    if result is None:
        return False
    factors = BatchTable(target, rec.ITEM_FACTORS)
    factors.write(result[1].itemFactors, factors.written(spark))
    return True


def recommend_live(spark: SparkSession, messages: DataFrame, factors: str, k: int = 3) -> DataFrame:
    """Recommend items to all users of a message table from the newest stored item factors."""
    ensure_settings(spark)
    table = BatchTable(factors, rec.ITEM_FACTORS)
    items = table.batch(spark, table.written(spark) - 1)
    return rec.recommend_live(behavior.message_ratings(messages), items, k)


def recommend_live_to_sql(spark: SparkSession, messages: DataFrame, factors: str, url: str, table: str,
                          properties: dict[str, str] | None = None, k: int = 3) -> None:
    """Replace a SQL table with the recommendations of ``recommend_live``."""
    jdbc.replace_table(recommend_live(spark, messages, factors, k), url, table, properties,
                       column_types=f"Uid VARCHAR(64), results VARCHAR({ITEM_WIDTH * k}), ratings BIGINT")


def behavior_ingest(messages: DataFrame, output_root: str, checkpoint: str,
                    trigger: dict | None = None, table: str = cells.BEHAVIOR_TABLE):
    """Start the behaviour stream into a cell table."""
    return BehaviorIngest(output_root, table).start(messages, checkpoint, trigger)


def sensor_ingest(messages: DataFrame, output_root: str, registry: str, checkpoint: str,
                  trigger: dict | None = None, show_progress: bool = True):
    """Start the sensor stream into routed cell tables with completion tracking."""
    return SensorIngest(output_root, registry, show_progress).start(messages, checkpoint, trigger)


def sensor_folder_load(spark: SparkSession, folder: str, output_root: str, registry: str, checkpoint: str,
                       topic: str, bootstrap_servers: str | None = None,
                       topic_folder: str | None = None) -> DataFrame:
    """Publish a drop folder of sensor files, ingest the topic, and report what arrived of each file.

    Loading the folder again registers its files anew and leaves the same cells and report.
    """
    listing, lines = read_line_folder(spark, folder)
    file_publish(spark, listing, lines, registry, topic, bootstrap_servers, topic_folder,
                 join_path(output_root, "rejected_lines"))
    messages = (topic_stream(spark, bootstrap_servers, [topic]) if bootstrap_servers
                else message_files_stream(spark, topic_folder))
    sensor_ingest(messages, output_root, registry, checkpoint, {"availableNow": True},
                  show_progress=False).awaitTermination()
    job = SensorIngest(output_root, registry)
    published = files.envelopes(files.classify_lines(lines)).groupBy("filename").agg(
        F.count("*").alias("published"))
    return (listing.join(published, "filename", "left").join(job.completion_status(spark), "filename")
            .join(job.cells_per_file(spark), "filename", "left").fillna(0, ["published", "cells"])
            .select("filename", "size_bytes", "lines", "published", "expected", "pending", "complete", "cells"))


def behavior_to_sql(spark: SparkSession, messages: DataFrame, output_root: str, checkpoint: str, url: str,
                    sql_table: str, properties: dict[str, str] | None = None) -> bool:
    """Ingest all behaviour messages there are, then replace the SQL table of recommendations."""
    behavior_ingest(messages, output_root, checkpoint, {"availableNow": True}).awaitTermination()
    return recommend_to_sql(spark, BehaviorIngest(output_root).cells(spark), url, sql_table, properties)


def completion_status(spark: SparkSession, output_root: str, registry: str) -> DataFrame:
    """The sensor ingest's per-file status; readable while the stream runs."""
    return SensorIngest(output_root, registry).completion_status(spark)


def sensor_tables_root(output_root: str) -> str:
    return join_path(output_root, "cells")
