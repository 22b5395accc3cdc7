"""Command-line entry points: ``python -m cellwright <job> [options]`` (or via spark-submit).

Jobs: behavior-ingest, behavior-replay, recommend, file-publish, sensor-ingest,
completion-status, bulk-load and more (see ``--help``). Inputs given as Parquet tables use the column
layouts of ``cellwright.sources.tables``.
"""

from __future__ import annotations

import argparse
import os

from cellwright.operators.recommend import AlsSettings, evaluate, hit_rates
from cellwright.plans import jobs, queries
from cellwright.session import build_session
from cellwright.sources.lines import read_line_files
from cellwright.sources.messages import message_files_stream, topic_stream
from cellwright.sources.tables import CELL_SCHEMA
from cellwright.streaming.cell_store import CellStore
from cellwright.streaming.drop_folder import FolderWatch


def _messages(spark, args, topics):
    if args.brokers:
        return topic_stream(spark, args.brokers, topics,
                            max_offsets_per_trigger=args.max_offsets_per_trigger)
    return message_files_stream(spark, args.messages_folder, args.max_files_per_trigger)


def _trigger(args):
    if args.available_now:
        return {"availableNow": True}
    return {"processingTime": f"{args.trigger_seconds} seconds"}


def _properties(pairs):
    props = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        props[key] = value
    if os.environ.get("CELLWRIGHT_JDBC_PASSWORD") and "password" not in props:
        props["password"] = os.environ["CELLWRIGHT_JDBC_PASSWORD"]
    return props


def _stream_options(p, default_seconds):
    p.add_argument("--brokers", help="broker bootstrap servers; omit to read a message folder")
    p.add_argument("--messages-folder", help="folder of message Parquet files")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--max-offsets-per-trigger", type=int)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--output", required=True, help="root folder of the job's tables")
    p.add_argument("--trigger-seconds", type=int, default=default_seconds)
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")


def _publish_options(p):
    p.add_argument("--topic", required=True)
    p.add_argument("--brokers", help="broker bootstrap servers")
    p.add_argument("--folder", help="message folder to write instead of a broker")


def main(argv=None):
    parser = argparse.ArgumentParser(prog="cellwright")
    parser.add_argument("--master", help="Spark master (spark-submit usually sets it)")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("behavior-ingest", help="stream behaviour messages into user_behavior cells")
    _stream_options(p, 60)
    p.add_argument("--topic", default="user_actions")
    p.add_argument("--table", default="user_behavior", help="destination cell table")

    p = sub.add_parser("behavior-replay", help="publish behaviour log lines, one message per line")
    p.add_argument("--log-files", help="folder or glob of text log files")
    p.add_argument("--lines-table", help="Parquet table of (filename, line_no, line)")
    _publish_options(p)

    p = sub.add_parser("recommend", help="train on stored behaviour and replace a SQL table")
    p.add_argument("--store-cells", required=True, help="cell table (Parquet)")
    p.add_argument("--store-table", default="user_behavior")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--sql-table", required=True)
    p.add_argument("--property", action="append", help="JDBC property key=value (user, driver)")
    p.add_argument("--users", type=int, default=1000)
    p.add_argument("--k", type=int, default=3)
    p.add_argument("--rank", type=int, default=1)

    p = sub.add_parser("file-publish", help="register sensor file manifests, then publish envelopes")
    p.add_argument("--listing", required=True, help="Parquet table (filename, size_bytes, modified_at)")
    p.add_argument("--lines", required=True, help="Parquet table (filename, line_no, line)")
    p.add_argument("--registry", required=True)
    p.add_argument("--rejects")
    _publish_options(p)

    p = sub.add_parser("sensor-ingest", help="stream sensor envelopes into routed cell tables")
    _stream_options(p, 5)
    p.add_argument("--topics", default="vib_main,vib_extra")
    p.add_argument("--registry", required=True)

    p = sub.add_parser("completion-status", help="show per-file completion of the sensor ingest")
    p.add_argument("--output", required=True)
    p.add_argument("--registry", required=True)
    p.add_argument("--show", type=int, default=50)

    p = sub.add_parser("bulk-load", help="upsert comma-separated cell lines into a cell table")
    p.add_argument("--lines", required=True, help="Parquet table (source, line_no, line)")
    p.add_argument("--target", required=True, help="cell table (Parquet)")
    p.add_argument("--table", required=True, help="destination table name")
    p.add_argument("--rejects")

    p = sub.add_parser("bulk-folder-load", help="upsert a folder of comma-separated text files")
    p.add_argument("--text-folder", required=True)
    p.add_argument("--target", required=True, help="cell table (Parquet)")
    p.add_argument("--table", required=True, help="destination table name")
    p.add_argument("--rejects")

    p = sub.add_parser("sensor-folder-load", help="publish and ingest a drop folder of sensor files")
    p.add_argument("--drop-folder", required=True)
    p.add_argument("--registry", required=True)
    p.add_argument("--output", required=True, help="root folder of the ingest's tables")
    p.add_argument("--checkpoint", required=True)
    _publish_options(p)

    p = sub.add_parser("folder-watch", help="register, publish and archive sensor files as they arrive")
    p.add_argument("--drop-folder", required=True)
    p.add_argument("--archive", required=True, help="folder for published files, outside the drop folder")
    p.add_argument("--registry", required=True)
    p.add_argument("--state", required=True, help="folder of the job's journal and rejected lines")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger-seconds", type=int, default=30)
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    _publish_options(p)

    p = sub.add_parser("merge-cells", help="merge sensor messages into a cell store, in place")
    p.add_argument("--store-cells", required=True, help="cell table (Parquet) that a new store starts with")
    p.add_argument("--messages", required=True, help="message table (Parquet)")
    p.add_argument("--target", required=True, help="folder of the cell store")

    p = sub.add_parser("merge-stream", help="keep merging the sensor stream into a cell store")
    _stream_options(p, 60)
    p.add_argument("--topics", default="vib_main,vib_extra")
    p.add_argument("--store-cells", help="cell table (Parquet) that a new store starts with")

    p = sub.add_parser("train-items", help="train on stored behaviour and keep the item factors")
    p.add_argument("--store-cells", required=True, help="cell table (Parquet)")
    p.add_argument("--store-table", default="user_behavior")
    p.add_argument("--factors", required=True, help="folder of the stored factors")

    p = sub.add_parser("recommend-live", help="recommend to all users of a message table, without training")
    p.add_argument("--messages", required=True, help="message table (Parquet)")
    p.add_argument("--factors", required=True, help="folder of the stored factors")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--sql-table", required=True)
    p.add_argument("--property", action="append", help="JDBC property key=value (user, driver)")
    p.add_argument("--k", type=int, default=3)

    p = sub.add_parser("behavior-to-sql", help="ingest behaviour messages, then replace the SQL table")
    _stream_options(p, 60)
    p.add_argument("--topic", default="user_actions")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--sql-table", required=True)
    p.add_argument("--property", action="append", help="JDBC property key=value (user, driver)")

    p = sub.add_parser("recommend-evaluate", help="compare recommendations with the most popular items")
    p.add_argument("--store-cells", required=True, help="cell table (Parquet)")
    p.add_argument("--store-table", default="user_behavior")
    p.add_argument("--k", type=int, default=3)
    p.add_argument("--rank", type=int, default=1)

    p = sub.add_parser("resend-pending", help="publish sensor lines again whose row keys never arrived")
    p.add_argument("--tables", required=True, help="folder of sensor_files, sensor_file_lines, sensor_messages")
    p.add_argument("--repair", required=True, help="table of lines that need repair first")
    _publish_options(p)

    p = sub.add_parser("restore-behavior", help="give every stored behaviour event its own row")
    p.add_argument("--store-cells", required=True, help="cell table (Parquet)")
    p.add_argument("--store-table", default="user_behavior")
    p.add_argument("--target", required=True, help="new cell table (Parquet)")
    p.add_argument("--table", default="user_behavior_restored", help="name of the restored table")

    args = parser.parse_args(argv)
    spark = build_session(f"cellwright-{args.job}", args.master)

    if args.job == "behavior-ingest":
        query = jobs.behavior_ingest(_messages(spark, args, [args.topic]), args.output,
                                     args.checkpoint, _trigger(args), args.table)
        query.awaitTermination()
    elif args.job == "behavior-replay":
        lines = (spark.read.parquet(args.lines_table) if args.lines_table
                 else read_line_files(spark, args.log_files))
        jobs.behavior_replay(spark, lines, args.topic, args.brokers, args.folder)
    elif args.job == "recommend":
        wrote = jobs.recommend_to_sql(spark, spark.read.parquet(args.store_cells), args.jdbc_url, args.sql_table,
                                      _properties(args.property), args.users, args.k,
                                      AlsSettings(rank=args.rank), args.store_table)
        print("recommendations written" if wrote else "no ratings; SQL table left as it was")
    elif args.job == "file-publish":
        jobs.file_publish(spark, spark.read.parquet(args.listing), spark.read.parquet(args.lines),
                          args.registry, args.topic, args.brokers, args.folder, args.rejects)
    elif args.job == "sensor-ingest":
        query = jobs.sensor_ingest(_messages(spark, args, args.topics.split(",")), args.output,
                                   args.registry, args.checkpoint, _trigger(args))
        query.awaitTermination()
    elif args.job == "completion-status":
        jobs.completion_status(spark, args.output, args.registry) \
            .orderBy("filename").show(args.show, truncate=False)
    elif args.job == "bulk-folder-load":
        jobs.bulk_folder_load(spark, args.text_folder, args.target, args.table,
                              args.rejects).orderBy("source").show(50, truncate=False)
    elif args.job == "sensor-folder-load":
        jobs.sensor_folder_load(spark, args.drop_folder, args.output, args.registry, args.checkpoint, args.topic,
                                args.brokers, args.folder).orderBy("filename").show(50, truncate=False)
    elif args.job == "folder-watch":
        FolderWatch(args.drop_folder, args.archive, args.registry, args.state, args.topic, args.brokers,
                    args.folder).start(spark, args.checkpoint, _trigger(args)).awaitTermination()
    elif args.job == "merge-cells":
        jobs.merge_cells(spark, spark.read.parquet(args.store_cells), spark.read.parquet(args.messages),
                         args.target)
    elif args.job == "merge-stream":
        store = CellStore(args.output)
        store.create(spark.read.parquet(args.store_cells) if args.store_cells
                     else spark.createDataFrame([], CELL_SCHEMA))
        store.merge_stream(_messages(spark, args, args.topics.split(",")), args.checkpoint,
                           _trigger(args)).awaitTermination()
    elif args.job == "train-items":
        trained = jobs.train_items(spark, spark.read.parquet(args.store_cells), args.factors, store_table=args.store_table)
        print("item factors stored" if trained else "no ratings to train on")
    elif args.job == "recommend-live":
        jobs.recommend_live_to_sql(spark, spark.read.parquet(args.messages), args.factors, args.jdbc_url,
                                   args.sql_table, _properties(args.property), args.k)
    elif args.job == "behavior-to-sql":
        jobs.behavior_to_sql(spark, _messages(spark, args, [args.topic]), args.output, args.checkpoint,
                             args.jdbc_url, args.sql_table, _properties(args.property))
    elif args.job == "recommend-evaluate":
        hit_rates(evaluate(spark.read.parquet(args.store_cells), k=args.k, settings=AlsSettings(rank=args.rank),
                           table=args.store_table)).show()
    elif args.job == "resend-pending":
        jobs.resend_pending(spark, queries.pending_resend(spark, args.tables), args.topic, args.repair,
                            args.brokers, args.folder)
    elif args.job == "restore-behavior":
        jobs.restore_behavior(spark, spark.read.parquet(args.store_cells), args.target, args.table,
                              args.store_table)
    elif args.job == "bulk-load":
        written = jobs.bulk_load(spark, spark.read.parquet(args.lines), args.target, args.table,
                                 args.rejects)
        print(f"{written} cells written")


if __name__ == "__main__":
    main()
