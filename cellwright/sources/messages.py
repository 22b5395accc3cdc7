"""Message streams: a broker topic or a folder of message files with the same columns.

Every message source yields ``topic, partition, offset, publish_ts, value``; the
rest of the library never sees which one it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.session import ensure_settings
from cellwright.sources.tables import MESSAGE_SCHEMA
from cellwright.streaming.tables import read_or_empty


def message_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                         glob: str | None = None) -> DataFrame:
    """Messages stored as Parquet files in a folder, read as a stream."""
    ensure_settings(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def topic_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 extra_options: dict[str, str] | None = None) -> DataFrame:
    """Messages of one or more broker topics as a stream (needs the Kafka connector).

    Several topics are one subscription, so their messages arrive as one stream.
    """
    ensure_settings(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return to_message_columns(reader.load())


def to_message_columns(kafka_rows: DataFrame) -> DataFrame:
    """Broker rows to the message columns; the key is not used."""
    return kafka_rows.select(
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("publish_ts"),
        "value",
    )


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a ``value`` column as unkeyed messages (batch write, needs the Kafka connector)."""
    (messages.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def publish_to_folder(messages: DataFrame, path: str, topic: str) -> None:
    """Append a ``value`` column to a message folder, for runs without a broker.

    Rows get the columns of a broker message. Offsets are unique, increase with the
    order of the rows and go on after those of earlier runs, with gaps in between.
    One run at a time may publish to a topic.
    """
    earlier = read_or_empty(messages.sparkSession, path, MESSAGE_SCHEMA).where(F.col("topic") == topic)
    start = earlier.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
    (messages.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                     (F.monotonically_increasing_id() + start).alias("offset"),
                     F.localtimestamp().alias("publish_ts"), F.col("value").cast("binary").alias("value"))
     .write.mode("append").parquet(path))
