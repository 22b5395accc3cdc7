"""Behaviour messages: ``uid \\x01 behavior \\x01 aid \\x01 time`` records from the broker.

A message is named by (topic, partition, offset); copies with equal coordinates
are one message, while a producer retry under a new offset is a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwright.functions.ids import ITEM_PREFIX, USER_PREFIX, decode_id, whole_number
from cellwright.functions.text import utf8_text
from cellwright.functions.times import micros_between, valid_time
from cellwright.operators.sequence import dense_sequence

FIELD_SEPARATOR = "\x01"
BEHAVIOR_FIELDS = ("uid", "behavior", "aid", "time")
COORDINATES = ["topic", "partition", "offset"]

REJECT_NULL = "null_value"
REJECT_UTF8 = "not_utf8"
REJECT_FIELD_COUNT = "field_count"

TOP_USERS = 1000


def parse_behavior(messages: DataFrame) -> DataFrame:
    """Split each message on byte 0x01 into its four fields, or name why it is rejected.

    Empty fields count and nothing is trimmed. Checks run in order: null value,
    invalid UTF-8, a field count other than four. Input columns are kept. The parts are
    a generated column, so each message is split once, however many fields are read.
    """
    text = utf8_text(F.col("value"))
    parts = F.col("_parts")
    reason = (F.when(F.col("value").isNull(), F.lit(REJECT_NULL))
              .when(parts.isNull(), F.lit(REJECT_UTF8))
              .when(F.size(parts) != 4, F.lit(REJECT_FIELD_COUNT)))
    return (messages.select("*", F.explode(F.array(F.split(text, FIELD_SEPARATOR, -1))).alias("_parts"))
            .withColumn("reject_reason", reason)
            .withColumns({name: F.when(F.col("reject_reason").isNull(), F.get(parts, i))
                          for i, name in enumerate(BEHAVIOR_FIELDS)})
            .drop("_parts"))


def behavior_records(messages: DataFrame) -> DataFrame:
    """Parsed messages, one row per (topic, partition, offset).

    Copies go after parsing, so the shuffle carries only the fields that a query reads.
    """
    return (parse_behavior(messages).select(*COORDINATES, *BEHAVIOR_FIELDS, "reject_reason")
            .dropDuplicates(COORDINATES))


def reject_counts(parsed: DataFrame) -> DataFrame:
    """Rejected messages per reason (input already one row per message)."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages")))


def ratings_from_fields(df: DataFrame, uid: str = "uid", aid: str = "aid",
                        behavior: str = "behavior") -> DataFrame:
    """Add integer user, item and rating; rows where any does not convert are dropped.

    They are generated columns, so the filter does not convert them a second time.
    """
    numbers = F.struct(decode_id(F.col(uid), USER_PREFIX).alias("user"),
                       decode_id(F.col(aid), ITEM_PREFIX).alias("item"),
                       whole_number(F.col(behavior)).alias("rating"))
    return (df.select("*", F.inline(F.array(numbers)))
            .where(F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("rating").isNotNull()))


def message_ratings(messages: DataFrame) -> DataFrame:
    """(user, item, rating) of every accepted, convertible message."""
    accepted = behavior_records(messages).where(F.col("reject_reason").isNull())
    return ratings_from_fields(accepted).select(*COORDINATES, "user", "item", "rating")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Ratings per user; every row counts, whatever its item or value."""
    return ratings.groupBy("user").agg(F.count(F.lit(1)).alias("events"))


def top_users(activity: DataFrame, n: int = TOP_USERS) -> DataFrame:
    """The n users with most events, ties by ascending user id, ranked from 1.

    A distributed top-n keeps at most n rows per task before the final merge, so
    the ranking window only ever sees n rows.
    """
    order = [F.col("events").desc(), F.col("user").asc()]
    top = activity.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user", "events")


def user_item_counts(ratings: DataFrame) -> DataFrame:
    """How often each user rated each item and the sum of those ratings."""
    return (ratings.groupBy("user", "item")
            .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").cast("bigint").alias("total")))


def sessions(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each user by event time: (user, started, ended, events, items).

    A visit lasts as long as the next event comes at most ``gap_seconds`` after the one
    before. Rejected messages and those whose user or time cannot be read are left out;
    messages equal in all four fields are one event. Events within one stretch of
    ``gap_seconds`` always share a visit, so only the first and last time of each stretch
    are put in order: a user's window has few rows, however many events there are.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    gap, epoch = gap_seconds * 1_000_000, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    events = (parse_behavior(messages).where(F.col("reject_reason").isNull())
              .select(decode_id(F.col("uid"), USER_PREFIX).alias("user"), "behavior", "aid",
                      valid_time(F.col("time")).alias("at"))
              .where(F.col("user").isNotNull() & F.col("at").isNotNull()).distinct())
    items = (events.withColumn("stretch", F.floor(micros_between(epoch, F.col("at")) / gap))
             .groupBy("user", "stretch", "aid")
             .agg(F.count("*").alias("events"), F.min("at").alias("first"), F.max("at").alias("last")))
    stretches = items.groupBy("user", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user").orderBy("stretch")
    opens = F.coalesce(micros_between(F.lag("last").over(in_order), F.col("first")) > gap, F.lit(True))
    visits = (stretches.withColumn("opens", F.when(opens, F.col("first")))
              .select("user", "stretch", F.last("opens", ignorenulls=True).over(in_order).alias("started")))
    return (items.join(visits, ["user", "stretch"]).groupBy("user", "started", "aid")
            .agg(F.sum("events").alias("events"), F.max("last").alias("last"))
            .groupBy("user", "started")
            .agg(F.max("last").alias("ended"), F.sum("events").alias("events"), F.count("*").alias("items")))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Payloads (compared byte for byte) carried by more than one row.

    Rows are first reduced per (value, coordinates), then per value. Both steps
    combine map-side, so a payload repeated millions of times (an empty message,
    say) never lands whole in one task.
    """
    per_message = (messages.where(F.col("value").isNotNull())
                   .groupBy("value", *COORDINATES)
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.min("publish_ts").alias("_first"), F.max("publish_ts").alias("_last")))
    return (per_message.groupBy("value")
            .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("messages"),
                 F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))
            .where(F.col("rows") > 1))


def sequence_accepted(messages: DataFrame, start=0) -> DataFrame:
    """Number accepted messages densely from ``start`` by topic, partition, offset.

    Rejected messages take no number. Copies share one number.
    """
    accepted = parse_behavior(messages).where(F.col("reject_reason").isNull()).drop("value")
    return dense_sequence(accepted, COORDINATES, "seq", start=start, dedupe=True)


def compare_row_keys(messages: DataFrame, straight: DataFrame, restarted: DataFrame) -> DataFrame:
    """The row keys that two ingests of the same messages gave each accepted one, and whether they agree."""
    accepted = parse_behavior(messages).where(F.col("reject_reason").isNull()).select(*COORDINATES).distinct()
    keys = lambda cells, name: cells.where("qualifier = 'Uid'").select(*COORDINATES, F.col("rowkey").alias(name))
    return (accepted.join(keys(straight, "straight_key"), COORDINATES, "left")
            .join(keys(restarted, "restarted_key"), COORDINATES, "left")
            .withColumn("same", F.coalesce(F.col("straight_key") == F.col("restarted_key"), F.lit(False))))


def behavior_cells(numbered: DataFrame) -> DataFrame:
    """Four cells per numbered record under family INFO; row key is the decimal number."""
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(src).alias("value"))
                      for q, src in (("Uid", "uid"), ("behavior", "behavior"),
                                     ("Aid", "aid"), ("Time", "time"))])
    return (numbered
            .select(*COORDINATES, F.col("seq").cast("string").alias("rowkey"),
                    F.inline(cells))
            .withColumn("family", F.lit("INFO"))
            .select(*COORDINATES, "rowkey", "family", "qualifier", "value"))
