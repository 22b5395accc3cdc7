"""Delivery tracking: which expected sensor row keys have been acknowledged.

Everything is a join on (filename, rowkey) between a manifest and the
acknowledgements, so files never affect one another and the order or repetition
of messages does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.functions.times import micros_between
from cellwright.operators.envelopes import parse_envelopes

CAUSE_REJECTED = "rejected"
CAUSE_NEVER_ARRIVED = "never_arrived"


def pending_rowkeys(manifest_rows: DataFrame, ack_rows: DataFrame) -> DataFrame:
    """Expected keys with no acknowledgement for the same file."""
    return (manifest_rows.select("filename", "rowkey")
            .join(ack_rows.select("filename", "rowkey"), ["filename", "rowkey"], "left_anti"))


def pending_diagnosis(pending: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Why each pending key is missing: a rejected message carried it, or none arrived.

    A rejected message counts when it is JSON naming the file with the key among
    the keys of its data object (a line with two row keys, for instance).
    """
    carried = (envelopes
               .where(F.col("reject_reason").isNotNull() & F.col("json_filename").isNotNull()
                      & F.col("data_keys").isNotNull())
               .select(F.col("json_filename").alias("filename"),
                       F.explode("data_keys").alias("rowkey"), "reject_reason")
               .distinct())
    joined = pending.join(carried, ["filename", "rowkey"], "left")
    return (joined.groupBy("filename", "rowkey")
            .agg(F.sort_array(F.collect_set("reject_reason")).alias("reasons"))
            .withColumn("cause", F.when(F.size("reasons") > 0, F.lit(CAUSE_REJECTED))
                        .otherwise(F.lit(CAUSE_NEVER_ARRIVED)))
            .select("filename", "rowkey", "cause", "reasons"))


def completion_status(files: DataFrame, manifest_rows: DataFrame, ack_rows: DataFrame) -> DataFrame:
    """Per listed file: expected keys, keys still pending, and whether it is complete."""
    keys = manifest_rows.select("filename", "rowkey").join(
        ack_rows.select("filename", "rowkey", F.lit(True).alias("_acked")),
        ["filename", "rowkey"], "left")
    per_file = keys.groupBy("filename").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("_acked").isNull()).alias("pending"))
    zero = F.lit(0).cast("bigint")
    return (files.select("filename").join(per_file, "filename", "left")
            .select("filename", F.coalesce("expected", zero).alias("expected"),
                    F.coalesce("pending", zero).alias("pending"))
            .withColumn("complete", F.col("pending") == 0))


def delivery_report(files: DataFrame, manifest_rows: DataFrame, ack_rows: DataFrame,
                    accepted_envelopes: DataFrame) -> DataFrame:
    """Per listed file: expected, received, unexpected and repeated arrivals and their times.

    One full outer join of manifest and acknowledgements classifies every key;
    message counts and times come from one aggregation of accepted envelopes.
    """
    keys = (manifest_rows.select("filename", "rowkey", F.lit(True).alias("_expected"))
            .join(ack_rows.select("filename", "rowkey", "first_ts", F.lit(True).alias("_acked")),
                  ["filename", "rowkey"], "full"))
    both = F.col("_expected").isNotNull() & F.col("_acked").isNotNull()
    per_file = keys.groupBy("filename").agg(
        F.count_if(F.col("_expected").isNotNull()).alias("expected"),
        F.count_if(both).alias("received"),
        F.count_if(F.col("_expected").isNull()).alias("unexpected"),
        F.count_if(F.col("_acked").isNotNull()).alias("_acked_keys"),
        F.max(F.when(both, F.col("first_ts"))).alias("_last_expected_ts"))
    messages = accepted_envelopes.groupBy("filename").agg(
        F.count(F.lit(1)).alias("messages"), F.min("publish_ts").alias("first_ts"),
        F.max("publish_ts").alias("last_ts"))
    zero = F.lit(0).cast("bigint")
    report = (files.select("filename")
              .join(per_file, "filename", "left")
              .join(messages, "filename", "left"))
    expected = F.coalesce("expected", zero)
    received = F.coalesce("received", zero)
    return report.select(
        "filename", expected.alias("expected"), received.alias("received"),
        F.coalesce("unexpected", zero).alias("unexpected"),
        F.coalesce("messages", zero).alias("messages"),
        (F.coalesce("messages", zero) - F.coalesce("_acked_keys", zero)).alias("repeats"),
        "first_ts", "last_ts",
        F.when((expected > 0) & (received == expected), F.col("_last_expected_ts"))
        .alias("completed_ts"))


def after_completion_messages(report: DataFrame, accepted_envelopes: DataFrame,
                              ack_rows: DataFrame) -> DataFrame:
    """Messages for already complete files that arrived after completion, per file."""
    done = report.where(F.col("completed_ts").isNotNull()).select("filename", "completed_ts")
    late = (accepted_envelopes.join(done, "filename")
            .where(F.col("publish_ts") > F.col("completed_ts")))
    first_seen = ack_rows.select("filename", "rowkey", F.col("first_ts").alias("_first"))
    tagged = late.join(first_seen, ["filename", "rowkey"], "left")
    per_key = tagged.groupBy("filename", "rowkey").agg(
        F.count(F.lit(1)).alias("_m"),
        F.max(F.col("_first") > F.col("completed_ts")).alias("_new"))
    return per_key.groupBy("filename").agg(F.sum("_m").alias("messages"),
                                           F.count_if("_new").alias("new_keys"))


def file_lateness(files: DataFrame, manifest_rows: DataFrame, ack_rows: DataFrame) -> DataFrame:
    """Per listed file: when its last expected key arrived, and how long after the file's last change.

    ``ack_rows`` carry ``first_ts``, a key's first arrival. While keys are pending, the
    delay is only the delay so far; it is null when nothing has arrived.
    """
    per_file = (manifest_rows.select("filename", "rowkey")
                .join(ack_rows.select("filename", "rowkey", "first_ts"), ["filename", "rowkey"], "left")
                .groupBy("filename").agg(F.max("first_ts").alias("last_arrival"),
                                         F.count_if(F.col("first_ts").isNull()).alias("pending")))
    return (files.join(per_file, "filename", "left")
            .select("filename", "modified_at", "last_arrival",
                    micros_between(F.col("modified_at"), F.col("last_arrival")).alias("delay_us"),
                    F.coalesce("pending", F.lit(0).cast("bigint")).alias("pending")))


def lines_to_resend(published: DataFrame, pending: DataFrame) -> DataFrame:
    """Publishable lines whose row key never arrived, each with the reason that would stop it again."""
    lines = published.join(pending, ["filename", "rowkey"], "left_semi").select(
        F.struct("filename", "line_no", "rowkey", "envelope").alias("line"), F.encode("envelope", "UTF-8").alias("value"))
    return parse_envelopes(lines).select("line.*", "reject_reason")
