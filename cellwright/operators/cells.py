"""The long cell table: one row per stored cell version.

``tablename, rowkey, family, qualifier, value, version``. A later put (greater
version) replaces an earlier one. Versions are reduced to cells where they are read, and
only what is left is shuffled, however often a cell was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwright.functions.decimals import reading_decimal
from cellwright.functions.ids import ITEM_PREFIX, USER_PREFIX, encode_id, whole_number
from cellwright.functions.rowkeys import rowkey_time, salt_matches, salted_range
from cellwright.operators.behavior import ratings_from_fields
from cellwright.operators.envelopes import envelope_cells, envelope_records
from cellwright.operators.sequence import dense_sequence
from cellwright.session import shared_dir

CELL_KEY = ["tablename", "rowkey", "family", "qualifier"]
BEHAVIOR_TABLE = "user_behavior"
BEHAVIOR_QUALIFIERS = ("Uid", "Aid", "behavior", "Time")
SENSOR_TABLE_PREFIX = "vib:"


def latest_cells(cells: DataFrame) -> DataFrame:
    """Current value of every cell: the version with the greatest number wins."""
    return (cells.groupBy(*CELL_KEY)
            .agg(F.max_by(F.struct("value", "version"), "version").alias("_c"))
            .select(*CELL_KEY, "_c.value", "_c.version"))


def scan_rows(cells: DataFrame, table: str = BEHAVIOR_TABLE) -> DataFrame:
    """One row per row key of a table with its current cells in family, qualifier byte order."""
    current = latest_cells(cells.where(F.col("tablename") == table))
    return (current.groupBy("tablename", "rowkey")
            .agg(F.sort_array(F.collect_list(F.struct("family", "qualifier", "value", "version")))
                 .alias("cells")))


def cells_to_row(cells: DataFrame, table: str = BEHAVIOR_TABLE,
                 qualifiers=BEHAVIOR_QUALIFIERS) -> DataFrame:
    """Pivot each row's current cells into one column per qualifier, ignoring family.

    For a qualifier held by several families the greatest family wins, and within
    it the greatest version: one ``max_by`` over (family, version) per qualifier,
    which combines map-side and needs a single shuffle on the row key.
    """
    rows = cells.where(F.col("tablename") == table)
    return rows.groupBy("rowkey").agg(*[
        F.max_by(F.col("value"), F.when(F.col("qualifier") == q, F.struct("family", "version")))
        .alias(q)
        for q in qualifiers])


def stored_ratings(cells: DataFrame, table: str = BEHAVIOR_TABLE) -> DataFrame:
    """(rowkey, user, item, rating) of stored behaviour rows having Uid, Aid and behavior."""
    rows = cells_to_row(cells, table)
    complete = rows.where(F.col("Uid").isNotNull() & F.col("Aid").isNotNull()
                          & F.col("behavior").isNotNull())
    return ratings_from_fields(complete, uid="Uid", aid="Aid", behavior="behavior") \
        .select("rowkey", "user", "item", "rating")


def overwritten_rows(cells: DataFrame, table: str = BEHAVIOR_TABLE) -> DataFrame:
    """Rows with at least one cell whose versions hold two or more distinct values."""
    per_cell = (cells.where(F.col("tablename") == table).groupBy("rowkey", "family", "qualifier")
                .agg((F.min("value") != F.max("value")).alias("_changed"),
                     F.min("version").alias("_first"), F.max("version").alias("_last")))
    return (per_cell.groupBy("rowkey")
            .agg(F.count_if("_changed").alias("changed_cells"),
                 F.min("_first").alias("first_version"), F.max("_last").alias("last_version"))
            .where(F.col("changed_cells") > 0))


def table_sizes(cells: DataFrame) -> DataFrame:
    """Per table: distinct row keys, distinct cells, stored versions and newest version.

    Counted cell, then row, then table. Versions combine before the first shuffle, so a
    cell written millions of times is one row in it for each task.
    """
    per_cell = (cells.groupBy(*CELL_KEY)
                .agg(F.count(F.lit(1)).alias("_versions"), F.max("version").alias("_newest")))
    per_row = (per_cell.groupBy("tablename", "rowkey")
               .agg(F.count(F.lit(1)).alias("_cells"), F.sum("_versions").alias("_versions"),
                    F.max("_newest").alias("_newest")))
    return (per_row.groupBy("tablename")
            .agg(F.count(F.lit(1)).alias("rowkeys"), F.sum("_cells").alias("cells"),
                 F.sum("_versions").alias("versions"), F.max("_newest").alias("newest")))


def decoded_ids(cells: DataFrame, table: str = BEHAVIOR_TABLE) -> DataFrame:
    """Each distinct stored Uid and Aid text with its integer id (null if it does not decode)."""
    raw = (cells.where((F.col("tablename") == table) & F.col("qualifier").isin("Uid", "Aid"))
           .select("qualifier", F.col("value").alias("raw")).distinct())
    prefix = F.when(F.col("qualifier") == "Uid", F.lit(USER_PREFIX)).otherwise(F.lit(ITEM_PREFIX))
    return raw.withColumn("id", whole_number(F.replace(F.col("raw"), prefix, F.lit(""))))


def encoded_ids(ratings: DataFrame) -> DataFrame:
    """Distinct users and items rendered back to their prefixed text."""
    users = ratings.select(F.lit("user").alias("kind"), F.col("user").alias("id")).distinct()
    items = ratings.select(F.lit("item").alias("kind"), F.col("item").alias("id")).distinct()
    both = users.unionByName(items)
    text = F.when(F.col("kind") == "user", encode_id(F.col("id"), USER_PREFIX)) \
        .otherwise(encode_id(F.col("id"), ITEM_PREFIX))
    return both.withColumn("text", text)


def sensor_cells(cells: DataFrame) -> DataFrame:
    """Current cells of the sensor tables (``vib:`` prefix; pushed down to the scan)."""
    return latest_cells(cells.where(F.col("tablename").startswith(SENSOR_TABLE_PREFIX)))


def sensor_readings(current: DataFrame) -> DataFrame:
    """Current sensor cells with the value read as decimal(38,24) beside the raw text."""
    return current.select(*CELL_KEY, "value", reading_decimal(F.col("value")).alias("reading"))


def envelopes_from_cells(current: DataFrame) -> DataFrame:
    """Pack each row's current cells into ``{"data": {rowkey: {"family:qualifier": value}}}``.

    Two cells can render to the same name (family ``a:b`` with qualifier ``c``, and
    family ``a`` with qualifier ``b:c``); the one with the greater family is kept,
    inside the row's own array, so a JSON object never repeats a key.
    """
    per_row = current.repartition("tablename", "rowkey")
    collected = per_row.groupBy("tablename", "rowkey").agg(
        F.sort_array(F.collect_list(F.struct(
            F.concat_ws(":", "family", "qualifier").alias("name"), F.col("family"),
            F.col("value")))).alias("_cells"))
    cells = F.col("_cells")
    last_of_name = F.filter(cells, lambda c, i: (i == F.size(cells) - 1)
                            | (F.get(cells, i + 1)["name"] != c["name"]))
    columns = F.map_from_entries(F.transform(last_of_name,
                                             lambda c: F.struct(c["name"], c["value"])))
    return collected.select(
        "tablename", "rowkey",
        F.to_json(F.struct(F.create_map(F.col("rowkey"), columns).alias("data")))
        .alias("envelope"))


def sensor_rowkey_times(cells: DataFrame) -> DataFrame:
    """Distinct sensor row keys with the time they encode and whether the salt matches it."""
    keys = (cells.where(F.col("tablename").startswith(SENSOR_TABLE_PREFIX))
            .select("rowkey").distinct())
    return keys.select("rowkey", rowkey_time(F.col("rowkey")).alias("reading_time"),
                       salt_matches(F.col("rowkey")).alias("salt_ok"))


def upsert_cells(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming cell puts into stored cells, keeping the newest version of every cell.

    ``incoming`` carries ``publish_ts`` and message coordinates besides the cell
    columns. On equal versions an incoming put beats a stored one; among incoming
    puts the latest publish time wins, then the greatest (topic, partition, offset).
    One aggregation over the union does it, with map-side combining.
    """
    order_cols = ["version", "_incoming", "publish_ts", "topic", "partition", "offset"]
    old = stored.select(*CELL_KEY, "value", "version", F.lit(0).alias("_incoming"),
                        F.lit(None).cast("timestamp_ntz").alias("publish_ts"),
                        F.lit(None).cast("string").alias("topic"),
                        F.lit(None).cast("int").alias("partition"),
                        F.lit(None).cast("bigint").alias("offset"))
    new = incoming.select(*CELL_KEY, "value", "version", F.lit(1).alias("_incoming"),
                          "publish_ts", "topic", "partition", "offset")
    return (old.unionByName(new).groupBy(*CELL_KEY)
            .agg(F.max_by(F.struct("value", "version"), F.struct(*order_cols)).alias("_c"))
            .select(*CELL_KEY, "_c.value", "_c.version"))


def publish_version(puts: DataFrame) -> DataFrame:
    """Version cell puts by their publish time in epoch milliseconds."""
    return puts.withColumn("version", F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', publish_ts) div 1000"))


def merge_envelopes(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored cells merged with the cells of accepted sensor envelopes, versioned by publish time."""
    return upsert_cells(stored, publish_version(envelope_cells(envelope_records(messages))))


def sensor_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Current sensor cells read from ``start`` on and before ``stop`` (both yyyy-MM-dd HH:mm:ss).

    Key ranges reach the files, so that data sorted by row key stays unread outside of them.
    """
    time = rowkey_time(F.col("rowkey"))
    within = lambda end: F.lit(end).cast("timestamp_ntz")
    near = cells.where(salted_range(F.col("rowkey"), start, stop))
    return (sensor_cells(near).withColumn("reading_time", time)
            .where((F.col("reading_time") >= within(start)) & (F.col("reading_time") < within(stop)))
            .select("tablename", "rowkey", "family", "qualifier", "reading_time", "value"))


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Summary of sensor cells by table, channel and hour; a cell without a valid time is left out."""
    number = F.col("reading").cast("double")
    hour = F.concat(F.substring("rowkey", 3, 13), F.lit(":00:00"))
    timed = readings.withColumn("hour", F.when(rowkey_time(F.col("rowkey")).isNotNull(),
                                               hour.try_cast("timestamp_ntz")))
    return (timed.where("hour is not null").groupBy("tablename", "family", "qualifier", "hour").agg(
        F.count("reading").alias("readings"), F.count_if(F.col("reading").isNull()).alias("unusable"),
        F.min("reading").alias("lowest"), F.max("reading").alias("highest"),
        F.avg(number).alias("mean"), F.sqrt(F.avg(number * number)).alias("rms")))


def silent_seconds(cells: DataFrame) -> DataFrame:
    """Seconds without a reading, per table and hour (tablename, hour, silent, silent_share).

    A table's hours run from its own first reading to the latest of any table, so one
    that has stopped keeps getting rows. Cells without a valid time are left out.
    The hours with readings are used three times and kept, so the cells are read once.
    """
    shared_dir(cells.sparkSession)  # checkpoints need a folder
    seconds = cells.select("tablename", rowkey_time(F.col("rowkey")).alias("time")).where("time is not null").distinct()
    hour = F.expr("time - make_dt_interval(0, 0, minute(time), second(time))")
    busy = seconds.groupBy("tablename", hour.alias("hour")).agg(F.count("*").alias("busy")).checkpoint()
    spans = busy.groupBy("tablename").agg(F.min("hour").alias("first")).crossJoin(
        F.broadcast(busy.agg(F.max("hour").alias("last"))))
    hours = (spans.withColumn("day", F.explode(F.sequence(F.col("first").cast("date"), F.col("last").cast("date"))))
             .withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(23))))
             .withColumn("hour", F.expr("cast(day as timestamp_ntz) + make_dt_interval(0, h)"))
             .where("hour between first and last").select("tablename", "hour"))
    silent = 3600 - F.coalesce("busy", F.lit(0).cast("bigint"))
    return hours.join(busy, ["tablename", "hour"], "left").select(
        "tablename", "hour", silent.alias("silent"), (silent / 3600).alias("silent_share"))


def drift(hourly: DataFrame) -> DataFrame:
    """Each hour's rms beside the median rms of all earlier hours of its channel."""
    channel = ["tablename", "family", "qualifier"]
    past = Window.partitionBy(*channel).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return (hourly.where("readings > 0").select(
        *channel, "hour", "rms", F.count("*").over(past).alias("earlier"), F.percentile("rms", 0.5).over(past).alias("usual"))
        .withColumn("ratio", F.try_divide("rms", "usual")))


def restored_events(cells: DataFrame, table: str = BEHAVIOR_TABLE) -> DataFrame:
    """Every event ever put into a behaviour table, overwritten ones too, under a row key of its own.

    A put is the cells of one row key and version. It is an event unless all its cells
    repeat their previous value. New keys count events by version, then row key.
    """
    versions = Window.partitionBy("rowkey", "family", "qualifier").orderBy("version")
    own = lambda name: F.max_by(F.when(F.col("qualifier") == name, F.col("value")),
                                F.when(F.col("qualifier") == name, F.col("family"))).alias(name)
    puts = (cells.where(F.col("tablename") == table)
            .withColumn("changed", ~F.col("value").eqNullSafe(F.lag("value").over(versions))
                        | F.lag("version").over(versions).isNull())
            .groupBy("rowkey", "version")
            .agg(F.bool_or("changed").alias("event"), *map(own, ("Uid", "Aid", "behavior", "Time")))
            .where("event"))
    later = F.lead("version").over(Window.partitionBy("rowkey").orderBy("version"))
    numbered = dense_sequence(puts.withColumn("overwritten", later.isNotNull()), ["version"], ties=("rowkey",))
    return numbered.select("rowkey", "version", F.col("seq").cast("string").alias("new_rowkey"),
                           "Uid", "Aid", "behavior", "Time", "overwritten")
