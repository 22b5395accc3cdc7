"""Manifest registry: expected keys per file and version, stored as two tables.

``registrations`` holds one row per file and version, ``manifest_keys`` one row
per expected key. Registering a file again adds the next version; only the
newest version counts, so earlier acknowledgements stop counting and all its
keys are pending again.

Each key has a place: a bit in one of the file's bitmaps of ``BITMAP_BITS`` bits. The keys
received of a file are then a few kilobytes that merge by OR, in any order and any
number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwright.session import join_path

REGISTRATION_SCHEMA = ("filename string, manifest_version bigint, expected bigint, "
                       "open boolean, registered_at timestamp_ntz")
KEY_SCHEMA = "filename string, manifest_version bigint, rowkey string, bitmap int, bit int, bucket int"
FILE_BUCKETS = 64
BITMAP_BITS = 32768


def file_bucket():
    """The partition that holds a file's keys, so that a batch reads only those of its files."""
    return F.pmod(F.hash("filename"), F.lit(FILE_BUCKETS)).cast("int")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # a registry that has never been written
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_registrations(spark: SparkSession, registry: str) -> DataFrame:
    return _read_or_empty(spark, join_path(registry, "registrations"), REGISTRATION_SCHEMA)


def read_manifest_keys(spark: SparkSession, registry: str) -> DataFrame:
    return _read_or_empty(spark, join_path(registry, "manifest_keys"), KEY_SCHEMA)


def current_registrations(spark: SparkSession, registry: str) -> DataFrame:
    """The newest registration of each file."""
    regs = read_registrations(spark, registry)
    return (regs.groupBy("filename")
            .agg(F.max_by(F.struct(*regs.columns), "manifest_version").alias("_r"))
            .select("_r.*"))


def current_manifest(spark: SparkSession, registry: str) -> DataFrame:
    """Expected keys of each file's newest version, with its registration time."""
    regs = current_registrations(spark, registry).select("filename", "manifest_version",
                                                         "registered_at")
    return read_manifest_keys(spark, registry).join(regs, ["filename", "manifest_version"])


def register(spark: SparkSession, registry: str, listing: DataFrame,
             manifest_rows: DataFrame, registered_at=None) -> DataFrame:
    """Register the files of ``listing`` with their keys in ``manifest_rows`` (filename, rowkey).

    Each file gets the version after its newest one; a file without keys expects
    nothing. Keys are written before the registration rows, so a reader never sees a
    registration without its keys. Returns the new registration rows.
    """
    keys = manifest_rows.select("filename", "rowkey").persist()  # read from the files' text only once
    try:
        return _write_registrations(spark, registry, listing, keys, registered_at)
    finally:
        keys.unpersist()


def _write_registrations(spark: SparkSession, registry: str, listing: DataFrame, keys: DataFrame,
                         registered_at) -> DataFrame:
    previous = (read_registrations(spark, registry).groupBy("filename")
                .agg(F.max("manifest_version").alias("_prev")))
    at = F.lit(registered_at).cast("timestamp_ntz") if registered_at is not None \
        else F.localtimestamp()
    counts = keys.groupBy("filename").agg(F.count(F.lit(1)).alias("_keys"))
    expected = F.coalesce("_keys", F.lit(0).cast("bigint"))
    regs = (listing.select("filename").join(counts, "filename", "left")
            .join(previous, "filename", "left")
            .select("filename",
                    (F.coalesce("_prev", F.lit(0)) + 1).cast("bigint").alias("manifest_version"),
                    expected.alias("expected"), (expected > 0).alias("open"),
                    at.alias("registered_at")))
    # Pin the versions: the registry is about to change under the plan that read it.
    regs = regs.checkpoint(eager=True)
    # Half of the bits stay free on average, so no bitmap can run full by chance.
    bitmaps = F.ceil(F.col("expected") * 2 / BITMAP_BITS)
    placed = keys.join(regs.select("filename", "manifest_version", "expected"), "filename").withColumn(
        "bitmap", F.pmod(F.xxhash64("rowkey"), bitmaps).cast("int"))
    bit = F.row_number().over(Window.partitionBy("filename", "bitmap").orderBy("rowkey")) - 1
    (placed.select("filename", "manifest_version", "rowkey", "bitmap", bit.alias("bit"), file_bucket().alias("bucket"))
     .hint("rebalance", "bucket").sortWithinPartitions("bucket", "filename").write.mode("append").partitionBy("bucket")
     .parquet(join_path(registry, "manifest_keys")))
    regs.write.mode("append").parquet(join_path(registry, "registrations"))
    return regs
