"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwright.session import ensure_settings, join_path

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, publish_ts timestamp_ntz, value binary"
LINE_FILE_SCHEMA = "filename string, line_no bigint, line string"
CELL_SCHEMA = ("tablename string, rowkey string, family string, qualifier string, "
               "value string, version bigint")


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; Parquet keeps its own schema, so nothing is inferred."""
    ensure_settings(spark)
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one named table of a folder as a file stream (each new file is new input).

    The table may be a directory of files or a single file; a missing one raises.
    """
    ensure_settings(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no table {table_path(folder, name)}")
    reader = spark.readStream.schema(schema)
    if files.getFileStatus(path).isDirectory():
        folder = table_path(folder, name)
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
