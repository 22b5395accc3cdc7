"""Line files (text, one record per line) as DataFrames, keeping each line's file and order."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.operators.sequence import dense_sequence
from cellwright.session import join_path


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, blank lines included.

    Columns: ``filename`` (the file's path), ``line_order`` (increasing with the
    line's position in its file) and ``line``. A file split keeps its lines in
    order inside one task and splits are ordered by their start, so (split start,
    position in task) orders the lines of a file.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("filename"),
        F.struct(F.col("_metadata.file_block_start").alias("split_start"),
                 F.monotonically_increasing_id().alias("position")).alias("line_order"),
        F.col("value").alias("line"))


def folder_root(spark: SparkSession, folder: str) -> str:
    """What comes before a file's name inside the folder in its full path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(path).toUri().getPath().rstrip("/") + "/"


def read_line_folder(spark: SparkSession, folder: str,
                     names: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """All text files below a folder, or those named: their listing and their numbered lines.

    The listing has ``filename`` (the path inside the folder), ``size_bytes`` and
    ``lines``, for empty files too. Lines have ``filename, line_no, line``, numbered
    from 1 in each file. Only a newline ends a line, and large files are read in
    parallel parts.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(
        folder if names is None else [join_path(folder, name) for name in names])
    root = folder_root(spark, folder)
    named = [(unquote(file).split(root, 1)[1],) for file in raw.inputFiles()]

    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.substring(decoded, F.locate(root, decoded) + len(root), F.length(decoded)).alias("filename")
    sizes = raw.select(name, F.col("_metadata.file_size").alias("size")).groupBy("filename").agg(
        F.max("size").alias("size"), F.count("*").alias("n"))
    zero = F.lit(0).cast("bigint")
    listing = spark.createDataFrame(named, "filename string").join(sizes, "filename", "left").select(
        "filename", F.coalesce("size", zero).alias("size_bytes"), F.coalesce("n", zero).alias("lines"))

    placed = raw.select(name, F.col("_metadata.file_block_start").alias("part"),
                        F.monotonically_increasing_id().alias("position"), F.col("value").alias("line"))
    lines = dense_sequence(placed, ["filename", "part", "position"], "line_no", start=1, within=1)
    return listing, lines.select("filename", "line_no", "line")
