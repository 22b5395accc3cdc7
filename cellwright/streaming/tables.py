"""Small helpers for the tables the streaming jobs keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema, or an empty frame if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store Spark reads the path from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose keys the table does not hold yet, so that a rerun adds nothing."""
    stored = read_or_empty(rows.sparkSession, path, rows.schema).select(*keys)
    rows.join(stored, keys, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
