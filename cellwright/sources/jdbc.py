"""SQL table output over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  column_types: str | None = None, num_partitions: int | None = None) -> None:
    """Replace ``table`` with the rows of ``df`` (drop, create, insert).

    ``column_types`` sets the created columns' SQL types, e.g. ``"Uid VARCHAR(64)"``.
    ``num_partitions`` caps concurrent connections to the database.
    """
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, mode="overwrite", properties=properties or {})


def read_table(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
