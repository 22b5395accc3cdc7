"""Row-set comparison between a Spark result and a DuckDB result."""

import datetime
import decimal
import math
import os

import duckdb


def normalise(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df):
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=sort_key)


def duckdb_rows(sql: str, folder: str, tables):
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=sort_key)


TABLES = ["behavior_messages", "behavior_log_lines", "store_cells", "scanned_rows",
          "sensor_files", "sensor_file_lines", "sensor_messages", "bulk_cell_lines"]


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=sort_key)[:limit],
            "only_sql": sorted(sb - sa, key=sort_key)[:limit],
            "n_spark": len(a), "n_sql": len(b)}
