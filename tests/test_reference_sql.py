"""Every query with a reference SQL statement returns the same rows in Spark and DuckDB."""

import pytest

from cellwright.plans import queries
from cellwright.plans.reference_sql import reference_sql
from tests.compare import TABLES, diff, duckdb_rows, spark_rows
from tests.conftest import table_folder

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, name, folder):
    path = table_folder(folder)
    got = spark_rows(getattr(queries, name)(spark, path))
    want = duckdb_rows(reference_sql()[name], path, TABLES)
    assert got == want, diff(got, want)
