"""Fixture for querying the sample corpus with DuckDB."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return lambda sql: connection.sql(sql).to_arrow_table()
