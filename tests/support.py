"""Test data builders and assertion helpers."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from hexastat.functions.geometry import LAMBERT_93
from hexastat.plans.models import RAW_COLUMNS


def make_duckdb_runner(data_dir):
    """Return a function that runs DuckDB SQL on the raw tables in `data_dir` and returns an Arrow table."""
    connection = duckdb.connect()
    for name in RAW_COLUMNS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return lambda sql: connection.sql(sql).to_arrow_table()


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = DataType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_string_df(spark, column_names, rows):
    """Create a DataFrame of string columns, given their whitespace-separated names."""
    return create_df(
        spark, ", ".join(f"{name} string" for name in column_names.split()), rows
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value for value in row if isinstance(value, float)],
            [value is None for value in row],
        )

    return sorted(rows, key=sort_key)


def _is_close(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected


def assert_rows_equal(actual, expected):
    """Assert that two collections of rows are equal within floating-point tolerance, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns and rows. `expected` must not be empty."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    assert len(expected), "an empty expectation proves nothing"
    assert_rows_equal(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (actual, expected)
        )
    )


def assert_df_matches_table(df, expected):
    """Assert that a DataFrame has the same columns and rows as a non-empty Arrow table."""
    assert_tables_equal(df.toArrow(), expected)


def make_ring(*vertices):
    """Build a closed ring from the given vertices."""
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def square(x, y, side=1):
    """Build a counter-clockwise square ring with its south-west corner at (x, y)."""
    return make_ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def shape(*polygons, srid=LAMBERT_93):
    """Build a multipolygon geometry from polygons, each a list of rings."""
    return {"srid": srid, "polygons": list(polygons)}


def contains_point(polygons, x, y):
    """Return whether any polygon contains the point, using the winding number algorithm."""

    def ring_contains_point(ring):
        angles = [math.atan2(point["y"] - y, point["x"] - x) for point in ring]
        return (
            abs(
                sum(math.remainder(b - a, math.tau) for a, b in zip(angles, angles[1:]))
            )
            > math.pi
        )

    return any(
        ring_contains_point(shell) and not any(map(ring_contains_point, holes))
        for shell, *holes in polygons
    )


def find_connected_components(nodes, has_edge):
    """Find connected components by breadth-first search with brute-force edge checks."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component += neighbours
        components.append(frozenset(component))
    return set(components)


def get_max_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest output partition."""
    partition_sizes = Counter(
        df.selectExpr("spark_partition_id() AS task", "*").toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
