"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from wardbook.sources.schemas import TABLE_SCHEMAS, columns

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(schema, rows):
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[data_type]) for name, data_type in schema.items()
    )
    return pa.Table.from_pylist(rows, arrow_schema)


def make_rows(names, *values, **common):
    """Build row dicts from tuples of the columns in ``names``, adding ``common`` to each row."""
    return [common | dict(zip(names.split(), row, strict=True)) for row in values]


def create_df(spark, schema_spec, rows):
    """Create a DataFrame from tuples and a schema string such as ``ward day:date``."""
    schema = columns(schema_spec)
    return spark.createDataFrame(
        arrow_table(schema, [dict(zip(schema, row)) for row in rows])
    )


def write_tables(folder, **rows_by_table):
    """Write all tables to ``folder``. Omitted tables are empty and omitted columns are null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = arrow_table(schema, rows_by_table.get(name, []))
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def to_multiset(rows, names=None):
    """Convert a DataFrame, or the ``names`` columns of row dicts, to a multiset of tuples."""
    if names is None:
        return Counter(map(tuple, rows.collect()))
    return Counter(tuple(row.get(name) for name in names) for row in rows)


def index_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, folder, query):
    expected = connect_duckdb(folder).sql(query)
    assert df.columns == expected.columns
    rows = df.collect()
    assert rows, "an empty result proves nothing"
    assert_same_rows(rows, expected.fetchall())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def written_plans(spark):
    """Capture the physical plan of each table written, by path, including intermediate tables."""
    plans = {}

    def with_plan_capture(write):
        def wrapper(writer, path, *args, **kwargs):
            plans[path] = physical_plan(writer._df)
            write(writer, path, *args, **kwargs)

        return wrapper

    patches = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("parquet", "csv")
    }
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        with mock.patch.multiple(DataFrameWriter, **patches):
            yield plans
