"""Test helpers for overriding Spark config, running reference SQL and comparing results."""

import math
import pickle
from contextlib import contextmanager

import duckdb
import pyarrow.parquet as pq
from pyspark import RDD

from tests.awkward import SCHEMAS

# Force large-data query plans on small inputs: many partitions and no broadcasts.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.ticketmill.broadcast.maxBytes": "0",
    "spark.ticketmill.search.tileRows": "16",
}


@contextmanager
def changed_settings(spark, changes):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_write_bytes(spark):
    """Return the session's cumulative shuffle write bytes from Spark's status store."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def track_collect_sizes(monkeypatch):
    """Patch `RDD.collect` and return a list that records the pickled size of each subsequent result."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        values = original_collect(rdd)
        sizes.append(len(pickle.dumps(values)))
        return values

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def read_table_rows(data_dir, name):
    """Read a table's rows as dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(query, data_dir, tables=SCHEMAS):
    """Run a DuckDB query over the tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal, ignoring order and allowing floating-point error."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        differences = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _is_close(a, b)
        ]
        assert not differences, f"{differences} in the row starting {actual_row[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"


def assert_matches_sql(df, query, data_dir, tables=SCHEMAS):
    """Assert that a DataFrame has the same columns and rows as the result of its reference SQL query."""
    columns, rows = run_sql(query, data_dir, tables)
    assert df.columns == columns, f"{df.columns} where {columns} were expected"
    assert_same_rows(df.collect(), rows)


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return type(a) is type(b) and a == b
