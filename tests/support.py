"""Helpers for comparing Spark results with Python values and DuckDB query results."""

import math
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa

from cartweave.sources.tables import SCHEMAS, table_path


def parallel_map(func, items):
    """Apply ``func`` to each item in a thread pool, since small Spark jobs mostly wait."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(func, items))


def collect_vectors(result):
    """Collect a DataFrame or Arrow table of ``(id, vector)`` rows into a dict of NumPy arrays."""
    return {
        key: np.array(vector, dtype=float)
        for key, vector in collect_sorted_rows(result)
    }


def rms(errors):
    """Return the root mean square of ``errors``."""
    return math.sqrt(np.mean(np.square(list(errors))))


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    columns = [column.to_pylist() for column in _to_arrow_table(result).columns]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows(result, expected, tolerance=1e-9):
    """Assert that ``result`` contains exactly the ``expected`` tuples, in any order."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` has the same columns, types and rows as a DuckDB query."""
    actual = _to_arrow_table(result)
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows(actual, collect_sorted_rows(expected))


def get_shuffle_columns(df):
    """Execute ``df`` and return the column names of each shuffle, excluding cached plans."""
    return [
        list(node.schema().fieldNames())
        for node in _find_executed_nodes(df, "Exchange")
    ]


def count_scanned_rows(df):
    """Execute ``df`` and return the number of rows read from Parquet files."""
    scans = _find_executed_nodes(df, "Scan parquet")
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)


def _find_executed_nodes(df, node_name):
    df.collect()
    pending = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while pending:
        node = pending.pop()
        if node.nodeName().endswith("QueryStage"):
            pending.append(node.plan())
        elif node.nodeName().strip() == node_name:
            yield node
        pending += [node.children().apply(i) for i in range(node.children().size())]


def _to_arrow_table(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _get_column_types(table):
    def format_type(dtype):
        return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
