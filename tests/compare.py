"""Helpers for comparing results as multisets of rows."""

import math

import duckdb

from tests.datasets import ALL_TABLES


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )


def _sort_key(values):
    non_floats = [
        (value is not None, value) for value in values if not isinstance(value, float)
    ]
    return (
        repr([value is None for value in values]),
        non_floats,
        [value for value in values if isinstance(value, float)],
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring order, counting duplicates and allowing float tolerance."""
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []
    assert not expected or set(expected[0]) == set(columns)
    left, right = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    mismatches = [(a, b) for a, b in zip(left, right) if not all(map(_is_close, a, b))]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows of {columns} differ, such as {mismatches[:2]}"
