"""Tests that every entry point with an equivalent SQL query returns the same schema and rows as that query."""

import pytest

from matchlake.cli import discover_entry_points
from matchlake.queries.support import SQL_FOLDER, load_equivalent_sql
from tests.compare import assert_same_rows, run_sql


def get_schema_signature(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@pytest.mark.parametrize("name", sorted(path.stem for path in SQL_FOLDER.glob("*.sql")))
def test_result_matches_equivalent_sql(spark, data_dir, name):
    expected = run_sql(data_dir, load_equivalent_sql(name))
    actual = discover_entry_points()[name](spark, data_dir).toArrow()
    assert get_schema_signature(actual) == get_schema_signature(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
