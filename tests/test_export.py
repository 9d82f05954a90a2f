"""Tests for the SQL export, run against the embedded database."""

import datetime

import pytest

from matchlake.queries import loads
from matchlake.schemas import STORED_TABLES
from tests import brute_force
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.datasets import make_participant, read_folder, write_folder


def test_counts_match_row_by_row_export(spark, data_dir):
    tables = read_folder(data_dir)
    exported_tables = {}
    expected = []
    for table in STORED_TABLES:
        parent_keys = {
            column: {row[column] for row in exported_tables[parent]} | {None}
            for column, parent in table.foreign_keys.items()
        }
        valid_rows = exported_tables[table.name] = [
            row
            for row in tables[table.name]
            if brute_force.fits_column_widths(row)
            and all(row[column] in parent_keys[column] for column in parent_keys)
        ]
        expected.append(
            {
                "table_name": table.name,
                "source_rows": len(tables[table.name]),
                "rejected_rows": len(tables[table.name]) - len(valid_rows),
                "exported_rows": len(valid_rows),
                "null_cells": sum(
                    value is None for row in valid_rows for value in row.values()
                ),
            }
        )
    assert_same_rows(
        collect_dicts(loads.export_sql_database(spark, data_dir)), expected
    )


@pytest.fixture
def awkward_dir(tmp_path):
    names = [
        "\U0001f98a" * 23,
        "\U0001f98a" * 24,
        "",
        None,
        "fox  ",
        "FOX",
        "e\N{COMBINING ACUTE ACCENT}'\"",
    ]
    processed_date = datetime.date(2024, 1, 5)
    tables = {
        "players": [
            {"puuid": f"p{n}", "gamename": name, "last_date_processed": processed_date}
            for n, name in enumerate(names)
        ],
        "game_matches": [{"matchid": "m", "duration": 0.1}],
        "match_participants": [
            make_participant("p0", "m"),
            make_participant("p1", "m"),
        ],
        "participant_items": [
            {"participantid": key, "item_slot": 0}
            for key in ("p0m", "p0m", "p1m", None, None)
        ],
    }
    return write_folder(tmp_path / "input", tables)
