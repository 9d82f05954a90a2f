"""Tests shared by all entry points, plus tests for smaller entry points that have no dedicated test module."""

import json

import pytest

from matchlake.cli import discover_entry_points, main
from matchlake.queries import audits, loads, reports
from matchlake.queries.support import read_tables
from matchlake.reports.players import player_performance
from matchlake.schemas import (
    PARTICIPANTS,
    PLAYERS,
    REJECTED_RESPONSES,
    REJECTED_ROWS,
    STATISTICS,
    STORED_TABLES,
)
from matchlake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.datasets import make_participant, read_folder, write_folder

EMPTY_INPUT_ROW_COUNTS = {
    "daily_run": 9,
    "due_requests": 2,
    "export_sql_database": 9,
    "rebuild_tables": 41,
}


@pytest.mark.parametrize("name", discover_entry_points())
def test_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        discover_entry_points()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name",
    [
        "player_retention",
        "play_sessions",
        "peak_concurrency",
        "match_distribution",
        "player_styles",
    ],
)
def test_reports_handle_extreme_timestamps_and_durations(spark, tmp_path, name):
    extremes = [(2**63 - 1, 1.7e308), (-(2**63), 5e-324), (10**17, 5e-324), (0, 1800.0)]
    matches = [
        dict(zip(("matchid", "match_time", "duration"), (f"m{n}", *extremes[n % 4])))
        for n in range(20)
    ]
    participants = [
        make_participant(f"p{n % 4}", f"m{n}", **dict.fromkeys(STATISTICS, 2**31 - 1))
        for n in range(20)
    ]
    input_dir = write_folder(
        tmp_path, {"game_matches": matches, "match_participants": participants}
    )
    assert discover_entry_points()[name](spark, input_dir).toArrow().num_rows > 0


def test_cli_runs_job_and_saves_result(spark, tiny_dir, tmp_path):
    main(
        [
            "pending_requests",
            tiny_dir,
            "--output-dir",
            f"{tmp_path}/out",
            "--today",
            "2024-02-01",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    published_df = Warehouse(spark, tmp_path / "out").read("pending_requests")
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/saved"))
        == collect_tuples(published_df)
        != []
    )


def test_cli_runs_report_against_loaded_warehouse(spark, tiny_dir, tmp_path):
    main(["ingest_matches", tiny_dir, "--output-dir", f"{tmp_path}/out"])
    main(
        [
            "participant_facts",
            tiny_dir,
            "--warehouse",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    loaded_count = Warehouse(spark, tmp_path / "out").read("match_participants").count()
    assert (
        spark.read.parquet(f"{tmp_path}/saved").count()
        == loaded_count
        > len(read_folder(tiny_dir)["match_participants"])
    )


def test_player_performance_can_be_limited_to_tracked_players(spark, rough_dir):
    tracked_df = player_performance(
        *read_tables(spark, rough_dir, PARTICIPANTS, PLAYERS), tracked_only=True
    )
    assert (
        collect_tuples(tracked_df)
        == collect_tuples(
            reports.player_performance(spark, rough_dir).filter("track_history")
        )
        != []
    )


def test_preview_rows_exist_in_source_tables(spark, data_dir):
    tables = read_folder(data_dir)
    preview_rows = collect_dicts(audits.preview_tables(spark, data_dir))
    for table in STORED_TABLES:
        unmatched_rows = json.loads(json.dumps(tables[table.name], default=str))
        table_preview = [row for row in preview_rows if row["table_name"] == table.name]
        assert sorted(row["row_no"] for row in table_preview) == list(
            range(1, 1 + min(10, len(unmatched_rows)))
        )
        for row in table_preview:
            unmatched_rows.remove(json.loads(row["row_json"]))


def test_dashboard_refresh_overwrites_all_datasets(
    spark, tiny_dir, rough_dir, tmp_path
):
    for data_dir in (tiny_dir, rough_dir):
        loads.refresh_dashboard(spark, data_dir, str(tmp_path))
    for report in (
        reports.participant_facts,
        reports.player_performance,
        reports.champion_pool_trend,
        reports.performance_history,
        reports.champion_performance,
        reports.match_distribution,
    ):
        assert_same_rows(
            collect_dicts(Warehouse(spark, tmp_path).read(report.__name__)),
            collect_dicts(report(spark, rough_dir)),
        )


def test_audits_quarantine_invalid_records(spark, rough_dir, tmp_path):
    failed_df = audits.triage_responses(spark, rough_dir, str(tmp_path)).filter(
        "outcome = 'failed'"
    )
    rejected_df = audits.check_match_documents(spark, rough_dir, str(tmp_path)).filter(
        "verdict != 'accepted'"
    )
    orphans_df = audits.check_foreign_keys(spark, rough_dir, str(tmp_path))

    tables = read_folder(rough_dir)
    warehouse = Warehouse(spark, tmp_path)
    bodies = {
        (source, row["seq"]): row["body"]
        for source in ("api_responses", "catalog_responses")
        for row in tables[source]
    }
    reasons = {
        (row.source, row.seq): f"status_{row.status}" for row in failed_df.collect()
    }
    reasons.update(
        {("api_responses", row.seq): row.verdict for row in rejected_df.collect()}
    )
    assert set(collect_tuples(warehouse[REJECTED_RESPONSES])) == {
        (*key, reason, bodies[key]) for key, reason in reasons.items()
    }
    assert (
        warehouse[REJECTED_ROWS].count()
        == sum(row.stored_rows + row.staged_rows for row in orphans_df.collect())
        > 0
    )
