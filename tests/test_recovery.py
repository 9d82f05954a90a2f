"""Test that interrupted or rerun jobs neither lose nor duplicate data."""

import threading
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from matchlake.plans.maintenance import compact_tables, create_tables
from matchlake.queries import loads, reports, streams
from matchlake.schemas import (
    PARTICIPANTS,
    PLAYERS,
    REJECTED_RESPONSES,
    REJECTED_ROWS,
    STORED_TABLES,
)
from matchlake.sources.changes import Changes
from matchlake.sources.scratch import (
    release_materialized,
    materialize,
    get_scratch_folder,
)
from matchlake.sources.tables import TableFolder
from matchlake.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.datasets import make_df, make_participant


class InjectedFailure(Exception):
    pass


def contents(spark, data_dir, output_dir):
    warehouse = Warehouse(spark, output_dir, seed=TableFolder(spark, data_dir))
    return {
        table.name: collect_tuples(warehouse[table])
        for table in (*STORED_TABLES, REJECTED_RESPONSES, REJECTED_ROWS)
    }


def run_with_write_failure(monkeypatch, job, label_substring):
    """Run `job`, failing only the participants write of the first run whose label contains `label_substring`."""
    original_write = Warehouse.write

    def failing_write(self, run, table, *args, **kwargs):
        if label_substring in run.label and table == PARTICIPANTS:
            raise InjectedFailure
        return original_write(self, run, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Warehouse, "write", failing_write)
        job()


@pytest.mark.parametrize(
    "job, stops",
    [
        (loads.ingest_matches, ["ingest"]),
        (loads.daily_run, ["daily_run"]),
        (streams.incremental_ingest, ["ingest"]),
    ],
)
def test_retry_after_failure_matches_uninterrupted_run(
    spark, tiny_dir, tmp_path, monkeypatch, job, stops
):
    baseline_dir = str(tmp_path / "smooth")
    retry_dir = str(tmp_path / "bumpy")
    expected = collect_tuples(job(spark, tiny_dir, baseline_dir))
    for label_substring in stops:
        run_with_write_failure(
            monkeypatch, lambda: job(spark, tiny_dir, retry_dir), label_substring
        )
    assert collect_tuples(job(spark, tiny_dir, retry_dir)) == expected
    assert contents(spark, tiny_dir, retry_dir) == contents(
        spark, tiny_dir, baseline_dir
    )


def test_replay_quarantine_is_atomic_and_idempotent(
    spark, small_dir, tmp_path, monkeypatch
):
    def replay():
        return (
            loads.replay_quarantine(spark, small_dir, str(tmp_path))
            .filter("outcome = 'loaded'")
            .count()
        )

    loads.ingest_matches(spark, small_dir, str(tmp_path))
    loads.refresh_catalogs(spark, small_dir, str(tmp_path))
    initial_state = contents(spark, small_dir, tmp_path)
    run_with_write_failure(monkeypatch, replay, "replay")
    assert contents(spark, small_dir, tmp_path) == initial_state
    assert replay() > 0
    replayed_state = contents(spark, small_dir, tmp_path)
    assert replay() == 0 and contents(spark, small_dir, tmp_path) == replayed_state


def test_players_are_not_marked_tracked_before_their_matches_are_written(
    spark, tiny_dir, tmp_path, monkeypatch
):
    initial_state = contents(spark, tiny_dir, tmp_path)
    run_with_write_failure(
        monkeypatch,
        lambda: loads.backfill_roster(spark, tiny_dir, str(tmp_path)),
        "backfill",
    )
    assert list(tmp_path.glob("players/*/*/*.parquet"))
    assert contents(spark, tiny_dir, tmp_path) == initial_state


@pytest.mark.parametrize(
    "job",
    [
        loads.daily_run,
        loads.refresh_catalogs,
        loads.ingest_matches,
        loads.refresh_stale_players,
        loads.repair_partial_loads,
        loads.fill_participant_queues,
        loads.upsert_players,
        loads.upsert_matches,
        loads.append_participants_daily,
        loads.append_participant_items,
    ],
)
def test_job_is_idempotent(spark, tiny_dir, tmp_path, job):
    job(spark, tiny_dir, str(tmp_path))
    first_run_state = contents(spark, tiny_dir, tmp_path)
    job(spark, tiny_dir, str(tmp_path))
    assert contents(spark, tiny_dir, tmp_path) == first_run_state


def test_appends_write_only_new_rows_and_old_versions_are_retained(spark, tmp_path):
    seed_df, first_df, second_df = (
        make_df(spark, PARTICIPANTS, [make_participant(puuid, "m")]) for puuid in "abc"
    )
    warehouse = Warehouse(spark, tmp_path, seed={PARTICIPANTS: seed_df})
    warehouse.publish("one", Changes(append={PARTICIPANTS: first_df}))
    warehouse.publish("two", Changes(append={PARTICIPANTS: second_df}))
    original_location = warehouse.location(PARTICIPANTS.name)

    reopened = Warehouse(spark, tmp_path)
    compact_tables(reopened)
    assert collect_tuples(reopened[PARTICIPANTS], "puuid") == [("a",), ("b",), ("c",)]
    assert all("run=3" in path for path in reopened[PARTICIPANTS].inputFiles())
    create_tables(reopened)
    assert (
        reopened[PARTICIPANTS].isEmpty()
        and reopened.read("players").columns == PLAYERS.columns
    )
    assert collect_tuples(spark.read.parquet(original_location), "puuid", "run") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_runs_are_ordered_numerically_not_lexicographically(spark, tmp_path):
    (tmp_path / "_runs").mkdir()
    (tmp_path / "_runs" / "999998-stopped.started").touch()
    for puuid in ("earlier", "later"):
        Warehouse(spark, tmp_path).publish(
            puuid,
            Changes(replace={PLAYERS: make_df(spark, PLAYERS, [{"puuid": puuid}])}),
        )
    assert Warehouse(spark, tmp_path).labels == ["earlier", "later"]
    assert collect_tuples(Warehouse(spark, tmp_path)[PLAYERS], "puuid") == [("later",)]


def test_release_materialized_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    intermediate_df = materialize(spark.range(3))
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, intermediate_df)
    ]
    release_materialized(source_df)
    release_materialized(intermediate_df)
    assert [file.exists() for file in files] == [True, False]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_get_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


@contextmanager
def losing_shuffles(spark, every_seconds):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        while not stop_event.wait(every_seconds):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    fault_injector = threading.Thread(target=remove_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "job", [loads.ingest_matches, reports.play_sessions, reports.frequent_item_sets]
)
def test_lost_shuffle_output_does_not_change_the_result(
    spark, small_dir, settings, job
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = collect_tuples(job(spark, small_dir))
    with losing_shuffles(spark, every_seconds=0.7):
        assert collect_tuples(job(spark, small_dir)) == expected
