"""Test that streaming results are independent of micro-batch boundaries, interruptions and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from matchlake.queries import streams
from matchlake.schemas import API_RESPONSES, STORED_TABLES
from matchlake.sources.tables import TableFolder
from matchlake.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.datasets import (
    make_arrow_table,
    make_entry,
    make_listing_response,
    make_match_response,
    read_folder,
    make_response,
)


class LandingDirectory:
    """Input directory that simulates incremental arrival of response log files."""

    def __init__(self, spark, root, tables=None):
        self.spark = spark
        self.data_dir = root / "input"
        self.output_dir = root / "output"
        self.log = self.data_dir / "api_responses.parquet"
        self.log.mkdir(parents=True)
        for table in STORED_TABLES:
            pq.write_table(
                make_arrow_table(table, (tables or {}).get(table.name, [])),
                self.data_dir / f"{table.name}.parquet",
            )

    def land(self, *responses):
        pq.write_table(
            make_arrow_table(API_RESPONSES, responses),
            self.log / f"{responses[0]['seq']}.parquet",
        )

    def run(self, job):
        return job(self.spark, str(self.data_dir), str(self.output_dir))


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    original_response_stream = TableFolder.response_stream
    monkeypatch.setattr(
        TableFolder,
        "response_stream",
        lambda self: original_response_stream(self, bytes_per_core=1),
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.incremental_ingest,
        streams.stream_response_health,
        streams.stream_throttle_episodes,
        streams.stream_player_names,
        streams.stream_champion_totals,
        streams.stream_listing_fetches,
    ],
)
def test_result_is_independent_of_batch_boundaries_and_restarts(
    spark, small_dir, tmp_path, job
):
    tables = read_folder(small_dir)
    responses = sorted(tables["api_responses"], key=lambda row: row["seq"])
    landing = LandingDirectory(spark, tmp_path, tables)
    for boundaries in (
        [0, 100, 101, 250, 400],
        [400, 700],
        [700, 850, len(responses)],
        [],
    ):
        for start, end in zip(boundaries, boundaries[1:]):
            landing.land(*responses[start:end])
        result_df = landing.run(job)
    assert collect_tuples(result_df) == collect_tuples(job(spark, small_dir))


@pytest.mark.parametrize(
    "job", [streams.stream_response_health, streams.stream_champion_totals]
)
def test_stream_checkpoints_without_state_store(spark, tmp_path, job):
    landing = LandingDirectory(spark, tmp_path)
    landing.land(make_match_response(1))
    assert landing.run(job).count() == 1
    assert list(landing.output_dir.glob("streams/*/checkpoint")) and not list(
        landing.output_dir.rglob("state")
    )


def test_micro_batches_publish_separately_and_resume_without_data_loss(
    spark, tmp_path, monkeypatch
):
    landing = LandingDirectory(
        spark,
        tmp_path,
        {"champions": [{"championid": 1}], "game_items": [{"itemid": 5}]},
    )
    for seq in (1, 2, 3):
        landing.land(make_match_response(seq, seq))
        os.utime(landing.log / f"{seq}.parquet", (1e9 + seq, 1e9 + seq))
    original_publish = Warehouse.publish

    def fail_after_first_publish(warehouse, *args):
        if warehouse.labels:
            raise InterruptedError
        original_publish(warehouse, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", fail_after_first_publish)
        landing.run(streams.incremental_ingest)
    assert collect_tuples(
        Warehouse(spark, landing.output_dir).read("game_matches"), "matchid"
    ) == [("XX1_1",)]
    assert collect_tuples(landing.run(streams.incremental_ingest), "seq") == [
        (1,),
        (2,),
        (3,),
    ]
    assert Warehouse(spark, landing.output_dir).labels == ["incremental_ingest"] * 3


def test_processes_new_file_with_old_modification_time(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path)
    landing.land(make_response(1, "match", None))
    landing.run(streams.stream_response_health)
    landing.land(make_response(2, "match", None))
    os.utime(landing.log / "2.parquet", (1e9, 1e9))
    assert collect_tuples(landing.run(streams.stream_response_health), "usable") == [
        (2,)
    ]


def test_late_response_merges_adjacent_throttle_episodes(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path)
    assert landing.run(streams.stream_throttle_episodes).isEmpty()
    landing.land(
        *(
            make_response(seq, "match", None, 429, seconds)
            for seq, seconds in enumerate([0, 120, 180.000001])
        )
    )
    assert landing.run(streams.stream_throttle_episodes).count() == 3
    landing.land(make_response(9, "match", None, 503, after_seconds=60))
    assert collect_tuples(
        landing.run(streams.stream_throttle_episodes), "responses", "throttled"
    ) == [(1, 1), (3, 2)]


def test_backfilled_match_does_not_overwrite_latest_player_name(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path)
    for seq, name, match_time in [(1, "New", 2000), (2, "Old", 1000), (3, "", 3000)]:
        landing.land(
            make_match_response(
                seq, seq, [make_entry(riotIdGameName=name)], gameCreation=match_time
            )
        )
        assert collect_tuples(
            landing.run(streams.stream_player_names), "gamename", "seq"
        ) == [("New", 1)]


def test_late_fetch_with_earlier_event_time_replaces_previously_joined_fetch(
    spark, tmp_path
):
    landing = LandingDirectory(spark, tmp_path)
    columns = ("matchid", "fetch_seq", "delay_ms")
    landing.land(
        make_match_response(1, 1, after_seconds=3610),
        make_match_response(2, 2, after_seconds=3610.001),
        make_match_response(3, 2, after_seconds=9.999),
        make_listing_response(4, "p1", ["XX1_1", "XX1_2", "XX1_1"], after_seconds=10),
    )
    assert collect_tuples(landing.run(streams.stream_listing_fetches), *columns) == [
        ("XX1_1", 1, 3_600_000),
        ("XX1_2", None, None),
    ]
    landing.land(
        make_match_response(5, 1, after_seconds=10),
        make_match_response(6, 1, after_seconds=10),
    )
    assert collect_tuples(landing.run(streams.stream_listing_fetches), *columns) == [
        ("XX1_1", 5, 0),
        ("XX1_2", None, None),
    ]


def test_ingests_only_first_valid_document_per_match_even_if_it_adds_no_rows(
    spark, tmp_path
):
    landing = LandingDirectory(
        spark,
        tmp_path,
        {"champions": [{"championid": 1}], "game_items": [{"itemid": 5}]},
    )
    landing.land(
        make_match_response(1, 1, entries=[]),
        make_response(2, "match", "{", matchid="XX1_2"),
    )
    assert landing.run(streams.incremental_ingest).isEmpty()
    landing.land(make_match_response(3, 1), make_match_response(4, 2))
    assert collect_tuples(
        landing.run(streams.incremental_ingest), "matchid", "seq", "item_rows"
    ) == [("XX1_2", 4, 1)]
