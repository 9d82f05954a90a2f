"""Tests for shuffle and write volume when no table is small enough to broadcast. All ids are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length, xxhash64

from matchlake.operators.joins import bloom_prefilter
from matchlake.operators.short_ids import IdEncoder
from matchlake.plans.crawl import backfill_roster
from matchlake.queries import audits, loads, reports, streams
from matchlake.queries.support import AS_OF_DATE, open_job
from matchlake.reports.facts import headline_figures
from matchlake.schemas import API_RESPONSES, PARTICIPANTS, ROSTER
from tests.compare import collect_tuples
from tests.datasets import (
    make_entry,
    make_listing_response,
    make_match_response,
    make_participant,
    make_response,
    write_folder,
)

UNRELATED_ROW_COUNT = 500
SHUFFLE_ROW_COUNT_PATTERN = re.compile(
    r"ShuffleQueryStage .*rowCount=([\d.E+]+).*\n[ :+-]*Exchange"
)


@pytest.fixture
def shuffled(spark, settings, monkeypatch):
    """Provide a function that runs a query and returns its result and the row count of each shuffle."""
    # This AQE rule would remove a completed shuffle from the plan if the downstream join returns no rows.
    excluded_rule = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.optimizer.excludedRules": excluded_rule,
        }
    )
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def record_shuffles(df):
        df.collect()
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffle_sizes.extend(map(float, SHUFFLE_ROW_COUNT_PATTERN.findall(plan)))

    def run_query(query, input_dir):
        record_shuffles(result_df := query(spark, input_dir))
        return result_df, shuffle_sizes

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_shuffles(writer._df)
        or original_write(writer, path),
    )
    return run_query


@pytest.fixture
def world(tmp_path):
    """Provide a function that writes an input directory with one stale player missing one match, plus any extra rows."""

    def write_input(**extra_rows):
        tables = {
            "players": [{"puuid": "p1"}],
            "champions": [{"championid": 1}],
            "game_items": [{"itemid": 5}],
            "api_responses": [
                make_listing_response(1, "p1", ["XX1_1"]),
                make_match_response(2, 1, [make_entry(items=(5, 6, 0, 0, 0, 0, 0))]),
            ],
        }
        merged = {
            name: tables.get(name, []) + extra_rows.get(name, [])
            for name in tables | extra_rows
        }
        return write_folder(tmp_path / "input", merged)

    return write_input


def make_unrelated_rows():
    """Return stored participant and item rows that are unrelated to the incoming match."""
    participants = [
        make_participant(f"other{i}", "XX1_0") for i in range(UNRELATED_ROW_COUNT)
    ]
    items = [
        {"participantid": row["participantid"], "itemid": 5, "item_slot": 0}
        for row in participants
    ]
    return {"match_participants": participants, "participant_items": items}


@pytest.mark.parametrize("words, most", [(1, 5000), (64, 1000), (2**20, 505)])
def test_bloom_prefilter_has_no_false_negatives_at_any_saturation(spark, words, most):
    keys_df = spark.range(0, 5000, 10).selectExpr("int(id) AS id")
    filtered_rows = collect_tuples(
        bloom_prefilter(spark.range(5000), keys_df, ["id"], words)
    )
    assert (
        set(collect_tuples(keys_df)) <= set(filtered_rows)
        and len(set(filtered_rows)) == len(filtered_rows) <= most
    )


def test_crawl_does_not_shuffle_unrelated_rows(shuffled, world):
    result_df, shuffle_sizes = shuffled(
        loads.expand_frontier, world(**make_unrelated_rows())
    )
    assert collect_tuples(result_df) == [("p1", 1, 1, 1)]
    # The only large shuffle is the final count of games per player.
    assert sum(size >= UNRELATED_ROW_COUNT for size in shuffle_sizes) == 1


def test_replay_shuffles_only_stored_rows_referenced_by_quarantine(
    shuffled, world, tmp_path
):
    def load_and_replay(spark, input_dir):
        loads.ingest_matches(spark, input_dir, str(tmp_path))
        return loads.replay_quarantine(spark, input_dir, str(tmp_path))

    result_df, shuffle_sizes = shuffled(load_and_replay, world(**make_unrelated_rows()))
    assert collect_tuples(result_df, "itemid", "outcome") == [(6, "held")]
    assert max(shuffle_sizes) < 10


@pytest.mark.parametrize("code", [xxhash64, length])
def test_id_encoder_round_trips_despite_hash_collisions(spark, code):
    rows = [
        ("am", "a", "m"),
        ("bm", "b", "m"),
        ("odd", "a", "m"),
        ("m", "", "m"),
        ("x", None, "m"),
        ("cc", "cc", None),
    ]
    participants_df = spark.createDataFrame(
        rows + rows[:1], "participantid string, puuid string, matchid string"
    )
    players_df = spark.createDataFrame(
        [("a", "Fox"), ("cc", "Owl"), ("d", "Elk")], "puuid string, gamename string"
    )
    encoder = IdEncoder(participants_df, code)
    columns = [*participants_df.columns, "gamename"]
    expected = collect_tuples(
        participants_df.join(players_df, "puuid", "left"), *columns
    )
    assert (
        collect_tuples(
            encoder.restore(encoder.shorten(participants_df), players_df), *columns
        )
        == expected
    )


def test_ingest_result_shuffles_full_player_ids_with_wide_rows_only_once(
    spark, world, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = loads.ingest_matches(spark, world())
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    wide_shuffles = [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
        if "kills#" in columns
    ]
    # Spark suffixes bigint columns with L in query plans, so this pattern skips the encoded ids.
    assert (
        sum(bool(re.search(r"puuid#\d+\b", columns)) for columns in wide_shuffles) == 1
    )
    assert collect_tuples(
        result_df, "participantid", "puuid", "item_rows", "is_new"
    ) == [("p1XX1_1", "p1", 1, True)]


def test_incremental_ingest_does_not_shuffle_unrelated_rows(shuffled, world):
    result_df, shuffle_sizes = shuffled(
        streams.incremental_ingest, world(**make_unrelated_rows())
    )
    assert collect_tuples(result_df, "participantid", "seq", "item_rows") == [
        ("p1XX1_1", 2, 1)
    ]
    assert max(shuffle_sizes) < 10


def test_player_count_avoids_grouping_by_player_and_cube_cell(spark):
    rows = [
        ("a", 0, 400, "TOP"),
        ("a", 0, 420, "TOP"),
        ("a", None, 400, None),
        ("b", 0, 400, ""),
        (None, 0, 9, ""),
    ]
    facts_df = spark.createDataFrame(
        rows * 2,
        "puuid string, match_time bigint, queue bigint, participant_role string",
    )
    metrics_df = headline_figures(
        facts_df.selectExpr("*", "CAST(NULL AS string) AS matchid", "true AS win")
    )
    by_queue_df = metrics_df.filter("all_months AND all_roles").select(
        "queue", "player_count"
    )
    assert dict(by_queue_df.collect()) == {None: 2, 9: 0, 400: 2, 420: 1}
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]",
        metrics_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert grouping_keys and not any(
        "puuid" in keys and "all_months" in keys for keys in grouping_keys
    )


def test_dry_run_load_does_not_shuffle_full_documents_or_exploded_items(
    spark, world, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    result_df = audits.load_rejects(
        spark,
        world(api_responses=[make_match_response(0, 1, [make_entry(championId=2)])]),
    )
    assert collect_tuples(result_df) == [
        ("participant_items", "unknown:itemid", 1, 2, 2)
    ]
    shuffled_columns = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffled_columns and not re.search(
        "participants#|item_slot#", "".join(shuffled_columns)
    )
    assert not re.search("partial_max_by.*participants#", "".join(plans))


def test_backfill_shuffles_only_relevant_responses(shuffled, world):
    def run_backfill(spark, input_dir):
        inputs, warehouse = open_job(spark, input_dir, None)
        backfill_roster(warehouse, inputs[API_RESPONSES], inputs[ROSTER], AS_OF_DATE)
        return warehouse[PARTICIPANTS]

    roster_row = {"gamename": "Fox", "tagline": "T1"}
    lookups = [
        make_response(3, "account", {"puuid": "p1"}, **roster_row),
        make_listing_response(4, "p1", ["XX1_1"], page_size=100),
    ]
    unrelated_responses = [
        make_match_response(i, i) for i in range(10, 10 + UNRELATED_ROW_COUNT)
    ]
    result_df, shuffle_sizes = shuffled(
        run_backfill,
        world(roster=[roster_row], api_responses=lookups + unrelated_responses),
    )
    assert collect_tuples(result_df, "participantid") == [("p1XX1_1",)]
    assert max(shuffle_sizes) < 10


def test_daily_run_does_not_shuffle_unrelated_rows_and_writes_zstd(
    shuffled, world, tmp_path
):
    result_df, shuffle_sizes = shuffled(
        lambda spark, input_dir: loads.daily_run(spark, input_dir, str(tmp_path)),
        world(**make_unrelated_rows()),
    )
    assert (
        "participant_items",
        UNRELATED_ROW_COUNT,
        1,
        0,
        UNRELATED_ROW_COUNT + 1,
    ) in collect_tuples(result_df)
    assert max(shuffle_sizes) < UNRELATED_ROW_COUNT
    file_metadata = [
        pq.read_metadata(path)
        for path in tmp_path.glob("*participant*/*/run=*/*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_crawl_priority_does_not_reshuffle_edges_on_every_iteration(shuffled, world):
    edges = [(f"q{player}", f"m{match}") for player in range(40) for match in range(40)]
    rows = [
        make_participant(*edge, participantid=str(i))
        for i, edge in enumerate(edges + edges[:3])
    ]
    input_dir = world(
        match_participants=rows, players=[{"puuid": "q0", "track_history": True}]
    )
    result_df, shuffle_sizes = shuffled(reports.crawl_priority, input_dir)
    assert collect_tuples(result_df)[:2] == [
        ("q0", 40, pytest.approx(0.15 + 0.85 / 40)),
        ("q1", 40, pytest.approx(0.85 / 40)),
    ]
    assert 0 < sum(size >= len(edges) for size in shuffle_sizes) < 10
