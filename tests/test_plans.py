"""Test the physical plan properties that keep the jobs fast on large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, spark_partition_id, struct

from matchlake.audits.tables import preview_tables
from matchlake.operators.joins import attach, restrict, tiled_join
from matchlake.operators.merge import find_new_rows
from matchlake.plans.matches import ingest_matches
from matchlake.queries import audits, loads, models, planning, reports, staging
from matchlake.schemas import API_RESPONSES, PARTICIPANTS, STORED_TABLES
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import TableFolder
from matchlake.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.datasets import ALL_TABLES, make_df, make_match_response


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plans


@pytest.mark.parametrize(
    "query, decodes",
    [
        (staging.flatten_participants, 1),
        (staging.filter_item_slots, 1),
        (staging.changed_rows, 1),
        (staging.scan_match_listings, 1),
        (audits.check_column_widths, 1),
        (planning.unseen_matches, 1),
        # One from_json call for the response body and one for the participants.
        (audits.document_key_drift, 2),
        # Both catalog layouts (map and array), each decoded as strings and as variants, plus one call for the entries.
        (audits.check_catalog_entries, 5),
    ],
)
def test_filters_do_not_duplicate_json_parsing(
    spark, tiny_dir, settings, query, decodes
):
    settings({"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_executed_plan(query(spark, tiny_dir))
    assert plan.count("parseJson") == 1 and plan.count("from_json") == decodes


def test_refresh_parses_only_required_responses(spark, tiny_dir, written_plans):
    loads.refresh_stale_players(spark, tiny_dir)
    parsing_plans = [plan for plan in written_plans if "parseJson" in plan]
    # One plan parses the listings and the other parses the match documents.
    assert len(parsing_plans) == 2
    assert all(
        "LeftSemi" in plan.split("parseJson", 1)[1].split("FileScan")[0]
        for plan in parsing_plans
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.champion_performance,
        reports.approx_champion_overlap,
        reports.peak_concurrency,
        reports.inventory_cost_at_patch,
        reports.frequent_teammates,
        planning.pending_requests,
        loads.refresh_catalogs,
    ],
)
def test_no_cross_joins_or_python_udfs(spark, tiny_dir, written_plans, query):
    plans = [get_executed_plan(query(spark, tiny_dir)), *written_plans]
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", "".join(plans))


@pytest.mark.parametrize(
    "query", [planning.pending_requests, planning.recent_fetch_plan]
)
def test_planning_parses_listings_once_and_only_required_matches(
    spark, tiny_dir, written_plans, settings, query
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plans = [get_executed_plan(query(spark, tiny_dir)), *written_plans]
    parse_subplans = [
        re.match("(?s).*?FileScan[^\n]*", part)[0]
        for plan in plans
        for part in plan.split("parseJson")[1:]
    ]
    assert sum("EqualTo(kind,listing)" in subplan for subplan in parse_subplans) == 1
    assert [
        "LeftSemi" in subplan
        for subplan in parse_subplans
        if "EqualTo(kind,match)" in subplan
    ] == [True]


@pytest.mark.parametrize(
    "query, table",
    [
        (reports.participant_facts, "participant_items"),
        (reports.champion_performance, "match_participants"),
        (loads.upsert_players, "players"),
        (loads.upsert_matches, "game_matches"),
        (loads.fill_participant_queues, "match_participants"),
    ],
)
def test_main_table_is_scanned_once(spark, tiny_dir, written_plans, query, table):
    plans = [get_executed_plan(query(spark, tiny_dir)), *written_plans]
    assert "".join(plans).count(f"/{table}.parquet") == 1


def test_item_tags_are_excluded_from_item_aggregation_shuffle(spark, tiny_dir):
    plan = get_executed_plan(reports.participant_facts(spark, tiny_dir))
    assert re.search(
        r"keys=\[participantid#\d+\], functions=\[partial_collect_list\(itemid#\d+L, 0, 0\)\]",
        plan,
    )


def test_frequent_item_sets_does_not_recompute_previous_levels(
    spark, tiny_dir, written_plans
):
    reports.frequent_item_sets(spark, tiny_dir)
    assert max(plan.count("posexplode") for plan in written_plans) == 1


@pytest.mark.parametrize("job", [loads.daily_run, loads.expand_frontier])
def test_multi_step_run_writes_each_table_once(spark, tiny_dir, tmp_path, job):
    job(spark, tiny_dir, str(tmp_path))
    for table in ("players", "game_matches", "match_participants", "participant_items"):
        assert len(list(tmp_path.glob(f"{table}/*/run=*"))) == 1


def test_matches_table_is_rewritten_only_when_a_match_is_updated(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    version_dirs = []
    for responses in (
        [make_match_response(1, 1)],
        [],
        [make_match_response(2, 2)],
        [make_match_response(3, 1, gameDuration=900)],
    ):
        ingest_matches(warehouse, make_df(spark, API_RESPONSES, responses))
        version_dirs.append(warehouse.location("game_matches").rpartition("/")[2])
    assert version_dirs == ["1", "1", "1", "4"]
    assert collect_tuples(warehouse.read("game_matches"), "matchid", "duration") == [
        ("XX1_1", 900.0),
        ("XX1_2", 1800.0),
    ]


def test_tiled_join_distributes_single_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    joined_pdf = (
        tiled_join(left_df, right_df, ["key"], size=50)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(joined_pdf) == len(joined_pdf.drop_duplicates(["a", "b"])) == 300**2
    assert joined_pdf.task.value_counts(normalize=True).max() < 0.3


@pytest.fixture(scope="module")
def hot_player_dir(spark, tmp_path_factory):
    """Write a skewed dataset of multi-file tables in which one player has a third of the games across two months."""
    data_dir = tmp_path_factory.mktemp("hot")
    base_df = spark.range(12_000, numPartitions=4).withColumn(
        "key", md5(col("id").cast("string"))
    )
    exprs_by_table = {
        "players": ["IF(id = 0, 'BOT', key) AS puuid", "true AS track_history"],
        "game_matches": ["key AS matchid", "id % 2 * 3000000000 AS match_time"],
        "match_participants": [
            "key AS participantid",
            "md5(string(id DIV 2)) AS matchid",
            "id % 2 = 0 AS win",
            "IF(id % 3 = 0, 'BOT', key) AS puuid",
        ],
    }
    for name, table in ALL_TABLES.items():
        df = (
            base_df.selectExpr(*exprs_by_table[name])
            if name in exprs_by_table
            else make_df(spark, table, [])
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        reports.participant_facts,
        loads.ingest_matches,
        reports.tracked_distance,
        reports.crawl_priority,
        models.player_ratings,
    ],
)
def test_skew_join_optimization_applies_to_hot_player_key(
    spark, hot_player_dir, settings, monkeypatch, query
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df):
        if re.search(r"Join \[puuid#", get_executed_plan(df)):
            plans.append(get_final_plan(df))

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_plan(writer._df) or original_write(writer, path),
    )
    record_plan(query(spark, hot_player_dir))
    assert re.search(r"Join\(skew=true\) \[puuid#", "".join(plans))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    assert (
        "ReadSchema: struct<matchid:string,championid:bigint,win:boolean>"
        in get_executed_plan(reports.champion_synergy(spark, tiny_dir))
    )
    assert "LessThan(last_date_processed,2024-01-22)" in get_executed_plan(
        planning.next_players(spark, tiny_dir)
    )


def test_preview_scans_only_required_files(spark, tiny_dir):
    tables = {table: TableFolder(spark, tiny_dir)[table] for table in STORED_TABLES}
    tables[PARTICIPANTS] = materialize(tables[PARTICIPANTS].repartition(40))
    preview_df = preview_tables(tables).where(col("table_name") == PARTICIPANTS.name)
    assert (
        re.search(r"DataFilters: \[[^\]]*file_path", get_executed_plan(preview_df))
        and preview_df.count() == 10
    )


def test_small_batch_does_not_shuffle_stored_table(spark, large_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    stored_df = TableFolder(spark, large_dir)[PARTICIPANTS]
    plan = get_executed_plan(
        find_new_rows(materialize(stored_df.limit(10)), stored_df, PARTICIPANTS.key)
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", plan)


@pytest.mark.parametrize("join", [attach, restrict])
def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, settings, join
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = materialize(
        spark.range(200_000).selectExpr(
            "IF(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS value"
        )
    )
    counts_df = skewed_df.groupBy("key").agg(count("*").alias("size"))
    assert "skew=true" in get_final_plan(
        join(skewed_df, counts_df, ["key"]).groupBy("key").agg(F.max(struct("*")))
    )
