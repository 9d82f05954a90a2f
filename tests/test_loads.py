"""Test that load jobs write the same tables as the row-by-row reference implementation and report accurate results."""

import datetime
from collections import Counter

import pytest

from matchlake.queries import audits, loads, streams
from matchlake.schemas import MATCHES, PARTICIPANTS, STORED_TABLES
from matchlake.sources.tables import TableFolder
from matchlake.sources.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_same_rows, collect_dicts
from tests.datasets import read_folder, write_folder


class LoadHarness:
    """Run a load job on a data directory and compare it with a reference lake seeded from the same tables."""

    def __init__(self, spark, data_dir, output_dir):
        self.arguments = spark, data_dir, output_dir
        self.before = read_folder(data_dir)
        self.lake = brute_force.ReferenceLake(self.before)

    def added(self, table_name):
        return self.lake.tables[table_name][len(self.before[table_name]) :]

    def actions(self, table_name):
        unchanged_flags = [
            old == new
            for old, new in zip(self.before[table_name], self.lake.tables[table_name])
        ]
        return ["kept" if unchanged else "updated" for unchanged in unchanged_flags] + [
            "inserted"
        ] * len(self.added(table_name))

    def check(self, job, expected):
        spark, data_dir, output_dir = self.arguments
        result = collect_dicts(job(*self.arguments))
        warehouse = Warehouse(spark, output_dir, seed=TableFolder(spark, data_dir))
        for table in STORED_TABLES:
            assert_same_rows(
                collect_dicts(warehouse[table]), self.lake.tables[table.name]
            )
        assert_same_rows(result, expected)


@pytest.fixture
def trial(spark, data_dir, tmp_path):
    return LoadHarness(spark, data_dir, str(tmp_path))


def test_refresh_catalogs(trial):
    trial.lake.refresh_catalogs()
    columns_by_table = {
        "champions": ("id", "name", "detail"),
        "queue_ids": ("id", "name", "detail"),
        "game_items": ("id", "name", "gold_cost", "item_depth"),
        "champion_tags": ("id", "name"),
        "item_tags": ("id", "name"),
    }
    null_defaults = dict.fromkeys(("detail", "gold_cost", "item_depth"))
    expected = [
        {
            **null_defaults,
            **dict(zip(columns, row.values())),
            "table_name": name,
            "action": action,
        }
        for name, columns in columns_by_table.items()
        for row, action in zip(trial.lake.tables[name], trial.actions(name))
    ]
    trial.check(loads.refresh_catalogs, expected)


def test_ingest_matches(trial):
    trial.lake.load(trial.lake.documents)
    tables = trial.lake.tables
    players = {row["puuid"]: row for row in tables["players"]}
    matches = {row["matchid"]: row for row in tables["game_matches"]}
    item_counts = Counter(row["participantid"] for row in tables["participant_items"])
    expected = [
        {
            **{
                name: players.get(row["puuid"], {}).get(name)
                for name in ("gamename", "tagline")
            },
            **{
                name: matches.get(row["matchid"], {}).get(name)
                for name in MATCHES.updatable
            },
            **{
                name: row[name]
                for name in (
                    "participantid",
                    "puuid",
                    "matchid",
                    "championid",
                    "participant_role",
                    "kills",
                    "win",
                )
            },
            "item_rows": item_counts[row["participantid"]],
            "is_new": action == "inserted",
        }
        for row, action in zip(
            tables["match_participants"], trial.actions("match_participants")
        )
    ]
    trial.check(loads.ingest_matches, expected)


def test_load_rejects(spark, data_dir, trial):
    trial.lake.load(trial.lake.documents)
    match_bodies = [
        row["body"]
        for row in trial.before["api_responses"]
        if (row["kind"], row["status"]) == ("match", 200)
    ]
    malformed_count = sum(
        brute_force.match_verdict(body) not in ("accepted", "empty")
        for body in match_bodies
    )
    reject_counts_df = (
        audits.load_rejects(spark, data_dir).groupBy("table_name").sum("rejects")
    )
    assert dict(reject_counts_df.collect()) == trial.lake.rejects + Counter(
        api_responses=malformed_count
    )


def test_backfill_roster(trial):
    games_before = trial.lake.games()
    trial.lake.backfill_roster()
    games_after = trial.lake.games()
    expected = [
        {
            **row,
            "games": games_after[row["puuid"]],
            "new_games": games_after[row["puuid"]] - games_before[row["puuid"]],
        }
        for row in trial.lake.tables["players"]
    ]
    trial.check(loads.backfill_roster, expected)


def test_refresh_stale_players(trial):
    games_before = trial.lake.games()
    selected_players = trial.lake.crawl(budget=50)
    new_games = trial.lake.games() - games_before
    expected = [
        {
            **row,
            "picked": row["puuid"] in selected_players,
            "new_games": new_games[row["puuid"]],
        }
        for row in trial.lake.tables["players"]
    ]
    trial.check(loads.refresh_stale_players, expected)


def test_expand_frontier(trial):
    selected_players = trial.lake.crawl()
    game_counts = trial.lake.games()
    expected = [
        dict(puuid=puuid, round_no=round_no, unseen=unseen, games=game_counts[puuid])
        for puuid, (round_no, unseen) in selected_players.items()
    ]
    trial.check(loads.expand_frontier, expected)


def test_daily_run(trial):
    trial.lake.refresh_catalogs()
    trial.lake.backfill_roster()
    trial.lake.crawl(budget=50)
    action_counts = {
        table.name: Counter(trial.actions(table.name)) for table in STORED_TABLES
    }
    expected = [
        {
            "table_name": name,
            "rows_before": len(trial.before[name]),
            "rows_inserted": counts["inserted"],
            "rows_updated": counts["updated"],
            "rows_after": counts.total(),
        }
        for name, counts in action_counts.items()
    ]
    trial.check(loads.daily_run, expected)


def test_consecutive_daily_runs_load_incrementally(
    spark, tiny_dir, tmp_path, monkeypatch
):
    tables = read_folder(tiny_dir)
    response_log = sorted(tables["api_responses"], key=lambda row: row["seq"])
    expected_tables = tables
    for run_date, responses in (
        (datetime.date(2024, 1, 20), response_log[:50]),
        (datetime.date(2024, 2, 1), response_log),
    ):
        data_dir = write_folder(
            tmp_path / str(run_date), {**tables, "api_responses": responses}
        )
        loads.daily_run(spark, data_dir, f"{tmp_path}/out", run_date)

        monkeypatch.setattr(brute_force, "TODAY", run_date)
        lake = brute_force.ReferenceLake(
            {**expected_tables, "api_responses": responses}
        )
        lake.refresh_catalogs()
        lake.backfill_roster()
        lake.crawl(budget=50)
        expected_tables = lake.tables
    for table in STORED_TABLES:
        assert_same_rows(
            collect_dicts(Warehouse(spark, tmp_path / "out")[table]),
            expected_tables[table.name],
        )


def test_rebuild_tables(trial):
    trial.lake.tables.update({table.name: [] for table in STORED_TABLES})
    trial.lake.refresh_catalogs()
    trial.lake.load(trial.lake.documents)
    values_by_column = {
        (table.name, column): [row[column] for row in trial.lake.tables[table.name]]
        for table in STORED_TABLES
        for column in table.columns
    }
    expected = [
        {
            "table_name": name,
            "column_name": column,
            "row_count": len(values),
            "null_count": values.count(None),
            "distinct_count": len(set(values) - {None}),
        }
        for (name, column), values in values_by_column.items()
    ]
    trial.check(loads.rebuild_tables, expected)


def test_repair_partial_loads(trial):
    problems = trial.lake.incomplete_matches()
    documents = [
        document for document in trial.lake.documents if document["own_id"] in problems
    ]
    trial.lake.load(documents, prefer_fitting_names=True)
    added_participants = trial.added("match_participants")
    added_items = trial.added("participant_items")
    expected = [
        {
            "matchid": matchid,
            "problem": problem,
            "has_document": any(
                document["own_id"] == matchid for document in documents
            ),
            "participants_added": sum(
                row["matchid"] == matchid for row in added_participants
            ),
            "items_added": sum(
                row["participantid"].endswith(matchid) for row in added_items
            ),
        }
        for matchid, problem in problems.items()
    ]
    trial.check(loads.repair_partial_loads, expected)


def test_replay_quarantine(trial):
    trial.lake.load(trial.lake.documents)
    trial.lake.refresh_catalogs()
    expected = [
        {
            **{
                name: row.get(name)
                for name in ("participantid", "championid", "itemid", "item_slot")
            },
            "table_name": table_name,
            "seq": trial.lake.origin[row["participantid"]],
            "outcome": outcome,
        }
        for table_name, row, outcome in trial.lake.replay()
    ]
    loads.ingest_matches(*trial.arguments)
    loads.refresh_catalogs(*trial.arguments)
    trial.check(loads.replay_quarantine, expected)


def test_incremental_ingest(trial):
    seq_by_participant = trial.lake.load_one_by_one()
    item_counts = Counter(
        row["participantid"] for row in trial.added("participant_items")
    )
    expected = [
        {
            **{name: row[name] for name in PARTICIPANTS.columns if name != "queueid"},
            "seq": seq_by_participant[row["participantid"]],
            "item_rows": item_counts[row["participantid"]],
        }
        for row in trial.added("match_participants")
    ]
    assert_same_rows(
        collect_dicts(streams.incremental_ingest(*trial.arguments)), expected
    )

    spark, _, output_dir = trial.arguments
    warehouse = Warehouse(spark, output_dir)
    for name in ("game_matches", "match_participants", "participant_items"):
        assert_same_rows(collect_dicts(warehouse.read(name)), trial.lake.tables[name])
    assert sorted(
        row["puuid"] for row in collect_dicts(warehouse.read("players"))
    ) == sorted(trial.lake.keys("players", "puuid"))
