"""Test every report and audit against hand-computed results on small synthetic datasets."""

import datetime

import pytest

from matchlake.cli import discover_entry_points
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.datasets import (
    ALL_TABLES,
    make_entry,
    make_listing_response,
    make_match_response,
    make_participant,
    make_response,
    write_folder,
)

JANUARY = datetime.date(2023, 1, 1)
MARCH = datetime.date(2023, 3, 1)
JAN_MS = 1_672_531_200_000
MAR_MS = 1_677_628_800_000
MINUTE = 60_000

GAME_COLUMNS = (
    "championid",
    "participant_role",
    "win",
    "kills",
    "deaths",
    "assists",
    "gold_earned",
)
GAME_ROWS = [
    ("a", "m1", 1, "TOP", True, 4, 1, 2, 100, 30),
    ("b", "m1", 2, "MIDDLE", True, 2, 0, 1, 300, 10),
    ("c", "m1", 2, "TOP", False, 1, 5, 0, 200, 20),
    ("a", "m2", 1, "TOP", None, 0, 3, 1, 200, 10),
    ("b", "m2", 2, "TOP", True, 3, 0, 0, 100, 40),
    ("a", "m3", None, None, True, None, None, None, None, None),
]
STORED_TABLES = {
    "players": [
        ("a", "Fox", "T1", True, datetime.date(2024, 1, 21)),
        ("b", "Owl", "T2", False, datetime.date(2024, 1, 22)),
        ("d",),
    ],
    "game_matches": [
        ("m1", JAN_MS, 1800.0, "710", "7.9.1"),
        ("m2", JAN_MS + 20 * MINUTE, 1200.0, "700", "7.10.2"),
        ("m3", MAR_MS, 1250.0, "x", "7.10.5"),
    ],
    "champions": [(1, "One")],
    "champion_tags": [(1, "Tank"), (1, "Tank"), (2, "Mage")],
    "game_items": [
        (5, "Boots", 300, None),
        (10, "Blade", 3000, 3),
        (9, "Crown", None, 3),
    ],
    "item_tags": [(5, "Speed"), (10, "Damage"), (10, "Speed"), (10, "Speed")],
    "participant_items": [
        ("am1", 10),
        ("am1", 9),
        ("am1", 10),
        ("am2", 5),
        ("am2", None),
        ("bm1", 5),
    ],
    "queue_ids": [(700, "Rift", "Cup")],
}
ITEM_PRICES_BY_VERSION = {"7.10.1": {5: 350, 9: 1000}, "7.9.1": {5: 300, 10: 2800}}

EXPECTED_FROM_STORED = {
    "player_performance": [
        ("a", "Fox", "T1", True, 3, 2, 2 / 3, 1.75, 150.0, 20.0, None, None),
        ("b", "Owl", "T2", False, 2, 2, 1.0, 6.0, 200.0, 25.0, None, None),
        ("c", None, None, None, 1, 0, 0.0, 0.2, 200.0, 20.0, None, None),
    ],
    "champion_performance": [
        (1, "One", 2, 1, 0.5, 0.4, 1, 1.75),
        (2, None, 3, 2, 2 / 3, 0.6, 2, 1.4),
    ],
    "champion_pool_trend": [
        ("a", JANUARY, 1, 2, 1.0, 1),
        ("b", JANUARY, 2, 2, 1.0, 1),
        ("c", JANUARY, 2, 1, 1.0, 1),
    ],
    "performance_history": [
        ("a", JANUARY, 2, 1, 0.5, 1.75, 2, 0.5),
        ("a", MARCH, 1, 1, 1.0, None, 3, 2 / 3),
        ("b", JANUARY, 2, 2, 1.0, 6.0, 2, 1.0),
        ("c", JANUARY, 1, 0, 0.0, 0.2, 1, 0.0),
    ],
    "match_distribution": [
        (700, 6, "Rift", "Cup", 1, 0.5),
        (700, 4, "Rift", "Cup", 1, 0.5),
        (None, 4, None, None, 1, 1.0),
    ],
    "champion_patch_trend": [
        (1, 7, 9, 1, 1.0, 1 / 3, None, None),
        (2, 7, 9, 2, 0.5, 2 / 3, None, None),
        (1, 7, 10, 1, 0.0, 0.5, 1.0, 1 / 3),
        (2, 7, 10, 1, 1.0, 0.5, 0.5, 2 / 3),
    ],
    "role_matchups": [("TOP", 1, 2, 2, 1, 0.5), ("TOP", 2, 1, 2, 1, 0.5)],
    "champion_synergy": [(1, 2, 1, 1, 1.0, 7 / 12)],
    "team_contribution": [
        ("am1", 2, 1.0, 0.75, 0.25),
        ("bm1", 2, 0.5, 0.25, 0.75),
        ("cm1", 1, 1.0, 1.0, 1.0),
        ("am2", 1, None, 1.0, 1.0),
        ("bm2", 1, 1.0, 1.0, 1.0),
        ("am3", 1, None, None, None),
    ],
    "peak_concurrency": [(JANUARY, 2, 2, JAN_MS + 20 * MINUTE), (MARCH, 1, 1, MAR_MS)],
    "player_retention": [(JANUARY, 0, 3, 3, 1.0), (JANUARY, 2, 1, 3, 1 / 3)],
    "role_percentiles": [
        ("TOP", "a", 2, 1.75, 2, 2 / 3),
        ("TOP", "b", 1, 3.0, 1, 1.0),
        ("TOP", "c", 1, 0.2, 3, 1 / 3),
        ("MIDDLE", "b", 1, 3.0, 1, 1.0),
    ],
    "player_recent_form": [
        ("am1", "a", 1, 1.0, 6.0),
        ("am2", "a", 2, 0.5, 1.75),
        ("am3", "a", 3, 2 / 3, 1.75),
        ("bm1", "b", 1, 1.0, 3.0),
        ("bm2", "b", 2, 1.0, 6.0),
        ("cm1", "c", 1, 0.0, 0.2),
    ],
    "player_streaks": [("a", 3, 1, 1, 1), ("b", 2, 2, 0, 2), ("c", 1, 0, 1, -1)],
    "play_sessions": [
        ("a", JAN_MS, JAN_MS + 40 * MINUTE, 2, 1),
        ("a", MAR_MS, MAR_MS + 1_250_000, 1, 1),
        ("b", JAN_MS, JAN_MS + 40 * MINUTE, 2, 2),
        ("c", JAN_MS, JAN_MS + 30 * MINUTE, 1, 0),
    ],
    "item_performance": [
        (1, 10, "Blade", 1, 0.5, 1.0, 0.0),
        (1, 9, "Crown", 1, 0.5, 1.0, 0.0),
        (1, 5, "Boots", 1, 0.5, 0.0, 1.0),
        (2, 5, "Boots", 1, 1.0, 1.0, None),
    ],
    "champion_top_builds": [(1, 1, "9,10", 1, 1)],
    "frequent_item_sets": [("9,10", 2, 1, 1 / 3)],
    "tag_spending": [
        ("Tank", "Damage", 2, 6000, 60 / 63),
        ("Tank", "Speed", 3, 6300, 1.0),
        ("Mage", "Speed", 1, 300, 1.0),
    ],
    "inventory_cost_at_patch": [
        ("am1", 3, 1, 5600),
        ("am2", 2, 1, 350),
        ("bm1", 1, 0, 300),
    ],
    "item_version_changes": [
        ("7.10.1", 5, "7.9.1", "changed", 300, 350),
        ("7.10.1", 9, "7.9.1", "added", None, 1000),
        ("7.10.1", 10, "7.9.1", "removed", 2800, None),
    ],
    "stale_player_queue": [("d", None, 1, 1), ("a", 11, 2, 1)],
}

MATCH_TIME_MS = 1_700_000_000_000
LATER_PARTICIPANT_ENTRIES = [
    make_entry("p1", (77, 0, 0, 0, 0, 0, 0), riotIdGameName="Vixen", championId=8),
    make_entry("p2", riotIdTagline="TOOLONG", ping=None),
]
RESPONSE_LOG = [
    make_response(1, "match", None, 429, matchid="XX1_1", retry_after=5),
    make_match_response(2, 1, after_seconds=2),
    make_response(3, "match", "{", after_seconds=3, matchid="XX1_2"),
    *(
        make_match_response(
            seq,
            2,
            LATER_PARTICIPANT_ENTRIES,
            after_seconds=seq,
            gameCreation=MATCH_TIME_MS + 1000,
        )
        for seq in (4, 5)
    ),
    make_response(6, "listing", None, 404, puuid="p2"),
    make_listing_response(7, "p1", ["XX1_3", None, "XX1_2", "XX1_1"]),
    make_response(8, "account", {"puuid": "p1"}, gamename="Red Fox", tagline="T1"),
]
INITIAL_TABLES = {
    "roster": [("Red Fox", "#T1"), ("red fox", "T1")],
    "players": [("p1", "Old")],
    "game_matches": [("XX1_1", MATCH_TIME_MS, 1800.0, None, "7.10.1")],
    "match_participants": [
        ("p1XX1_1", "p1", "XX1_1", 1, None, "TOP", 9000, 12000, 700, 9, 2, 4, 11, True)
    ],
    "participant_items": [("p1XX1_1", 77, 0)],
    "champions": [(1,)],
    "game_items": [(5,)],
}

EXPECTED_FROM_LOG = {
    "triage_responses": [
        ("api_responses", 1, "match", 429, "retry", 5),
        *(("api_responses", seq, "match", 200, "usable", None) for seq in (2, 3, 4, 5)),
        ("api_responses", 6, "listing", 404, "failed", None),
        ("api_responses", 7, "listing", 200, "usable", None),
        ("api_responses", 8, "account", 200, "usable", None),
    ],
    "check_primary_keys": [
        ("game_matches", "XX1_2", 2, 1, 5, False),
        ("players", "p1", 3, 2, 5, True),
        ("players", "p2", 2, 1, 5, False),
        ("match_participants", "p1XX1_2", 2, 1, 5, False),
        ("match_participants", "p2XX1_2", 2, 1, 5, False),
    ],
    "check_foreign_keys": [
        ("match_participants", "championid", "8", 0, 1),
        ("participant_items", "itemid", "77", 1, 1),
    ],
    "check_column_widths": [
        (4, 1, "tagline", 5, 7, "TOOLONG"),
        (5, 1, "tagline", 5, 7, "TOOLONG"),
    ],
    "stored_value_changes": [
        ("players", "p1", "gamename", "changed", 5, True),
        ("players", "p1", "tagline", "filled", 5, True),
        ("game_matches", "XX1_1", "queueid", "filled", 2, False),
        ("match_participants", "p1XX1_1", "kills", "changed", 2, False),
    ],
    "player_name_history": [
        ("p1", 1, "Fox", "T1", MATCH_TIME_MS, MATCH_TIME_MS + 1000, 1),
        ("p1", 2, "Vixen", "T1", MATCH_TIME_MS + 1000, None, 1),
        ("p2", 1, "Fox", "TOOLONG", MATCH_TIME_MS + 1000, None, 1),
    ],
    "request_retries": [
        (1, "match", 2, 200, 2000, 5, 1),
        *((seq, "match", 1, 200, 0, 0, 0) for seq in (3, 4, 5)),
        (6, "listing", 1, 404, 0, 0, 0),
        (7, "listing", 1, 200, 0, 0, 0),
        (8, "account", 1, 200, 0, 0, 0),
    ],
    "redundant_fetches": [
        ("XX1_1", True, 1, 1, len(RESPONSE_LOG[1]["body"]), 1),
        ("XX1_2", False, 3, 1, len(RESPONSE_LOG[4]["body"]), 2),
    ],
    "ingest_lag": [
        (datetime.date(2024, 1, 25), 2, 6_151_602_000, 6_151_603_000, 6_151_603_000)
    ],
    "unseen_matches": [("p1", "XX1_3", 0, False), ("p1", "XX1_2", 2, False)],
    "recent_fetch_plan": [("XX1_3", 1, 0, False), ("XX1_2", 1, 2, True)],
    "resolve_accounts": [
        ("Red Fox", "#T1", "Red%20Fox/T1", "p1", True),
        ("red fox", "T1", "red%20fox/T1", None, False),
    ],
}


def convert_rows_to_dicts(tables):
    return {
        name: [dict(zip(ALL_TABLES[name].columns, row)) for row in rows]
        for name, rows in tables.items()
    }


@pytest.fixture(scope="module")
def stored_dir(tmp_path_factory):
    participants = [
        make_participant(
            *row[:2],
            **dict(zip(GAME_COLUMNS, row[2:])),
            damage_dealt_to_champions=row[-1],
        )
        for row in GAME_ROWS
    ]
    catalog_responses = [make_response(0, "versions", list(ITEM_PRICES_BY_VERSION))]
    for version, prices in ITEM_PRICES_BY_VERSION.items():
        entries = {
            item_id: {"name": "Item", "gold": {"total": cost}, "tags": []}
            for item_id, cost in prices.items()
        }
        catalog_responses.append(
            make_response(
                len(catalog_responses),
                "items",
                {"data": entries},
                catalog_version=version,
            )
        )
    tables = {
        **convert_rows_to_dicts(STORED_TABLES),
        "match_participants": participants,
        "catalog_responses": catalog_responses,
    }
    return write_folder(tmp_path_factory.mktemp("stored"), tables)


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("log"),
        {**convert_rows_to_dicts(INITIAL_TABLES), "api_responses": RESPONSE_LOG},
    )


@pytest.mark.parametrize("name", EXPECTED_FROM_STORED | EXPECTED_FROM_LOG)
def test_entry_point_returns_expected_rows(spark, stored_dir, log_dir, name):
    result_df = discover_entry_points()[name](
        spark, stored_dir if name in EXPECTED_FROM_STORED else log_dir
    )
    assert_same_rows(
        collect_dicts(result_df),
        [
            dict(zip(result_df.columns, row))
            for row in (EXPECTED_FROM_STORED | EXPECTED_FROM_LOG)[name]
        ],
    )


def test_participant_facts_keep_duplicate_items_and_deduplicate_tags(spark, stored_dir):
    facts_df = discover_entry_points()["participant_facts"](spark, stored_dir).filter(
        "puuid = 'a'"
    )
    assert collect_tuples(
        facts_df, "participantid", "itemids", "item_gold", "champion_tags", "item_tags"
    ) == [
        ("am1", [9, 10, 10], 6000, ["Tank"], ["Damage", "Speed"]),
        ("am2", [5], 300, ["Tank"], ["Speed"]),
        ("am3", [], 0, [], []),
    ]


def test_dashboard_distinguishes_null_queue_from_all_queues_total(spark, stored_dir):
    metrics_df = discover_entry_points()["refresh_dashboard"](spark, stored_dir).filter(
        "all_months AND all_roles"
    )
    assert set(
        collect_tuples(
            metrics_df,
            "all_queues",
            "queue",
            "games",
            "wins",
            "match_count",
            "player_count",
        )
    ) == {(True, None, 6, 4, 3, 3), (False, 700, 5, 3, 2, 3), (False, None, 1, 1, 1, 1)}


def test_schema_drift_counts_new_key_occurrences_and_nulls(spark, log_dir):
    drift_df = discover_entry_points()["document_key_drift"](spark, log_dir).filter(
        "key_name IN ('ping', 'win')"
    )
    assert collect_tuples(drift_df) == [
        (7, 10, "ping", 5, 2, 2, False),
        (7, 10, "win", 5, 5, 0, True),
    ]
