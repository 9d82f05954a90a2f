"""Tests for validating and parsing response bodies. The malformed bodies are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.operators import flatten
from matchlake.schemas import API_RESPONSES
from matchlake.sources import match_files
from matchlake.sources.documents import (
    account_documents,
    listing_documents,
    match_documents,
    validate_match_responses,
)
from tests import brute_force
from tests.compare import collect_tuples
from tests.datasets import (
    make_entry,
    make_df,
    make_match_info,
    make_listing_response,
    make_match_response,
    make_response,
)

VALID_BODY = json.dumps({"info": make_match_info()})


def omit_keys(record, *keys):
    return {key: value for key, value in record.items() if key not in keys}


def collect_verdicts(spark, bodies):
    responses_df = make_df(
        spark,
        API_RESPONSES,
        [make_response(seq, "match", body) for seq, body in enumerate(bodies)],
    )
    return [
        verdict
        for _, verdict in collect_tuples(
            validate_match_responses(responses_df), "seq", "verdict"
        )
    ]


CASES = {
    "unparsable": [
        *(
            None,
            "",
            "  ",
            "<html></html>",
            "null",
            "[]",
            '"text"',
            "7",
            f"[{VALID_BODY}]",
            "\N{BYTE ORDER MARK}" + VALID_BODY,
        ),
        *(
            VALID_BODY[:-1],
            VALID_BODY + "}",
            VALID_BODY + "]",
            VALID_BODY + " x",
            VALID_BODY + VALID_BODY,
            f"{VALID_BODY},{VALID_BODY}",
            VALID_BODY.replace('"', "'"),
        ),
        *(VALID_BODY.replace("1800", number) for number in ("NaN", "01", "+1", "1.")),
    ],
    "empty": [{"info": None}, {"info": {}}, '{ "info" : { } }'],
    "missing_key": [
        {},
        {"Info": make_match_info()},
        {"info": {"other": 1}},
        {"info": omit_keys(make_match_info(), "participants")},
        {"info": omit_keys(make_match_info(gameId="7"), "gameMode")},
        {"info": make_match_info(entries=[7, omit_keys(make_entry(), "kills")])},
        {"info": make_match_info(entries=[omit_keys(make_entry(Kills=3), "kills")])},
        {
            "info": make_match_info(
                entries=[make_entry(items=())], gameMode="strawberry"
            )
        },
    ],
    "wrong_type": [
        *({"info": value} for value in ([], "", "{}", 0, False, [make_match_info()])),
        *(
            {"info": make_match_info(participants=value)}
            for value in (None, {}, make_entry(), "[]", [None], [make_entry(), 1], [[]])
        ),
        *(
            {"info": make_match_info(gameId=value)}
            for value in ("7", 7.0, 2**63, True, "")
        ),
        *(
            {"info": make_match_info(gameDuration=value)}
            for value in ("NaN", "12", [], False)
        ),
        *(
            {"info": make_match_info(entries=[make_entry(kills=value)])}
            for value in (2**31, -(2**31) - 1, 1.0, "1", "", {})
        ),
        *(
            {"info": make_match_info(entries=[make_entry(win=value)])}
            for value in (1, "true", "")
        ),
        *(
            {"info": make_match_info(entries=[make_entry(puuid=value)])}
            for value in (5, True, {}, ["p"])
        ),
        {
            "info": make_match_info(
                entries=[make_entry(item3="x")], gameMode="STRAWBERRY"
            )
        },
        {"info": make_match_info(platformId=None, gameVersion=7.1)},
        VALID_BODY.replace('"kills": 3', '"kills": 3e0'),
    ],
    "null_id": [
        {"info": make_match_info(platformId=None)},
        {"info": make_match_info(gameId=None)},
        {"info": make_match_info(entries=[make_entry(None)])},
    ],
    "accepted": [
        f" \n{VALID_BODY}\r\n",
        json.dumps(
            {"info": make_match_info(), "undecoded": "x", "extra": [{"info": 1}]},
            indent=2,
        ),
        {"info": make_match_info(entries=[])},
        {
            "info": make_match_info(
                entries=[make_entry(items=())], gameMode="STRAWBERRY"
            )
        },
        {
            "info": make_match_info(
                entries=[{**dict.fromkeys(make_entry()), "puuid": ""}],
                gameMode=None,
                gameCreation=None,
            )
        },
        {
            "info": make_match_info(
                entries=[make_entry(kills=2**31 - 1, feats={"kills": "many"})],
                gameId=-(2**63),
                gameDuration=1e30,
            )
        },
    ],
}


@pytest.mark.parametrize("verdict", CASES)
def test_validation_returns_expected_verdict(spark, verdict):
    assert collect_verdicts(spark, CASES[verdict]) == [verdict] * len(CASES[verdict])


EDGE_CASE_VALUES = st.sampled_from(
    [
        None,
        True,
        0,
        -1,
        2**31,
        2**63,
        1.5,
        2.0,
        "",
        "7",
        "NaN",
        "STRAWBERRY",
        [],
        [1],
        {},
        {"a": 1},
    ]
)


@st.composite
def damaged_bodies(draw):
    entries = [make_entry("p1"), make_entry("p2")]
    document = {"info": make_match_info(entries=entries)}
    mutation_targets = [
        document,
        document["info"],
        document["info"],
        *entries,
        *entries,
    ]
    for _ in range(draw(st.integers(0, 3))):
        target = mutation_targets[draw(st.integers(0, len(mutation_targets) - 1))]
        key = draw(st.sampled_from(sorted(target) or ["info"]))
        if draw(st.integers(0, 3)):
            target[key] = draw(EDGE_CASE_VALUES)
        else:
            target.pop(key, None)
    text = json.dumps(document)
    return text if draw(st.integers(0, 9)) else text[: draw(st.integers(0, len(text)))]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(damaged_bodies(), min_size=40, max_size=40))
def test_verdicts_match_brute_force(spark, bodies):
    assert collect_verdicts(spark, bodies) == [
        brute_force.match_verdict(body) for body in bodies
    ]


def test_flattening_keeps_null_items_and_masks_special_mode_fields(spark):
    regular_match = make_match_response(
        1,
        42,
        [make_entry(items=(5, 0, None, 5, 0, 0, 9), win=None)],
        queueId=710,
        gameMode=None,
    )
    special_mode_match = make_match_response(
        2, 43, [make_entry("p2")], gameMode="STRAWBERRY"
    )
    documents_df = match_documents(
        make_df(spark, API_RESPONSES, [regular_match, special_mode_match])
    )

    assert collect_tuples(
        flatten.build_match_rows(documents_df), "matchid", "queueid"
    ) == [("XX1_42", "710"), ("XX1_43", "420")]
    assert set(
        collect_tuples(flatten.item_rows(documents_df), "item_slot", "itemid")
    ) == {(0, 5), (2, None), (3, 5), (6, 9)}
    columns = (
        "participantid",
        "championid",
        "participant_role",
        "kills",
        "win",
        "queueid",
    )
    assert collect_tuples(flatten.build_participant_rows(documents_df), *columns) == [
        ("p1XX1_42", 1, "TOP", 3, False, None),
        ("p2XX1_43", None, None, None, True, None),
    ]


def test_listings_require_string_array_puuid_and_page_start(spark):
    bodies = [["a", None, "a"], [], [1], [["a"]], {}, "null", '["a"', '["a"] x', '"a"']
    responses = [
        make_listing_response(seq, "p1", body) for seq, body in enumerate(bodies)
    ]
    responses += [
        make_listing_response(20, None, ["a"]),
        make_listing_response(21, "p1", ["a"], page_start=None),
    ]
    assert collect_tuples(
        listing_documents(make_df(spark, API_RESPONSES, responses)), "seq", "matchids"
    ) == [(0, ["a", None, "a"]), (1, [])]


def test_accounts_require_string_puuid(spark):
    bodies = [
        {"puuid": "p1"},
        {"puuid": None},
        {"puuid": 7},
        {"Puuid": "p1"},
        [{"puuid": "p1"}],
        '{"puuid": "p1',
    ]
    responses = [
        make_response(seq, "account", body) for seq, body in enumerate(bodies)
    ] + [make_response(9, "account", bodies[0], 404)]
    assert collect_tuples(
        account_documents(make_df(spark, API_RESPONSES, responses)), "seq", "puuid"
    ) == [(0, "p1")]


def test_archive_round_trips_bodies_and_isolates_malformed_records(spark, tmp_path):
    malformed_bodies = [
        "\N{BYTE ORDER MARK}" + VALID_BODY,
        VALID_BODY[:40],
        '{"info":\n',
        "a\r\nb\r",
        'quote " \\   \U0001f98a',
        f"{VALID_BODY}\n{VALID_BODY}\n",
    ]
    bodies = [
        *malformed_bodies,
        VALID_BODY,
        json.dumps({"info": make_match_info()}, indent=1),
        None,
        "",
        " \t\r\n",
    ]
    responses_df = make_df(
        spark,
        API_RESPONSES,
        [
            make_response(n, "match", body, after_seconds=n * 20_000)
            for n, body in enumerate(bodies)
        ],
    )
    for archive in ("one", "two"):
        match_files.write_match_files(responses_df, str(tmp_path / archive))

    documents_df = match_files.read_match_files(
        spark, str(tmp_path / "one"), str(tmp_path / "two")
    )
    assert collect_tuples(documents_df.filter("matchid IS NULL"), "body") == sorted(
        (body,) for body in malformed_bodies * 2
    )
    assert collect_tuples(
        match_files.summarize_archive(documents_df), "matchid", "documents", "entries"
    ) == [("XX1_1", 4, 4), (None, 12, 0)]
