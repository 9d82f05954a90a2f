"""Builders for small test tables. All names, ids and documents here are synthetic."""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchlake.schemas import INPUT_TABLES, STORED_TABLES

ALL_TABLES = {table.name: table for table in (*INPUT_TABLES, *STORED_TABLES)}
START_TIME = datetime.datetime(2024, 1, 25, 3)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NON_NULLABLE_COLUMNS = {"seq", "received_at", "kind", "status"}


def make_arrow_table(table, rows):
    """Build an Arrow table with the schema of ``table`` from dict rows. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(field.name, _ARROW_TYPES[field.type]) for field in table.fields]),
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_folder(path, tables):
    """Write all twelve tables to ``path`` as Parquet; those not given are empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name, table in ALL_TABLES.items():
        pq.write_table(
            make_arrow_table(table, tables.get(name, [])), f"{path}/{name}.parquet"
        )
    return str(path)


def read_folder(path):
    return {
        name: pq.read_table(f"{path}/{name}.parquet").to_pylist() for name in ALL_TABLES
    }


def make_entry(puuid="p1", items=(5, 0, 0, 0, 0, 0, 0), **overrides):
    return {
        "puuid": puuid,
        "riotIdGameName": "Fox",
        "riotIdTagline": "T1",
        "championId": 1,
        "teamPosition": "TOP",
        "goldEarned": 9000,
        "totalDamageDealtToChampions": 12000,
        "totalHeal": 700,
        "kills": 3,
        "deaths": 2,
        "assists": 4,
        "visionScore": 11,
        "win": True,
        **{f"item{slot}": item for slot, item in enumerate(items)},
        **overrides,
    }


def make_match_info(game_id=1, entries=None, **overrides):
    return {
        "platformId": "XX1",
        "gameId": game_id,
        "gameCreation": 1_700_000_000_000,
        "gameDuration": 1800,
        "queueId": 420,
        "gameVersion": "7.10.1",
        "gameMode": "LANES",
        "participants": [make_entry()] if entries is None else entries,
        **overrides,
    }


def make_response(seq, kind, body, status=200, after_seconds=0, **request):
    """Build a response log row. A body that is neither a string nor None is serialized as JSON."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    received_at = START_TIME + datetime.timedelta(seconds=after_seconds)
    return {
        "seq": seq,
        "received_at": received_at,
        "kind": kind,
        "status": status,
        "body": text,
        **request,
    }


def make_match_response(seq, game_id=1, entries=None, after_seconds=0, **overrides):
    body = {"info": make_match_info(game_id, entries, **overrides)}
    return make_response(
        seq, "match", body, after_seconds=after_seconds, matchid=f"XX1_{game_id}"
    )


def make_listing_response(
    seq, puuid, matchids, page_start=0, page_size=20, after_seconds=0
):
    request = {"puuid": puuid, "page_start": page_start, "page_size": page_size}
    return make_response(
        seq, "listing", matchids, after_seconds=after_seconds, **request
    )


def make_participant(puuid, matchid, **overrides):
    return {
        "participantid": f"{puuid}{matchid}",
        "puuid": puuid,
        "matchid": matchid,
        **overrides,
    }


def inject_dirty_data(tables, seed=7):
    """Inject nulls, duplicates, skew and invalid values in place, keeping primary keys and log metadata valid."""
    rng = random.Random(seed)

    def overwrite(name, fraction, **choices_by_column):
        for row in tables[name]:
            if rng.random() < fraction:
                row.update(
                    {
                        column: rng.choice(options)
                        for column, options in choices_by_column.items()
                    }
                )

    first_matchid = tables["game_matches"][0]["matchid"]
    overwrite("match_participants", 0.3, puuid=["BOT"])
    overwrite(
        "match_participants",
        0.1,
        matchid=[first_matchid, tables["game_matches"][1]["matchid"]],
    )
    overwrite(
        "match_participants",
        0.01,
        puuid=["stranger", ""],
        matchid=["nowhere"],
        championid=[-1],
        queueid=[400, 9],
    )
    overwrite(
        "match_participants",
        0.01,
        participant_role=["top", "FAR_TOO_LONG_A_ROLE"],
        kills=[-3, 2**31 - 1],
    )
    overwrite("participant_items", 0.005, participantid=["nobody"])
    overwrite("participant_items", 0.005, itemid=[0, -7])
    overwrite(
        "players", 0.01, gamename=["\U0001f98a" * 23, "\U0001f98a" * 24, "", "fox  "]
    )
    overwrite(
        "game_matches", 0.05, queueid=["0710", "710 ", "-1", "", "9" * 19, "420\n"]
    )
    overwrite(
        "game_matches",
        0.05,
        gameversion=["7", "7.", "07.09", "7.9x", "7.9\n", "1234567890.1"],
    )
    overwrite(
        "game_matches",
        0.02,
        match_time=[0, -1, 1_690_000_000_000],
        duration=[-5.0, 0.25, 1e9],
    )
    overwrite("item_tags", 0.02, itemid=[-7])
    overwrite("api_responses", 0.05, retry_after=[0, -4, 2**31 - 1])
    for row in tables["api_responses"]:
        row["received_at"] += datetime.timedelta(microseconds=rng.randrange(1000))

    for name, table in ALL_TABLES.items():
        non_nullable = _NON_NULLABLE_COLUMNS | set(table.key if table.unique else ())
        for column in table.columns:
            if column not in non_nullable:
                overwrite(name, 0.02, **{column: [None]})
        if not table.unique and "seq" not in table.columns:
            tables[name] += [dict(row) for row in tables[name] if rng.random() < 0.05]
        rng.shuffle(tables[name])
    return tables
