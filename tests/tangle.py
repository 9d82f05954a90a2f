"""Synthetic edge-case data with low-cardinality ids and timestamps, so that duplicate keys and ties are common."""

import datetime
import json
import random

from matchlake.schemas import STATISTICS
from tests import brute_force
from tests.datasets import make_entry, make_match_info, make_response

PLAYERS = [
    "BOT",
    "",
    "Z",
    "a",
    "\N{FULLWIDTH TILDE}",
    "\U0001f98a",
    "w" * 79,
    *(f"p{n}" for n in range(33)),
]
GAME_IDS = range(70)
MATCHES = [f"XX1_{game_id}" for game_id in GAME_IDS]
NAMES = ["Fox", "Fox", "fox", "Red Fox", "Red%20Fox", "F\xf8x", "", None, "n" * 24]
TAGLINES = ["T1", "T1", "T1", "#T1", "T2", "", None]
ROLES = ["TOP", "TOP", "JUNGLE", "top", "", None]
VERSIONS = ["7.9.1", "7.10.1", "7.10.2", "07.9", "6.24.1", "8.1.\xdf", "beta", None]
TAGS = ["A", "a", "\xe9" * 20, "t" * 21]
QUEUES = [400, 700, 710, 1750]
# Timestamps at half-hour intervals around midnight on 2023-11-01, plus a null and some outliers.
MATCH_TIMES = [
    None,
    -1,
    0,
    1_675_000_000_000,
    *(1_698_796_800_000 + 1_800_000 * n + n % 2 for n in range(-4, 5)),
]
DURATIONS = [None, -1.0, 0.0, 0.0005, 299.5, 300.0, 1800.0, 1800.0, 1e8]


class EdgeCaseGenerator(random.Random):
    def some(self, options, max_count):
        return self.choices(options, k=self.randint(0, max_count))

    def damage(self, record):
        """Occasionally corrupt a record in place by dropping a key, setting an invalid value or adding unknown keys."""
        if self.random() < 0.04:
            key = self.choice(sorted(record))
            (
                record.pop(key)
                if self.random() < 0.3
                else record.update({key: self.choice([None, 1.5, "x", [7], {}])})
            )
        if self.random() < 0.1:
            record.update({"\xe9": None, "\xe8": 1})
        return record

    def statistics(self, names):
        return {
            name: self.choice([None, *range(6), *range(6), *range(6), -1])
            for name in names
        }

    def match(self, game_id):
        entries = [
            make_entry(
                puuid,
                items=self.choices([0, 0, None, *range(1, 12)], k=7),
                riotIdGameName=self.choice(NAMES),
                riotIdTagline=self.choice(TAGLINES),
                championId=self.choice([None, *range(9)]),
                teamPosition=self.choice([*ROLES, *ROLES, "r" * 11]),
                win=self.choice([True, False, None]),
                **self.statistics(brute_force.STATISTICS),
            )
            for puuid in self.some(["BOT", "BOT", *PLAYERS], 6)
        ]
        header = {
            "gameCreation": self.choice(MATCH_TIMES),
            "gameDuration": self.choice(DURATIONS),
            "queueId": self.choice([None, *QUEUES]),
            "gameVersion": self.choice([*VERSIONS, "v" * 31]),
            "gameMode": self.choice(["LANES", "LANES", "LANES", "STRAWBERRY", None]),
        }
        return {
            "info": self.damage(
                make_match_info(game_id, list(map(self.damage, entries)), **header)
            )
        }

    def catalog(self, kind):
        if kind == "versions":
            return self.some(VERSIONS[:-1], 9)
        ids = self.some(
            QUEUES if kind == "queues" else range(12), 5 if kind == "queues" else 14
        )
        entry_factories = {
            "queues": lambda n: {
                "queueId": n,
                "map": self.choice(NAMES),
                "description": self.choice(NAMES),
            },
            "champions": lambda n: {
                "key": str(n),
                "name": self.choice(NAMES),
                "title": self.choice([None, "t" * 101]),
            },
            "items": lambda n: {
                "name": "Item",
                "gold": {"total": self.choice([None, 0, 50])},
                "depth": 3,
            },
        }
        entries = [
            self.damage({**entry_factories[kind](n), "tags": self.some(TAGS, 2)})
            for n in ids
        ]
        return (
            entries
            if kind == "queues"
            else {
                "data": dict(
                    zip(ids if kind == "items" else map(chr, range(224, 255)), entries)
                )
            }
        )

    def logged(self, seq, kind, body, **request_params):
        text = self.choice(
            [json.dumps(body)] * 16
            + [json.dumps(body, indent=1), json.dumps(body)[:-1], None]
        )
        status = self.choice([200] * 7 + [429, 503, 404])
        offset_seconds = self.choice([0, 3600, 86_400]) + self.choice(
            [0, 10, 60, 120, 120.000001, 3600]
        )
        return make_response(
            seq,
            kind,
            text,
            status,
            offset_seconds,
            retry_after=self.choice([None, -1, 0, 10]),
            **request_params,
        )

    def api_response(self, seq):
        kind = self.choice(["match", "match", "match", "listing", "listing", "account"])
        if kind == "match":
            game_id = self.choice(GAME_IDS)
            requested_matchid = self.choice(
                [f"XX1_{game_id}"] * 8 + [self.choice(MATCHES), None]
            )
            return self.logged(
                seq, kind, self.match(game_id), matchid=requested_matchid
            )
        if kind == "listing":
            page_params = {
                "puuid": self.choice([None, *PLAYERS]),
                "page_start": self.choice(
                    [0, 0, 0, 0, 100, 100, 200, 20, -100, 2_147_483_600, None]
                ),
                "page_size": self.choice([100, 100, 100, 20, None]),
            }
            return self.logged(
                seq,
                kind,
                self.some([None, *MATCHES], self.choice([1, 2, 2, 30])),
                **page_params,
            )
        account_body = self.damage({"puuid": self.choice(PLAYERS)})
        return self.logged(
            seq,
            kind,
            account_body,
            gamename=self.choice(NAMES),
            tagline=self.choice(TAGLINES),
        )

    def stored_participants(self):
        rows_by_id = {
            puuid
            + matchid: {
                "puuid": self.choice([puuid] * 12 + [None, "BOT"]),
                "matchid": self.choice([matchid] * 20 + [None]),
                "championid": self.choice([None, *range(9)]),
                "queueid": self.choice([None] * 8 + [400, 1]),
                "participant_role": self.choice(ROLES),
                "win": self.choice([True, False, None]),
                **self.statistics(STATISTICS),
            }
            for matchid in self.sample(MATCHES, 45)
            for puuid in self.some(self.choice([PLAYERS[:9], PLAYERS]), 10)
        }
        return [{"participantid": key, **row} for key, row in rows_by_id.items()]

    def rows(self, count, **column_options):
        """Generate rows by sampling each column from its options. Options given as an iterator are consumed in order."""
        return [
            {
                name: (
                    next(options) if iter(options) is options else self.choice(options)
                )
                for name, options in column_options.items()
            }
            for _ in range(count)
        ]

    def tables(self):
        participants = self.stored_participants()
        participant_ids = [
            None,
            "nobody",
            *(row["participantid"] for row in participants[:-40]),
        ]
        processed_dates = [
            None,
            *(
                brute_force.TODAY - datetime.timedelta(days_ago)
                for days_ago in (-1, 0, 10, 11, 40)
            ),
        ]
        kinds = ["versions", "champions", "champions", "items", "items", "queues"] * 9
        return {
            "api_responses": [self.api_response(seq) for seq in range(-30, 900, 3)],
            "catalog_responses": [
                self.logged(
                    seq, kind, self.catalog(kind), catalog_version=self.choice(VERSIONS)
                )
                for seq, kind in enumerate(kinds)
            ],
            "roster": self.rows(14, gamename=NAMES, tagline=TAGLINES),
            "players": self.rows(
                20,
                puuid=iter(self.sample(PLAYERS, 20)),
                gamename=NAMES,
                tagline=TAGLINES,
                track_history=[True, False, None],
                last_date_processed=processed_dates,
            ),
            "game_matches": self.rows(
                50,
                matchid=iter(self.sample(MATCHES, 50)),
                match_time=MATCH_TIMES,
                duration=DURATIONS,
                queueid=[None, "x", "1", *map(str, QUEUES)],
                gameversion=VERSIONS,
            ),
            "match_participants": participants,
            "participant_items": self.rows(
                600,
                participantid=participant_ids,
                itemid=[None, *range(12)],
                item_slot=[None, *range(7)],
            ),
            "champions": self.rows(
                8, championid=iter(range(8)), champion_name=NAMES, champion_title=NAMES
            ),
            "champion_tags": self.rows(
                14, championid=[None, *range(9)], champion_tag=[None, *TAGS]
            ),
            "game_items": self.rows(
                11,
                itemid=iter(range(11)),
                item_name=NAMES,
                gold_cost=[None, 0, 50],
                item_depth=[None, 2, 3, 4],
            ),
            "item_tags": self.rows(
                20, itemid=[None, *range(12)], item_tag=[None, *TAGS]
            ),
            "queue_ids": self.rows(
                2,
                queueid=iter(self.sample(QUEUES, 2)),
                queue_name=NAMES,
                queue_description=NAMES,
            ),
        }
