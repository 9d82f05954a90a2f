"""Row-by-row reference implementation of the load rules in plain Python, used to verify the Spark jobs.

Everything here works on lists of dicts and shares no code with the library.
"""

import datetime
import json
import re
from collections import Counter, defaultdict

TODAY = datetime.date(2024, 2, 1)

STATISTICS = {
    "goldEarned": "gold_earned",
    "totalDamageDealtToChampions": "damage_dealt_to_champions",
    "totalHeal": "total_healing",
    "kills": "kills",
    "deaths": "deaths",
    "assists": "assists",
    "visionScore": "vision_score",
}
ITEM_KEYS = [f"item{slot}" for slot in range(7)]
HEADER_TYPES = {
    "platformId": "string",
    "gameId": "bigint",
    "gameCreation": "bigint",
    "gameDuration": "double",
    "queueId": "bigint",
    "gameVersion": "string",
    "gameMode": "string",
}
ENTRY_TYPES = {
    **dict.fromkeys(
        ["puuid", "riotIdGameName", "riotIdTagline", "teamPosition"], "string"
    ),
    **dict.fromkeys(["championId", *ITEM_KEYS], "bigint"),
    **dict.fromkeys(STATISTICS, "int"),
    "win": "boolean",
}
WIDTHS = {
    "puuid": 78,
    "gamename": 23,
    "tagline": 5,
    "matchid": 14,
    "queueid": 32,
    "gameversion": 30,
    "participantid": 92,
    "participant_role": 10,
    "champion_name": 50,
    "champion_title": 100,
    "champion_tag": 20,
    "item_name": 150,
    "item_tag": 20,
    "queue_name": 100,
    "queue_description": 500,
}
INVALID_JSON = object()


def decode(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def has_type(value, kind):
    if value is None:
        return True
    if kind in ("int", "bigint"):
        limit = 2**31 if kind == "int" else 2**63
        return type(value) is int and -limit <= value < limit
    return (
        type(value)
        in {"string": (str,), "boolean": (bool,), "double": (int, float)}[kind]
    )


def has(value, **field_types):
    return isinstance(value, dict) and all(
        key in value and has_type(value[key], kind) for key, kind in field_types.items()
    )


def is_string_list(value):
    return isinstance(value, list) and all(
        isinstance(element, str) for element in value
    )


def is_id_string(value):
    return (
        isinstance(value, str)
        and re.fullmatch(r"0|[1-9][0-9]{0,17}", value) is not None
    )


def fits_column_widths(row):
    return all(
        len(value) <= WIDTHS[column]
        for column, value in row.items()
        if isinstance(value, str)
    )


def match_verdict(body):
    document = decode(body)
    if not isinstance(document, dict):
        return "unparsable"
    if "info" not in document:
        return "missing_key"
    info = document["info"]
    if info is None or info == {}:
        return "empty"
    if not isinstance(info, dict):
        return "wrong_type"
    entries = info.get("participants")
    objects = (
        [entry for entry in entries if isinstance(entry, dict)]
        if isinstance(entries, list)
        else []
    )
    required = set(ENTRY_TYPES) - set(
        ITEM_KEYS if info.get("gameMode") == "STRAWBERRY" else []
    )
    if {*HEADER_TYPES, "participants"} - set(info) or any(
        required - set(entry) for entry in objects
    ):
        return "missing_key"
    entry_types_valid = all(
        has_type(entry.get(key), kind)
        for entry in objects
        for key, kind in ENTRY_TYPES.items()
    )
    if not has(info, **HEADER_TYPES) or entries != objects or not entry_types_valid:
        return "wrong_type"
    if None in (
        info["platformId"],
        info["gameId"],
        *(entry["puuid"] for entry in objects),
    ):
        return "null_id"
    return "accepted"


def catalog_entries(kind, body):
    """Return ``(entry, row or None if malformed, tags)`` triples, or None for a malformed body."""
    document = decode(body)
    entries = []
    if kind == "queues":
        if not isinstance(document, list):
            return None
        for index, entry in enumerate(document):
            row = None
            if (
                has(entry, queueId="bigint", map="string", description="string")
                and entry["queueId"] is not None
            ):
                row = dict(
                    queueid=entry["queueId"],
                    queue_name=entry["map"],
                    queue_description=entry["description"],
                )
            entries.append((str(index), row, []))
        return entries
    if not isinstance(document, dict) or not isinstance(document.get("data"), dict):
        return None
    for key, entry in document["data"].items():
        row = None
        if has(entry, name="string") and is_string_list(entry.get("tags")):
            if (
                kind == "champions"
                and has(entry, title="string")
                and is_id_string(entry.get("key"))
            ):
                row = dict(
                    championid=int(entry["key"]),
                    champion_name=entry["name"],
                    champion_title=entry["title"],
                )
            gold = entry.get("gold")
            depth = entry.get("depth")
            if (
                kind == "items"
                and is_id_string(key)
                and has(gold, total="int")
                and has_type(depth, "int")
            ):
                row = dict(
                    itemid=int(key),
                    item_name=entry["name"],
                    gold_cost=gold["total"],
                    item_depth=depth,
                )
        entries.append((key, row, entry["tags"] if row else []))
    return entries


class ReferenceLake:
    """In-memory model of the stored tables and response logs, with one method per job."""

    def __init__(self, tables):
        self.tables = {
            name: [dict(row) for row in rows] for name, rows in tables.items()
        }
        self.documents = []
        self.listings = []
        self.accounts = {}
        self.rejects = Counter()
        self.quarantine = defaultdict(list)
        self.origin = {}
        for response in sorted(tables["api_responses"], key=lambda row: row["seq"]):
            if response["status"] != 200:
                continue
            body = decode(response["body"])
            if (
                response["kind"] == "match"
                and match_verdict(response["body"]) == "accepted"
            ):
                document_matchid = (
                    f"{body['info']['platformId']}_{body['info']['gameId']}"
                )
                self.documents.append(
                    {**response, "info": body["info"], "own_id": document_matchid}
                )
            elif (
                response["kind"] == "account"
                and has(body, puuid="string")
                and body["puuid"] is not None
            ):
                self.accounts[response["gamename"], response["tagline"]] = body["puuid"]
            elif response["kind"] == "listing" and None not in (
                response["puuid"],
                response["page_start"],
            ):
                if isinstance(body, list) and all(
                    has_type(entry, "string") for entry in body
                ):
                    self.listings.append({**response, "ids": body})

    def keys(self, table, column):
        return {row[column] for row in self.tables[table]}

    def played(self):
        return {
            (row["puuid"], row["matchid"]) for row in self.tables["match_participants"]
        }

    def games(self):
        return Counter(row["puuid"] for row in self.tables["match_participants"])

    def upsert(self, table, key, rows, **defaults):
        rows_by_key = {row[key]: row for row in self.tables[table]}
        for row in self.accepted(table, rows):
            existing = rows_by_key.get(row[key])
            if existing is None:
                self.tables[table].append({**row, **defaults})
            elif any(
                None not in (existing[column], value) and existing[column] != value
                for column, value in row.items()
            ):
                existing.update(row)

    def append(self, table, key, rows, **parents):
        existing_keys = {
            tuple(row[column] for column in key) for row in self.tables[table]
        }
        accepted = self.accepted(table, rows, **parents)
        self.tables[table] += [
            row
            for row in accepted
            if tuple(row[column] for column in key) not in existing_keys
        ]

    def load(self, documents, prefer_fitting_names=False):
        latest = {document["own_id"]: document for document in documents}
        players = {}
        matches = []
        participants = {}
        items = []
        for document in sorted(latest.values(), key=lambda row: row["seq"]):
            info = document["info"]
            matchid = document["own_id"]
            matches.append(
                dict(
                    matchid=matchid,
                    match_time=info["gameCreation"],
                    duration=(
                        None
                        if info["gameDuration"] is None
                        else float(info["gameDuration"])
                    ),
                    queueid=None if info["queueId"] is None else str(info["queueId"]),
                    gameversion=info["gameVersion"],
                )
            )
            for entry in info["participants"]:
                puuid, key = entry["puuid"], entry["puuid"] + matchid
                player = dict(
                    puuid=puuid,
                    gamename=entry["riotIdGameName"],
                    tagline=entry["riotIdTagline"],
                )
                if (
                    not prefer_fitting_names
                    or fits_column_widths(player)
                    or puuid not in players
                ):
                    players[puuid] = player
                self.origin[key] = document["seq"]
                stats = {
                    "championid": entry["championId"],
                    "participant_role": entry["teamPosition"],
                }
                stats.update(
                    {column: entry[name] for name, column in STATISTICS.items()}
                )
                if info["gameMode"] == "STRAWBERRY":
                    stats = dict.fromkeys(stats)
                else:
                    slots = [
                        (slot, entry[name])
                        for slot, name in enumerate(ITEM_KEYS)
                        if entry[name] != 0
                    ]
                    items += [
                        dict(participantid=key, itemid=item, item_slot=slot)
                        for slot, item in slots
                    ]
                participants[key] = dict(
                    participantid=key,
                    puuid=puuid,
                    matchid=matchid,
                    queueid=None,
                    win=bool(entry["win"]),
                    **stats,
                )
        self.upsert(
            "players",
            "puuid",
            players.values(),
            track_history=False,
            last_date_processed=None,
        )
        self.upsert("game_matches", "matchid", matches)
        parents = dict(puuid="players", matchid="game_matches", championid="champions")
        self.append(
            "match_participants", ["participantid"], participants.values(), **parents
        )
        parents = dict(participantid="match_participants", itemid="game_items")
        self.append(
            "participant_items", ["participantid", "item_slot"], items, **parents
        )

    def accepted(self, table, rows, **parents):
        parent_keys = {
            column: self.keys(parent, column) | {None}
            for column, parent in parents.items()
        }
        valid_rows = [
            row
            for row in rows
            if fits_column_widths(row)
            and all(row[column] in parent_keys[column] for column in parent_keys)
        ]
        self.rejects[table] += len(rows) - len(valid_rows)
        valid_row_ids = set(map(id, valid_rows))
        self.quarantine[table] += [row for row in rows if id(row) not in valid_row_ids]
        return valid_rows

    def replay(self):
        """Revalidate the quarantined participants and items; return (table, row, outcome) for each."""
        participant_parents = dict(
            puuid="players", matchid="game_matches", championid="champions"
        )
        item_parents = dict(participantid="match_participants", itemid="game_items")
        outcomes = []
        for table, key, parents in [
            ("match_participants", ["participantid"], participant_parents),
            ("participant_items", ["participantid", "item_slot"], item_parents),
        ]:
            rows, self.quarantine[table] = self.quarantine[table], []
            self.append(table, key, rows, **parents)
            outcome_by_id = dict.fromkeys(map(id, self.quarantine[table]), "held")
            outcome_by_id |= dict.fromkeys(map(id, self.tables[table]), "loaded")
            outcomes += [
                (table, row, outcome_by_id.get(id(row), "already_stored"))
                for row in rows
            ]
        return outcomes

    def load_requested(self, matchids):
        self.load(
            [document for document in self.documents if document["matchid"] in matchids]
        )

    def load_one_by_one(self):
        """Load each match's first document separately; return the response ``seq`` of every inserted participant."""
        processed_ids = self.keys("match_participants", "matchid")
        source_seqs = {}
        for document in self.documents:
            if document["own_id"] not in processed_ids:
                processed_ids.add(document["own_id"])
                count_before = len(self.tables["match_participants"])
                self.load([document])
                for row in self.tables["match_participants"][count_before:]:
                    source_seqs[row["participantid"]] = document["seq"]
        return source_seqs

    def refresh_catalogs(self):
        log = sorted(
            (row for row in self.tables["catalog_responses"] if row["status"] == 200),
            key=lambda r: -r["seq"],
        )
        version_lists = [
            decode(row["body"]) for row in log if row["kind"] == "versions"
        ]
        version = next(
            (
                versions[0]
                for versions in version_lists
                if is_string_list(versions) and versions
            ),
            INVALID_JSON,
        )
        for kind, table, key, tag_table, tag_column in [
            ("champions", "champions", "championid", "champion_tags", "champion_tag"),
            ("items", "game_items", "itemid", "item_tags", "item_tag"),
            ("queues", "queue_ids", "queueid", None, None),
        ]:
            current = [
                r
                for r in log
                if r["kind"] == kind
                and (kind == "queues" or r["catalog_version"] == version)
            ]
            catalogs = [
                entries
                for entries in (catalog_entries(kind, row["body"]) for row in current)
                if entries is not None
            ]
            if not catalogs:
                continue
            valid_entries = [
                (row, tags)
                for _, row, tags in catalogs[0]
                if row and fits_column_widths(row)
            ]
            key_counts = Counter(row[key] for row, _ in valid_entries)
            accepted = {
                row[key]: (row, tags)
                for row, tags in valid_entries
                if key_counts[row[key]] == 1
            }
            if kind == "queues":
                if 710 in accepted:
                    accepted.setdefault(
                        700, ({**accepted.pop(710)[0], "queueid": 700}, [])
                    )
                accepted.setdefault(
                    1750,
                    (
                        dict(
                            queueid=1750,
                            queue_name="Rings of Wrath",
                            queue_description="Arena",
                        ),
                        [],
                    ),
                )
            self.upsert(table, key, [row for row, _ in accepted.values()])
            if tag_table:
                tag_rows = [
                    {key: row[key], tag_column: tag}
                    for row, tags in accepted.values()
                    for tag in tags
                ]
                self.append(tag_table, [key, tag_column], tag_rows)

    def backfill_roster(self):
        complete_rows = [
            row for row in self.tables["roster"] if None not in row.values()
        ]
        roster = {
            self.accounts.get((row["gamename"], row["tagline"].replace("#", "")))
            for row in complete_rows
        } - {None}
        pages = {
            (row["puuid"], row["page_start"]): row["ids"]
            for row in self.listings
            if row["page_size"] == 100
        }
        played = self.played()
        existing_puuids = self.keys("players", "puuid")
        ids_to_load = set()
        for puuid in roster:
            start = 0
            while unseen := [
                m
                for m in pages.get((puuid, start), [])
                if m is not None and (puuid, m) not in played
            ]:
                ids_to_load.update(unseen)
                start += 100
        self.load_requested(ids_to_load)
        for player in self.tables["players"]:
            if player["puuid"] in roster:
                player["track_history"] = True
                if player["puuid"] in existing_puuids:
                    player["last_date_processed"] = TODAY

    def crawl(self, budget=None):
        """Refresh stale players; return ``puuid -> (wave, unseen match count)`` for those selected."""
        recent_ids = {
            row["puuid"]: row["ids"][:20]
            for row in self.listings
            if row["page_start"] == 0
        }
        selected, wave = {}, 0
        while True:
            players_with_dates = [
                (row["last_date_processed"] or datetime.date.min, row["puuid"], row)
                for row in self.tables["players"]
            ]
            stale_players = [
                row
                for date, _, row in sorted(players_with_dates)
                if (TODAY - date).days > 10
            ]
            stale_players = (
                stale_players
                if budget is None
                else stale_players[: budget - len(selected)]
            )
            if not stale_players:
                return selected
            wave += 1
            played, ids_to_load = self.played(), set()
            for player in stale_players:
                puuid = player["puuid"]
                unseen = {
                    m
                    for m in recent_ids.get(puuid, [])
                    if m is not None and (puuid, m) not in played
                }
                selected[puuid] = (wave, len(unseen))
                player["last_date_processed"] = TODAY
                ids_to_load |= unseen
            self.load_requested(ids_to_load)

    def incomplete_matches(self):
        by_match = defaultdict(list)
        ids_with_items = self.keys("participant_items", "participantid")
        problems = {}
        for row in self.tables["match_participants"]:
            by_match[row["matchid"]].append(row)
        for matchid in self.keys("game_matches", "matchid"):
            rows = by_match[matchid]
            if not rows:
                problems[matchid] = "no_participants"
            elif any(row["championid"] is not None for row in rows):
                if not any(row["participantid"] in ids_with_items for row in rows):
                    problems[matchid] = "no_items"
        return problems
