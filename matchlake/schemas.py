"""Table definitions that drive the readers, merges, constraint checks and SQL export."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length in code points; ``parent`` is a foreign key's target table."""

    name: str
    type: str
    width: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table's schema and upsert rules.

    An incoming row is inserted if no stored row matches its ``key``. Updates only change ``updatable``
    columns; a table without any is insert-only. ``unique`` makes the key a primary key.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: bool = False
    updatable: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Map each foreign key column to its parent table, whose primary key has the same column name."""
        return {field.name: field.parent for field in self.fields if field.parent}


STATISTICS = (
    "gold_earned",
    "damage_dealt_to_champions",
    "total_healing",
    "kills",
    "deaths",
    "assists",
    "vision_score",
)

API_RESPONSES = Table(
    "api_responses",
    (
        Field("seq", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("kind", "string"),
        Field("status", "int"),
        Field("retry_after", "int"),
        Field("gamename", "string"),
        Field("tagline", "string"),
        Field("puuid", "string"),
        Field("page_start", "int"),
        Field("page_size", "int"),
        Field("matchid", "string"),
        Field("body", "string"),
    ),
)
CATALOG_RESPONSES = Table(
    "catalog_responses",
    (
        Field("seq", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("kind", "string"),
        Field("status", "int"),
        Field("retry_after", "int"),
        Field("catalog_version", "string"),
        Field("body", "string"),
    ),
)
ROSTER = Table("roster", (Field("gamename", "string"), Field("tagline", "string")))

PLAYERS = Table(
    "players",
    (
        Field("puuid", "string", 78),
        Field("gamename", "string", 23),
        Field("tagline", "string", 5),
        Field("track_history", "boolean"),
        Field("last_date_processed", "date"),
    ),
    key=("puuid",),
    unique=True,
    updatable=("gamename", "tagline"),
)
MATCHES = Table(
    "game_matches",
    (
        Field("matchid", "string", 14),
        Field("match_time", "bigint"),
        Field("duration", "double"),
        Field("queueid", "string", 32),
        Field("gameversion", "string", 30),
    ),
    key=("matchid",),
    unique=True,
    updatable=("match_time", "duration", "queueid", "gameversion"),
)
CHAMPIONS = Table(
    "champions",
    (
        Field("championid", "bigint"),
        Field("champion_name", "string", 50),
        Field("champion_title", "string", 100),
    ),
    key=("championid",),
    unique=True,
    updatable=("champion_name", "champion_title"),
)
CHAMPION_TAGS = Table(
    "champion_tags",
    (
        Field("championid", "bigint", parent="champions"),
        Field("champion_tag", "string", 20),
    ),
    key=("championid", "champion_tag"),
)
QUEUES = Table(
    "queue_ids",
    (
        Field("queueid", "bigint"),
        Field("queue_name", "string", 100),
        Field("queue_description", "string", 500),
    ),
    key=("queueid",),
    unique=True,
    updatable=("queue_name", "queue_description"),
)
PARTICIPANTS = Table(
    "match_participants",
    (
        Field("participantid", "string", 92),
        Field("puuid", "string", 78, parent="players"),
        Field("matchid", "string", 14, parent="game_matches"),
        Field("championid", "bigint", parent="champions"),
        Field("queueid", "bigint", parent="queue_ids"),
        Field("participant_role", "string", 10),
        *(Field(name, "int") for name in STATISTICS),
        Field("win", "boolean"),
    ),
    key=("participantid",),
    unique=True,
)
ITEMS = Table(
    "game_items",
    (
        Field("itemid", "bigint"),
        Field("item_name", "string", 150),
        Field("gold_cost", "int"),
        Field("item_depth", "int"),
    ),
    key=("itemid",),
    unique=True,
    updatable=("item_name", "gold_cost", "item_depth"),
)
ITEM_TAGS = Table(
    "item_tags",
    (Field("itemid", "bigint", parent="game_items"), Field("item_tag", "string", 20)),
    key=("itemid", "item_tag"),
)
PARTICIPANT_ITEMS = Table(
    "participant_items",
    (
        Field("participantid", "string", 92, parent="match_participants"),
        Field("itemid", "bigint", parent="game_items"),
        Field("item_slot", "int"),
    ),
    key=("participantid", "item_slot"),
)

# Quarantine tables: rejected responses and individual rows, each with its rejection reason.
REJECTED_RESPONSES = Table(
    "rejected_responses",
    (
        Field("source", "string"),
        Field("seq", "bigint"),
        Field("reason", "string"),
        Field("body", "string"),
    ),
    key=("source", "seq"),
)
REJECTED_ROWS = Table(
    "rejected_rows",
    (
        Field("table_name", "string"),
        Field("seq", "bigint"),
        Field("reason", "string"),
        Field("row_json", "string"),
    ),
    key=("table_name", "reason", "row_json"),
)

# Players refreshed on each day, with the number of their recent matches that were not yet stored.
REFRESH_LOG = Table(
    "refresh_log",
    (
        Field("run_day", "date"),
        Field("wave", "int"),
        Field("puuid", "string"),
        Field("unseen", "bigint"),
    ),
)

# Row count metrics per stored table for each scheduled daily run.
DAILY_GROWTH = Table(
    "daily_growth",
    (
        Field("run_day", "date"),
        Field("table_name", "string"),
        *(
            Field(f"rows_{name}", "bigint")
            for name in ("before", "inserted", "updated", "after")
        ),
    ),
)

INPUT_TABLES = (API_RESPONSES, CATALOG_RESPONSES, ROSTER)

# Listed in foreign key dependency order: parent tables before child tables.
STORED_TABLES = (
    PLAYERS,
    MATCHES,
    CHAMPIONS,
    CHAMPION_TAGS,
    QUEUES,
    PARTICIPANTS,
    ITEMS,
    ITEM_TAGS,
    PARTICIPANT_ITEMS,
)
