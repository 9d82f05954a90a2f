"""Update a single table from valid match documents, skipping the constraint checks of a full load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from matchlake.operators import flatten
from matchlake.operators.merge import last_per, find_new_rows, upsert
from matchlake.plans.matches import get_filled_slots
from matchlake.schemas import MATCHES, PARTICIPANT_ITEMS, PARTICIPANTS, PLAYERS, Table
from matchlake.sources.changes import Changes
from matchlake.sources.scratch import materialize
from matchlake.sources.warehouse import Warehouse


def _upsert(warehouse: Warehouse, table: Table, batch: DataFrame) -> DataFrame:
    merged = materialize(upsert(warehouse[table], batch, table))
    warehouse.publish(f"upsert_{table.name}", Changes(replace={table: merged}))
    return merged


def _append(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    new_rows = materialize(rows)
    warehouse.publish(f"append_{table.name}", Changes(append={table: new_rows}))
    return new_rows


def _append_participants(
    warehouse: Warehouse, rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    batch = materialize(last_per(rows, PARTICIPANTS.key, order_by))
    return _append(
        warehouse,
        PARTICIPANTS,
        find_new_rows(batch, warehouse[PARTICIPANTS], PARTICIPANTS.key, unique=True),
    )


def upsert_players(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Upsert each player's latest name, preserving crawl state. Returns the table with each row's merge action."""
    return _upsert(
        warehouse,
        PLAYERS,
        last_per(
            flatten.build_player_rows(documents), PLAYERS.key, flatten.ARRIVAL_ORDER
        ),
    )


def upsert_matches(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Upsert each match's latest header, applying any corrections. Returns the table with each row's merge action."""
    return _upsert(
        warehouse,
        MATCHES,
        last_per(flatten.build_match_rows(documents), MATCHES.key, ["seq"]),
    )


def append_participants(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Append the latest row for each participant that is not stored yet. Returns the appended rows."""
    return _append_participants(
        warehouse, flatten.build_participant_rows(documents), flatten.ARRIVAL_ORDER
    )


def append_participants_daily(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Backfill several days in one pass, equivalent to running ``append_participants`` once per UTC day.

    Daily runs would keep the latest row from each participant's earliest day, so no loop over the days is needed.
    """
    with_batch_day = documents.withColumn("batch_day", col("received_at").cast("date"))
    rows = flatten.build_participant_rows(with_batch_day, "batch_day").withColumn(
        "earliness", -unix_date("batch_day")
    )
    return _append_participants(
        warehouse, rows, ["earliness", *flatten.ARRIVAL_ORDER]
    ).drop("earliness")


def append_participant_items(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Append items from each match's latest document, skipping slots already stored. Returns the appended rows."""
    latest = materialize(flatten.get_latest_documents(documents))
    filled_slots = get_filled_slots(
        warehouse[PARTICIPANT_ITEMS], flatten.explode_participants(latest)
    ).distinct()
    rows = flatten.item_rows(latest).join(
        filled_slots, list(PARTICIPANT_ITEMS.key), "left_anti"
    )
    return _append(
        warehouse, PARTICIPANT_ITEMS, rows.select(*PARTICIPANT_ITEMS.columns)
    )
