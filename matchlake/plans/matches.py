"""Load match documents into the players, matches, participants and participant items tables.

Players and matches are upserted; participants and items are insert-only. A row is rejected if a
value exceeds its column width, or if its parent is neither stored nor accepted in the same load, so
rejections cascade to child rows. The stored tables are scanned for the batch's keys, and the changes
contain only new and changed rows. Publishing them rewrites players or matches if one of their rows changes.

A participant id is much larger than an item, so item slots stay on the participant row until after all shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    col,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from matchlake.operators import flatten
from matchlake.operators.constraints import (
    accepted,
    check_not_among,
    check_parent,
    check_widths,
    reject_where,
    rejected,
)
from matchlake.operators.joins import attach, restrict, bloom_prefilter
from matchlake.operators.merge import (
    first_per,
    last_per,
    merge_with_stored,
    attach_stored_row,
)
from matchlake.plans.quarantine import quarantine, rejected_documents
from matchlake.schemas import (
    CHAMPIONS,
    ITEMS,
    MATCHES,
    PARTICIPANT_ITEMS,
    PARTICIPANTS,
    PLAYERS,
    Table,
)
from matchlake.session import run_concurrently
from matchlake.sources.changes import Changes
from matchlake.sources.documents import (
    ACCEPTED,
    EMPTY,
    filter_accepted,
    validate_match_responses,
)
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import COMPRESSION_OPTIONS, Tables
from matchlake.sources.warehouse import Warehouse


def _deduplicate_documents(validated_responses: DataFrame, first: bool) -> DataFrame:
    """Keep each match's latest accepted document (its earliest if ``first``), plus all non-accepted documents.

    Documents are materialized in the partitions that parse them. Only row ids and keys are shuffled to deduplicate.
    """
    parsed = materialize(
        validated_responses.withColumn("number", monotonically_increasing_id()),
        **COMPRESSION_OPTIONS,
    )
    rejected_seq = when(col("verdict") != ACCEPTED, col("seq")).alias("own_group")
    row_ids = parsed.select("number", "seq", "matchid", rejected_seq)
    retained_ids = (first_per if first else last_per)(
        row_ids, ["matchid", "own_group"], ["seq"]
    )
    duplicate_ids = materialize(
        row_ids.join(retained_ids, "number", "left_anti").select("number")
    )
    return parsed.join(duplicate_ids, "number", "left_anti").drop("number")


def get_filled_slots(stored_items: DataFrame, participants: DataFrame) -> DataFrame:
    """Return the stored item slots of ``participants``, a much smaller DataFrame than their item rows."""
    return restrict(stored_items, participants, ["participantid"]).select(
        *PARTICIPANT_ITEMS.key
    )


def _deduplicate_accepted_rows(checked: DataFrame, table: Table) -> DataFrame:
    """Keep all rejected rows and the latest accepted row per key. ``since`` is the key's first accepted ``seq``."""
    rejected_seq = when(col("reason").isNotNull(), col("seq")).alias("own_group")
    return (
        checked.groupBy(*table.key, rejected_seq)
        .agg(
            max_by(struct(*checked.columns), "seq").alias("chosen"),
            F.min("seq").alias("since"),
        )
        .select("chosen.*", "since")
    )


def _stage_rows(
    rows: DataFrame,
    table: Table,
    tables: Tables,
    scope: Sequence[str],
    prefer_fitting: bool,
) -> DataFrame:
    """Validate column widths, keep the latest incoming row per key and scope, and join it to its ``stored`` row."""
    checked = check_widths(rows, table).withColumn(
        "is_preferred", col("reason").isNull() & lit(prefer_fitting)
    )
    order_by = [
        "is_preferred",
        *(name for name in flatten.ARRIVAL_ORDER if name in rows.columns),
    ]
    latest = last_per(checked, [*scope, *table.key], order_by).drop("is_preferred")
    if scope:
        latest = _deduplicate_accepted_rows(latest, table)
    joined = attach_stored_row(
        latest, bloom_prefilter(tables[table], rows, table.key), table
    )
    return materialize(
        joined.withColumn("is_stored", col("stored").isNotNull()), **COMPRESSION_OPTIONS
    )


def _find_missing_parent_keys(
    checked: DataFrame, table: Table, scope: Sequence[str]
) -> DataFrame:
    """Return the staged keys that child rows cannot reference: rejected, not stored, and not accepted earlier.

    A document stages the parents of all its rows, so only this small set of keys can be missing. The result
    is materialized so that Spark knows its size before shuffling the child rows.
    """
    missing = checked.filter("reason IS NOT NULL AND NOT is_stored")
    if scope:
        first_accepted = accepted(checked).select(*table.key, "since")
        missing = attach(missing.drop("since"), first_accepted, table.key).filter(
            "since IS NULL OR since > seq"
        )
    return materialize(missing.select(*scope, *table.key))


def _get_stored_state(tables: Tables, entries: DataFrame) -> DataFrame:
    """Return ``is_stored`` and a ``stored_slots`` bitmask per participant, omitting those with nothing stored."""
    participants = tables[PARTICIPANTS].selectExpr(
        "participantid", "true AS is_stored", "0 AS slot_bit"
    )
    slots = (
        tables[PARTICIPANT_ITEMS]
        .filter(col("item_slot").between(0, len(flatten.SLOT_COLUMNS) - 1))
        .selectExpr(
            "participantid", "false AS is_stored", "shiftleft(1, item_slot) AS slot_bit"
        )
    )
    return (
        bloom_prefilter(participants.unionByName(slots), entries, PARTICIPANTS.key)
        .groupBy("participantid")
        .agg(
            bool_or("is_stored").alias("is_stored"),
            bit_or("slot_bit").alias("stored_slots"),
        )
    )


def _stage_entries(
    checked: DataFrame, stored: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Join all entries to their stored state. ``is_last`` flags the entry used as the participant row in each scope.

    ``since`` is the first ``seq`` at which such a row is accepted, and ``is_shared`` flags ids found in several
    documents. A participant id ends with its match id, so a window partition rarely spans more than one document.
    """
    participant_window = Window.partitionBy("participantid")
    latest_first_window = Window.partitionBy("participantid", *scope).orderBy(
        *map(desc, flatten.ARRIVAL_ORDER)
    )
    first_accepted_seq = F.min(
        when(col("is_last") & col("reason").isNull(), col("seq"))
    ).over(participant_window)
    return materialize(
        checked.join(stored, "participantid", "left")
        .fillna({"is_stored": False, "stored_slots": 0})
        .withColumn("is_last", row_number().over(latest_first_window) == 1)
        .withColumns(
            {
                "since": first_accepted_seq,
                "is_shared": F.min("seq").over(participant_window)
                != F.max("seq").over(participant_window),
            }
        ),
        **COMPRESSION_OPTIONS,
    )


def _validate_items(
    entries: DataFrame, item_catalog: DataFrame, one_by_one: bool
) -> DataFrame:
    """Unpivot staged entries into item rows, each with a rejection ``reason`` and an ``is_stored`` flag for its slot."""
    parent_not_yet_accepted = col("since").isNull() | (
        lit(one_by_one) & (col("since") > col("seq"))
    )
    rows = flatten.filter_filled_slots(
        flatten.unpivot_slots(
            entries, "is_stored", "stored_slots", "since", "is_shared"
        )
    )
    return (
        check_widths(rows, PARTICIPANT_ITEMS)
        .transform(
            reject_where,
            parent_not_yet_accepted & ~col("is_stored"),
            "unknown:participantid",
        )
        .transform(check_parent, "itemid", item_catalog)
        .withColumn("is_stored", bit_get("stored_slots", "item_slot") == 1)
    )


def compute_match_changes(
    tables: Tables,
    validated_responses: DataFrame,
    one_by_one: bool = False,
    prefer_fitting_names: bool = False,
    other_rejects: Sequence[DataFrame] = (),
) -> Changes:
    """Compute the changes that load one accepted document per match and quarantine malformed documents.

    By default the latest documents form one batch, deduplicated to the last entry per player or
    participant. With ``one_by_one`` the result is equivalent to loading each match's first document
    separately, in arrival order. A document with an empty ``info`` is skipped rather than quarantined.

    With ``prefer_fitting_names`` a player's row comes from their last entry whose name fits the column width,
    if there is one. ``other_rejects`` are additional responses to quarantine.
    """
    batch = _deduplicate_documents(validated_responses, first=one_by_one)
    documents = filter_accepted(batch)
    # Columns that identify a batch; with one_by_one, each document is its own batch.
    scope = ["seq"] if one_by_one else []

    players, matches = run_concurrently(
        batch.sparkSession,
        [
            lambda: _stage_rows(
                flatten.build_player_rows(documents),
                PLAYERS,
                tables,
                scope,
                prefer_fitting_names,
            ),
            lambda: _stage_rows(
                flatten.build_match_rows(documents),
                MATCHES,
                tables,
                [],
                prefer_fitting=False,
            ),
        ],
    )
    incoming_entries = flatten.build_participant_rows(
        documents, "game_mode", *flatten.SLOT_COLUMNS
    )
    entries = (
        check_widths(incoming_entries, PARTICIPANTS)
        .transform(
            check_not_among, "puuid", _find_missing_parent_keys(players, PLAYERS, scope)
        )
        .transform(
            check_not_among, "matchid", _find_missing_parent_keys(matches, MATCHES, [])
        )
        .transform(check_parent, "championid", tables[CHAMPIONS])
        .transform(_stage_entries, _get_stored_state(tables, incoming_entries), scope)
    )
    participants = entries.filter("is_last")
    items = _validate_items(entries, tables[ITEMS], one_by_one)
    checked = {
        PLAYERS: players,
        MATCHES: matches,
        PARTICIPANTS: participants,
        PARTICIPANT_ITEMS: items,
    }

    incoming = {table: accepted(rows) for table, rows in checked.items()}
    if one_by_one:
        incoming = _deduplicate_across_documents(incoming)
    malformed = rejected_documents(batch.filter(col("verdict") != EMPTY))
    rejected_rows = [rejected(rows, table) for table, rows in checked.items()]
    changes = Changes(
        append=quarantine(tables, [malformed, *other_rejects], rejected_rows)
    )
    for table, rows in incoming.items():
        if table.updatable:
            changes.merge(table, merge_with_stored(rows, table))
        else:
            changes.append[table] = rows.filter("NOT is_stored")
    return changes


def _deduplicate_across_documents(
    incoming: dict[Table, DataFrame],
) -> dict[Table, DataFrame]:
    """Deduplicate participants and item slots across sequentially loaded documents, keeping the earliest."""
    first_seq = F.min("seq").over(Window.partitionBy(*PARTICIPANT_ITEMS.key))
    items = incoming[PARTICIPANT_ITEMS]
    earliest_shared_items = (
        items.filter("is_shared")
        .withColumn("first_seq", first_seq)
        .filter("seq = first_seq")
    )
    return {
        **incoming,
        PARTICIPANTS: incoming[PARTICIPANTS].filter("seq = since"),
        PARTICIPANT_ITEMS: items.filter("NOT is_shared").unionByName(
            earliest_shared_items.drop("first_seq")
        ),
    }


def ingest_matches(warehouse: Warehouse, responses: DataFrame) -> Changes:
    """Load all match responses as one batch and publish the four tables. The load is idempotent."""
    changes = compute_match_changes(warehouse, validate_match_responses(responses))
    warehouse.publish("ingest_matches", changes)
    return changes
