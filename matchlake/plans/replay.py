"""Reprocess quarantined participants and items, since the catalogs can lag behind the match data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, row_number

from matchlake.functions.logic import first_matching_label
from matchlake.operators.constraints import check_parent, check_widths
from matchlake.operators.joins import attach, flag_key_exists
from matchlake.operators.merge import find_existing_keys, union_all
from matchlake.schemas import (
    PARTICIPANT_ITEMS,
    PARTICIPANTS,
    REJECTED_ROWS,
    STORED_TABLES,
    Table,
)
from matchlake.sources.changes import Changes, StagedTables
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import Tables
from matchlake.sources.warehouse import Warehouse

HELD = "held"
ALREADY_STORED = "already_stored"
LOADED = "loaded"
# Parent tables must be replayed before their child tables.
REPLAYED_TABLES = (PARTICIPANTS, PARTICIPANT_ITEMS)

_TABLES_BY_NAME = {table.name: table for table in STORED_TABLES}


def _revalidate_quarantined_rows(tables: Tables, table: Table) -> DataFrame:
    """Parse and revalidate a table's quarantined rows, adding their current ``reason`` and their ``outcome``."""
    rows = materialize(
        tables[REJECTED_ROWS]
        .filter(col("table_name") == table.name)
        .select(
            "table_name",
            "seq",
            "row_json",
            inline(array(from_json("row_json", table.schema))),
        )
    )
    checked = check_widths(rows, table)
    for column, parent in table.foreign_keys.items():
        checked = check_parent(
            checked,
            column,
            find_existing_keys(rows, tables[_TABLES_BY_NAME[parent]], [column]),
        )
    checked = materialize(
        flag_key_exists(
            checked,
            find_existing_keys(rows, tables[table], table.key),
            table.key,
            "is_stored",
        )
    )

    # Several loads may have rejected the same key. Keep the earliest valid row, as regular loads would.
    earliest = (
        checked.filter("reason IS NULL")
        .groupBy(*table.key)
        .agg(F.min("seq").alias("first_seq"))
    )
    is_duplicate = col("is_stored") | ~col("seq").eqNullSafe(col("first_seq"))
    if table.unique:
        is_duplicate |= (
            row_number().over(
                Window.partitionBy(*table.key, "seq", "reason").orderBy("row_json")
            )
            > 1
        )
    outcome = first_matching_label(
        {HELD: col("reason").isNotNull(), ALREADY_STORED: is_duplicate},
        otherwise=LOADED,
    )
    return materialize(
        attach(checked, earliest, table.key).withColumn("outcome", outcome)
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Revalidate quarantined participants, then items, against the current tables and return each row's ``outcome``.

    A row that still exceeds a column width or lacks a parent is ``held`` and stays quarantined with its current
    reason. All other rows are removed from quarantine: they are ``loaded`` unless their key is ``already_stored``.
    """
    staged, results = StagedTables(warehouse), []
    for table in REPLAYED_TABLES:
        results.append(_revalidate_quarantined_rows(staged, table))
        staged.apply(
            Changes(append={table: results[-1].filter(col("outcome") == LOADED)})
        )
    revalidated = DataFrame.unionByName(*results, allowMissingColumns=True)
    still_rejected = revalidated.filter(col("outcome") == HELD).select(
        *REJECTED_ROWS.columns
    )
    other_rejects = warehouse[REJECTED_ROWS].filter(
        ~col("table_name").isin([table.name for table in REPLAYED_TABLES])
    )
    staged.apply(
        Changes(replace={REJECTED_ROWS: union_all([other_rejects, still_rejected])})
    )
    warehouse.publish("replay_quarantine", staged.changes)
    return revalidated.select(
        "table_name",
        "seq",
        "participantid",
        "championid",
        "itemid",
        "item_slot",
        "outcome",
    )
