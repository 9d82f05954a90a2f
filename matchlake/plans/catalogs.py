"""Load the current champion, item and queue catalogs into their five tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from matchlake.functions.ids import QUEUE_ALIASES
from matchlake.operators.catalogs import (
    CATALOGS,
    get_current_catalogs,
    validate_entries,
)
from matchlake.operators.constraints import accepted, check_widths, rejected
from matchlake.operators.merge import insert_missing, union_all, upsert
from matchlake.plans.quarantine import quarantine, set_aside
from matchlake.schemas import CATALOG_RESPONSES, Field, Table
from matchlake.sources.catalogs import explode_catalog_entries, find_malformed_catalogs
from matchlake.sources.changes import Changes
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import Tables
from matchlake.sources.warehouse import Warehouse

# Active queues that are missing from the service's catalog, as (id, map, description).
UNLISTED_QUEUES = ((1750, "Rings of Wrath", "Arena"),)

LOADABLE_VERDICTS = ("accepted", "remapped")

QueueRows = Sequence[tuple[int, str, str]]

# The five tables are small, so they are merged together using a common schema.
_ENTRIES = Table(
    "catalog_entries",
    (
        Field("table_name", "string"),
        Field("id", "bigint"),
        Field("name", "string"),
        Field("detail", "string"),
        Field("gold_cost", "int"),
        Field("item_depth", "int"),
    ),
    key=("table_name", "id"),
    updatable=("name", "detail", "gold_cost", "item_depth"),
)
_TAGS = Table("catalog_tags", _ENTRIES.fields, key=("table_name", "id", "name"))
_ENTRY_COLUMNS_BY_TABLE = {catalog.table: catalog.entry_columns for catalog in CATALOGS}
_ENTRY_COLUMNS_BY_TABLE |= {
    catalog.tag_table: ("id", "name") for catalog in CATALOGS if catalog.tag_table
}


@dataclass(frozen=True)
class CatalogLoad:
    """The result of a catalog load: its ``changes``, and all merged ``rows`` of the five tables with their ``action``."""

    changes: Changes
    rows: DataFrame


def _union_catalog_frames(dfs: Mapping[Table, DataFrame]) -> DataFrame:
    def to_common_schema(table: Table) -> DataFrame:
        source_exprs = {
            "table_name": f"'{table.name}'",
            **dict(zip(_ENTRY_COLUMNS_BY_TABLE[table], table.columns)),
        }
        return dfs[table].selectExpr(
            *(
                f"CAST({source_exprs.get(field.name, 'NULL')} AS {field.type}) AS {field.name}"
                for field in _ENTRIES.fields
            )
        )

    return union_all(map(to_common_schema, dfs))


def _with_unlisted_queues(
    entries: DataFrame, documents: DataFrame, queues: QueueRows
) -> DataFrame:
    """Add each of ``queues`` to the queue catalog, if there is one and it has no loadable entry with that id."""
    if not queues:
        return entries
    literals = array(*(struct(*map(lit, queue)) for queue in queues))
    fallback_entries = documents.filter("kind = 'queues'").select(
        "seq",
        "kind",
        lit("accepted").alias("verdict"),
        inline(literals.cast("array<struct<id bigint, name string, detail string>>")),
    )
    missing = fallback_entries.join(
        entries.filter(col("verdict").isin(*LOADABLE_VERDICTS)),
        ["kind", "id"],
        "left_anti",
    )
    return entries.unionByName(missing, allowMissingColumns=True)


def merge_catalogs(
    tables: Tables,
    catalog_responses: DataFrame,
    queue_aliases: Mapping[int, int] = QUEUE_ALIASES,
    unlisted_queues: QueueRows = UNLISTED_QUEUES,
) -> CatalogLoad:
    """Merge the current catalogs into the five catalog tables, and quarantine the rejected rows.

    Rejecting an entry also drops its tags, while a tag that is too long is rejected on its own. A catalog
    without a valid response leaves its tables unchanged. Entries and tags removed upstream are not deleted.
    """
    documents = materialize(get_current_catalogs(catalog_responses))
    validated = validate_entries(explode_catalog_entries(documents), queue_aliases)
    entries = materialize(_with_unlisted_queues(validated, documents, unlisted_queues))
    is_loadable = col("verdict").isin(*LOADABLE_VERDICTS)
    loadable = entries.filter(is_loadable)

    new_entries, new_tags, rejects = {}, {}, []
    for catalog in CATALOGS:
        table, tag_table = catalog.table, catalog.tag_table
        new_entries[table] = catalog.rows(loadable)
        rejects.append(
            entries.filter(~is_loadable & (col("kind") == catalog.kind)).selectExpr(
                f"'{table.name}' AS table_name",
                "seq",
                "verdict AS reason",
                "entry_json AS row_json",
            )
        )
        if tag_table:
            tags = check_widths(catalog.tag_rows(loadable), tag_table)
            new_tags[tag_table] = accepted(tags)
            rejects.append(rejected(tags, tag_table))

    stored_entries, stored_tags = (
        _union_catalog_frames({table: tables[table] for table in batch})
        for batch in (new_entries, new_tags)
    )
    merged_entries = upsert(
        stored_entries, _union_catalog_frames(new_entries), _ENTRIES
    )
    merged = materialize(
        merged_entries.unionByName(
            insert_missing(stored_tags, _union_catalog_frames(new_tags), _TAGS)
        ).coalesce(1)
    )
    malformed = set_aside(
        find_malformed_catalogs(catalog_responses), CATALOG_RESPONSES, "malformed"
    )
    changes = Changes(append=quarantine(tables, [malformed], rejects))
    for table, entry_cols in _ENTRY_COLUMNS_BY_TABLE.items():
        table_rows = merged.filter(col("table_name") == table.name).select(
            *entry_cols, "action"
        )
        changes.merge(table, table_rows.toDF(*table.columns, "action"))
    return CatalogLoad(changes, merged)


def refresh_catalogs(warehouse: Warehouse, catalog_responses: DataFrame) -> DataFrame:
    """Load and publish the current catalogs, and return all their rows. This job is idempotent."""
    result = merge_catalogs(warehouse, catalog_responses)
    warehouse.publish("refresh_catalogs", result.changes)
    return result.rows
