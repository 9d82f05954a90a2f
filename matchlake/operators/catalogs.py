"""Validate catalog entries and select the current catalogs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    length,
    when,
)

from matchlake.functions.ids import QUEUE_ALIASES, resolve_queue_alias
from matchlake.functions.logic import any_of, first_matching_label
from matchlake.operators.merge import last_per
from matchlake.schemas import CHAMPION_TAGS, CHAMPIONS, ITEM_TAGS, ITEMS, QUEUES, Table
from matchlake.sources.catalogs import get_catalog_documents, get_current_version


@dataclass(frozen=True)
class CatalogSpec:
    """Maps a catalog kind to its target table, source columns (in target column order) and optional tag table."""

    kind: str
    table: Table
    entry_columns: tuple[str, ...]
    tag_table: Table | None = None

    def rows(self, entries: DataFrame, *extra_columns: str) -> DataFrame:
        """Return this catalog's entries with columns renamed to match the target table."""
        renamed_columns = [
            col(source).alias(target)
            for source, target in zip(self.entry_columns, self.table.columns)
        ]
        return entries.filter(col("kind") == self.kind).select(
            *extra_columns, *renamed_columns
        )

    def tag_rows(self, entries: DataFrame) -> DataFrame:
        """Return one row per entry and tag, including duplicates."""
        id_column, tag_column = self.tag_table.columns
        catalog_entries = entries.filter(col("kind") == self.kind)
        return catalog_entries.select(
            "seq", col("id").alias(id_column), explode("tags").alias(tag_column)
        )


CATALOGS = (
    CatalogSpec("champions", CHAMPIONS, ("id", "name", "detail"), CHAMPION_TAGS),
    CatalogSpec("items", ITEMS, ("id", "name", "gold_cost", "item_depth"), ITEM_TAGS),
    CatalogSpec("queues", QUEUES, ("id", "name", "detail")),
)


def get_current_catalogs(catalog_responses: DataFrame) -> DataFrame:
    """Return the latest valid queue catalog and the current version's latest valid champion and item catalogs."""
    is_current = (col("kind") == "queues") | (
        col("catalog_version") == get_current_version(catalog_responses).scalar()
    )
    return last_per(
        get_catalog_documents(catalog_responses).filter(is_current), ["kind"], ["seq"]
    )


def validate_entries(
    entries: DataFrame, queue_aliases: Mapping[int, int] = QUEUE_ALIASES
) -> DataFrame:
    """Validate each entry within its own document and add the result as ``verdict``.

    Entries marked ``malformed``, ``too_wide`` or ``duplicate_id`` cannot be loaded. A queue listed
    under an alias is ``remapped`` to the canonical id, or ``superseded`` if the canonical id is also
    listed. All others are ``accepted``.
    """
    exceeds_width = any_of(
        (col("kind") == catalog.kind) & (length(source) > field.width)
        for catalog in CATALOGS
        for source, field in zip(catalog.entry_columns, catalog.table.fields)
        if field.width
    )
    raw_id, verdict = col("id"), col("verdict")
    canonical_id = when(
        col("kind") == "queues", resolve_queue_alias(raw_id, queue_aliases)
    ).otherwise(raw_id)
    is_alias = raw_id != col("real_id")
    canonical_id_window = Window.partitionBy("seq", "real_id")
    raw_id_window = canonical_id_window.orderBy("id").rangeBetween(0, 0)
    is_duplicate = count_if(verdict.isNull()).over(raw_id_window) > 1
    has_canonical = bool_or(verdict.isNull() & ~is_alias).over(canonical_id_window)
    alias_verdict = first_matching_label(
        {"superseded": is_alias & has_canonical, "remapped": is_alias},
        otherwise="accepted",
    )
    return (
        entries.withColumn("real_id", canonical_id)
        .withColumn(
            "verdict",
            first_matching_label(
                {"malformed": raw_id.isNull(), "too_wide": exceeds_width}
            ),
        )
        .withColumn("verdict", coalesce(verdict, when(is_duplicate, "duplicate_id")))
        .withColumn("verdict", coalesce(verdict, alias_verdict))
        .withColumn("id", when(verdict == "remapped", col("real_id")).otherwise(raw_id))
        .drop("real_id")
    )
