"""Parse version lists and the champion, item and queue catalogs from the catalog response log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    forall,
    from_json,
    inline,
    map_from_entries,
    map_values,
    map_zip_with,
    max_by,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)

from matchlake.functions import strict_json as strict
from matchlake.functions.ids import parse_catalog_id
from matchlake.functions.logic import all_of, prevent_pushdown
from matchlake.sources.documents import filter_successful_responses

CATALOG_KINDS = ("champions", "items", "queues")

# API field names for champion, item and queue entries.
ENTRY_SCHEMA = (
    "key string, name string, title string, tags array<string>, gold struct<total int>, depth int, "
    "queueId bigint, map string, description string"
)
ENTRY_SHAPE = strict.variant_object_schema(
    ["key", "name", "title", "depth", "queueId", "map", "description"],
    tags="array<variant>",
    gold=strict.variant_object_schema(["total"]),
)


def _with_validity(catalog_responses: DataFrame, *kinds: str) -> DataFrame:
    """Add ``is_valid`` to successful responses of the given kinds. A malformed entry does not invalidate a catalog."""
    kind = col("kind")
    prepared_json = col("outline")
    versions = strict.at(prepared_json, "$", "array<variant>")
    is_valid = (
        when(
            kind == "versions",
            ((size(versions) > 0) & forall(versions, strict.is_text)).eqNullSafe(True),
        )
        .when(
            kind == "queues",
            strict.at(prepared_json, "$", strict.ANY_ARRAY).isNotNull(),
        )
        .otherwise(strict.at(prepared_json, "$.data", strict.ANY_OBJECT).isNotNull())
    )
    prepared_df = filter_successful_responses(catalog_responses, *kinds).withColumn(
        "outline", strict.prepare_json(col("body"))
    )
    return prepared_df.withColumn("is_valid", prevent_pushdown(is_valid)).drop(
        "outline"
    )


def find_malformed_catalogs(catalog_responses: DataFrame) -> DataFrame:
    """Return successful version list and catalog responses that fail validation."""
    return (
        _with_validity(catalog_responses, "versions", *CATALOG_KINDS)
        .filter("NOT is_valid")
        .drop("is_valid")
    )


def get_catalog_documents(
    catalog_responses: DataFrame, kinds: Sequence[str] = CATALOG_KINDS
) -> DataFrame:
    """Return the valid responses of the given kinds."""
    return (
        _with_validity(catalog_responses, *kinds)
        .filter("is_valid")
        .select("seq", "kind", "catalog_version", "body")
    )


def get_listed_versions(catalog_responses: DataFrame) -> DataFrame:
    """Explode the latest valid version list into ``place`` and ``catalog_version``; place 0 is the current version."""
    latest_df = get_catalog_documents(catalog_responses, ["versions"]).agg(
        max_by("body", "seq").alias("body")
    )
    return latest_df.select(
        posexplode(from_json("body", "array<string>")).alias("place", "catalog_version")
    )


def get_current_version(catalog_responses: DataFrame) -> DataFrame:
    """Return the first version listed by the API (at most one row). Versions are never sorted."""
    return (
        get_listed_versions(catalog_responses)
        .filter("place = 0")
        .select("catalog_version")
    )


def _select_by_kind(
    champions: Column | None = None,
    items: Column | None = None,
    queues: Column | None = None,
) -> Column:
    kind = col("kind")
    return (
        when(kind == "champions", champions)
        .when(kind == "items", items)
        .otherwise(queues)
    )


def _parse_entries_as(spark_type: str) -> Column:
    """Parse a catalog body into a map from entry key (array index for queues) to the entry as a string or variant."""
    queues = from_json("body", f"array<{spark_type}>")
    entries_by_index = map_from_entries(
        transform(queues, lambda entry, index: struct(index.cast("string"), entry))
    )
    entries_by_key = from_json("body", f"data map<string, {spark_type}>")["data"]
    return when(col("kind") == "queues", entries_by_index).otherwise(entries_by_key)


def _all_present_and_typed(spark_type: str, *values: Column) -> Column:
    return all_of(
        value.isNotNull() & strict.matches_type(value, spark_type) for value in values
    )


def explode_catalog_entries(documents: DataFrame) -> DataFrame:
    """Explode catalogs into one row per entry, keeping each document's other columns.

    All three kinds share the columns ``id``, ``name``, ``detail`` (a champion's title or a queue's
    description), ``gold_cost``, ``item_depth`` and ``tags``. Queues use their ``map`` field as the name.
    ``id`` is NULL if and only if the entry is malformed. ``entry_json`` holds the entry's key and JSON text.
    """
    raw, parsed = col("shape"), col("value")
    has_valid_tags = forall(raw["tags"], strict.is_text)
    is_valid_champion = (
        _all_present_and_typed("string", raw["key"], raw["name"], raw["title"])
        & has_valid_tags
    )
    has_valid_cost_and_depth = _all_present_and_typed(
        "int", raw["gold"]["total"]
    ) & strict.matches_type(raw["depth"], "int")
    is_valid_item = (
        _all_present_and_typed("string", raw["name"])
        & has_valid_cost_and_depth
        & has_valid_tags
    )
    is_valid_queue = _all_present_and_typed(
        "bigint", raw["queueId"]
    ) & _all_present_and_typed("string", raw["map"], raw["description"])
    columns = {
        "id": _select_by_kind(
            when(is_valid_champion, parse_catalog_id(parsed["key"])),
            when(is_valid_item, parse_catalog_id(col("entry"))),
            when(is_valid_queue, parsed["queueId"]),
        ),
        "name": _select_by_kind(parsed["name"], parsed["name"], parsed["map"]),
        "detail": _select_by_kind(
            champions=parsed["title"], queues=parsed["description"]
        ),
        "gold_cost": _select_by_kind(items=parsed["gold"]["total"]),
        "item_depth": _select_by_kind(items=parsed["depth"]),
        "tags": _select_by_kind(parsed["tags"], parsed["tags"]),
        "entry_json": to_json(struct("entry", "text")),
    }

    def parse_entry(entry_key: Column, json_text: Column, variant: Column) -> Column:
        fields = {
            "text": json_text,
            "shape": variant.try_cast(ENTRY_SHAPE),
            "value": from_json(json_text, ENTRY_SCHEMA),
        }
        return struct(
            entry_key.alias("entry"),
            *(column.alias(name) for name, column in fields.items()),
        )

    entries = map_values(
        map_zip_with(
            _parse_entries_as("string"), _parse_entries_as("variant"), parse_entry
        )
    )
    return (
        documents.select("*", inline(entries))
        .withColumns(columns)
        .drop("body", "text", "shape", "value")
    )
