"""Audit catalog changes and schema drift in the service's documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    lag,
    lead,
    length,
    lit,
    map_entries,
    sort_array,
    struct,
    when,
    zip_with,
)

from matchlake.functions import strict_json as strict
from matchlake.functions.ids import parse_patch
from matchlake.functions.logic import prevent_pushdown, first_matching_label
from matchlake.operators.catalogs import validate_entries
from matchlake.operators.merge import last_per
from matchlake.schemas import ITEM_TAGS
from matchlake.sources.catalogs import (
    get_catalog_documents,
    explode_catalog_entries,
    get_listed_versions,
)
from matchlake.sources.documents import PARTICIPANT_FIELDS, filter_successful_responses


def audit_catalog_entries(catalog_responses: DataFrame) -> DataFrame:
    """Return the validation result and overlong tag count for each entry of every valid catalog, across versions."""
    long_tag_count = array_size(
        F.filter("tags", lambda tag: length(tag) > ITEM_TAGS.widths["item_tag"])
    )
    long_tag_count_or_zero = coalesce(
        when(col("id").isNotNull(), long_tag_count), lit(0)
    )
    validated_df = validate_entries(
        explode_catalog_entries(get_catalog_documents(catalog_responses))
    )
    return validated_df.select(
        "seq",
        "entry",
        "kind",
        "id",
        "verdict",
        long_tag_count_or_zero.alias("long_tags"),
    )


def item_version_changes(catalog_responses: DataFrame) -> DataFrame:
    """Return the items added, removed or changed in each listed catalog version since the previous available one."""
    documents = last_per(
        get_catalog_documents(catalog_responses, ["items"]),
        ["catalog_version"],
        ["seq"],
    )
    version_order_df = (
        get_listed_versions(catalog_responses)
        .groupBy("catalog_version")
        .agg(F.min("place").alias("place"))
    )
    newest_first = Window.partitionBy("kind").orderBy("place")
    versions_df = documents.join(version_order_df, "catalog_version").withColumns(
        {
            "newer": lag("catalog_version").over(newest_first),
            "older": lead("catalog_version").over(newest_first),
        }
    )
    # Emit each entry twice: as the new state in its own version's diff, and as the old state in the next version's.
    diff_sides = expr(
        "stack(2, catalog_version, older, true, newer, catalog_version, false)"
    )
    state = struct(
        "name",
        "gold_cost",
        "item_depth",
        sort_array(array_distinct("tags")).alias("tags"),
    )
    old = col("old")
    new = col("new")
    is_new = col("is_new")
    return (
        explode_catalog_entries(versions_df)
        .filter("id IS NOT NULL")
        .select(
            col("id").alias("itemid"),
            state.alias("state"),
            diff_sides.alias("version", "previous_version", "is_new"),
        )
        .dropna(subset=["version", "previous_version"])
        .groupBy(col("version").alias("catalog_version"), "itemid", "previous_version")
        .agg(
            F.max(when(~is_new, col("state"))).alias("old"),
            F.max(when(is_new, col("state"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change_kind",
            first_matching_label(
                {"added": old.isNull(), "removed": new.isNull()}, otherwise="changed"
            ),
        )
        .withColumns({"old_cost": old["gold_cost"], "new_cost": new["gold_cost"]})
        .drop("old", "new")
    )


def document_key_drift(responses: DataFrame) -> DataFrame:
    """Count the occurrences and nulls of each participant JSON key per patch, and flag the keys that loads read.

    Malformed documents are included because they are the first sign that a key was renamed or dropped.
    """
    body = col("body")
    info_schema = strict.variant_object_schema(
        ["gameVersion"], participants=strict.ANY_ARRAY
    )
    decoded_info = from_json(
        body, "info struct<gameVersion string, participants array<string>>"
    )["info"]
    version = when(strict.is_text(col("shape.gameVersion")), col("info.gameVersion"))
    participant_maps = zip_with(
        "shape.participants",
        "info.participants",
        lambda obj, json_text: when(
            obj.isNotNull(), from_json(json_text, "map<string, string>")
        ),
    )
    # Each object also emits a sentinel row with a null key, used to count the objects per patch.
    entries_with_sentinel = array_append(map_entries("entry"), lit(None))
    return (
        filter_successful_responses(responses, "match")
        .select(
            strict.at(strict.prepare_json(body), "$.info", info_schema).alias("shape"),
            decoded_info.alias("info"),
        )
        .withColumn("patch", prevent_pushdown(struct(*parse_patch(version))))
        .select("patch.*", explode(participant_maps).alias("entry"))
        .select(
            "major", "minor", inline(entries_with_sentinel).alias("key_name", "value")
        )
        .groupBy("major", "minor", "key_name")
        .agg(
            count("*").alias("present"),
            count_if(col("value").isNull()).alias("null_values"),
        )
        .withColumn(
            "entries", F.max("present").over(Window.partitionBy("major", "minor"))
        )
        .filter("key_name IS NOT NULL")
        .withColumn(
            "is_read", col("key_name").isin(strict.field_keys(PARTICIPANT_FIELDS))
        )
        .select(
            "major", "minor", "key_name", "entries", "present", "null_values", "is_read"
        )
    )
