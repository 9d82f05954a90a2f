"""Deduplication and merging of a batch into a table. No operator here ever deletes a stored row."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from matchlake.functions.logic import any_of, first_matching_label
from matchlake.operators.joins import attach, flag_key_exists, restrict, bloom_prefilter
from matchlake.schemas import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _select_one_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_fn
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_fn(struct(*value_cols), struct(*order)).alias("chosen")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "chosen.*")


def last_per(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. With partial aggregation, a hot key shuffles one row per task."""
    return _select_one_per_key(rows, keys, order, max_by)


def first_per(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``."""
    return _select_one_per_key(rows, keys, order, min_by)


def top_n_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Spark limits each task's rows before the shuffle."""
    ranked = rows.withColumn(
        "place", row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(col("place") <= n)


def find_existing_keys(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``batch`` that also exist in ``stored``.

    Joining a batch directly to the stored table would always shuffle the table. With the Bloom prefilter,
    the table is scanned, but only the matching rows and a few false positives are shuffled.
    """
    return restrict(
        bloom_prefilter(stored.select(*keys), batch, keys),
        batch.select(*keys).distinct(),
        keys,
    ).distinct()


def find_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``, including duplicates.

    The batch is read more than once. Set ``unique`` if neither side has duplicate keys, to skip the skew handling.
    """
    if unique:
        existing_keys = stored.select(*keys).join(batch, list(keys), "left_semi")
        return batch.join(existing_keys, list(keys), "left_anti")
    return attach(batch, find_existing_keys(batch, stored, keys), keys, "left_anti")


def insert_missing(stored: DataFrame, batch: DataFrame, table: Table) -> DataFrame:
    """Merge a batch into a small insert-only table. Returns all rows with their ``action``: kept or inserted."""
    new_rows = batch.join(stored, list(table.key), "left_anti")
    existing_rows = stored.select(*table.columns, lit("kept").alias("action"))
    return existing_rows.unionByName(
        new_rows.select(*table.columns, lit("inserted").alias("action"))
    )


def _has_changes(table: Table, stored_row: Column, null_safe: bool) -> Column:
    if null_safe:
        return stored_row.isNotNull() & any_of(
            ~col(name).eqNullSafe(stored_row[name]) for name in table.updatable
        )
    return any_of(col(name) != stored_row[name] for name in table.updatable)


def _nest_by_key(rows: DataFrame, table: Table, struct_name: str) -> DataFrame:
    return rows.select(*table.key, struct(*table.columns).alias(struct_name))


def find_changed_rows(
    batch: DataFrame, stored: DataFrame, table: Table, null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``batch`` that ``upsert`` would apply as updates."""
    joined = batch.join(_nest_by_key(stored, table, "stored"), list(table.key))
    return joined.filter(_has_changes(table, col("stored"), null_safe)).drop("stored")


def attach_stored_row(batch: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Add a ``stored`` struct column holding the stored row with the same key, or NULL if there is none."""
    return attach(
        batch,
        _nest_by_key(stored.dropna(subset=list(table.key)), table, "stored"),
        table.key,
    )


def merge_with_stored(
    joined: DataFrame, table: Table, null_safe: bool = False
) -> DataFrame:
    """Merge each incoming row with its ``stored`` struct using the ``upsert`` rules, and add the ``action``."""
    stored_row = col("stored")
    action = col("action")
    action_conditions = {
        "inserted": stored_row.isNull(),
        "updated": _has_changes(table, stored_row, null_safe),
    }

    def merge_column(name: str) -> Column:
        use_incoming = (
            action != "kept" if name in table.updatable else action == "inserted"
        )
        return when(use_incoming, col(name)).otherwise(stored_row[name]).alias(name)

    with_action = joined.withColumn(
        "action", first_matching_label(action_conditions, otherwise="kept")
    )
    return with_action.select(*map(merge_column, table.columns), action)


def upsert(
    stored: DataFrame, batch: DataFrame, table: Table, null_safe: bool = False
) -> DataFrame:
    """Upsert a batch with unique keys into a table. Returns all rows with their ``action``: kept, updated or inserted.

    A stored row is updated when an updatable column differs and both values are non-null. All of its
    updatable columns are then overwritten, including with nulls. A change only to or from null is ignored,
    unless ``null_safe`` is set.
    """
    joined = _nest_by_key(batch, table, "incoming").join(
        _nest_by_key(stored, table, "stored"), list(table.key), "full"
    )
    # A stored row with no match in the batch is merged with itself, which leaves it unchanged.
    merge_input = joined.select(
        coalesce("incoming", "stored").alias("incoming"), "stored"
    ).select("incoming.*", "stored")
    return merge_with_stored(merge_input, table, null_safe)


def update_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, **values: object
) -> DataFrame:
    """Set columns to constants in the rows whose key is in ``keys_df``. Keys with no matching row are ignored."""
    flagged = flag_key_exists(rows, keys_df, [key], "is_listed")
    updates = {
        name: when(col("is_listed"), lit(value)).otherwise(col(name))
        for name, value in values.items()
    }
    return flagged.withColumns(updates).drop("is_listed")
