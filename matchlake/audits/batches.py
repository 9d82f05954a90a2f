"""Audit a batch of valid match documents for constraint violations and changes to the stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
)

from matchlake.functions.ids import participant_key
from matchlake.functions.logic import any_of, first_matching_label
from matchlake.operators import flatten
from matchlake.operators.constraints import rejected
from matchlake.operators.joins import restrict
from matchlake.operators.merge import last_per, union_all
from matchlake.schemas import (
    MATCHES,
    PARTICIPANT_ITEMS,
    PARTICIPANTS,
    PLAYERS,
    STORED_TABLES,
    Table,
)
from matchlake.sources.documents import SPECIAL_MODE
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import Tables

# Sentinel position for document-level values, which do not belong to a participant entry.
DOCUMENT_POS = -1

FOREIGN_KEY_REFERENCES = [
    (table, column, parent)
    for table in STORED_TABLES
    for column, parent in table.foreign_keys.items()
]


def _staged_rows_by_table(documents: DataFrame) -> dict[Table, DataFrame]:
    """Flatten the documents into staged rows for the three match tables that have a primary key."""
    return {
        PLAYERS: flatten.build_player_rows(documents),
        MATCHES: flatten.build_match_rows(documents).withColumn(
            "pos", lit(DOCUMENT_POS)
        ),
        PARTICIPANTS: flatten.build_participant_rows(documents),
    }


def _identifier_columns(table: Table) -> list[Column]:
    return [lit(table.name).alias("table_name"), col(table.key[0]).alias("key_value")]


def find_duplicate_keys(documents: DataFrame, tables: Tables) -> DataFrame:
    """Find primary keys staged more than once. ``variants`` is 1 for exact duplicates and higher for conflicts."""
    return union_all(
        staged_df.groupBy(*table.columns)
        .agg(count("*").alias("copies"), F.max("seq").alias("seq"))
        .groupBy(*table.key)
        .agg(
            F.sum("copies").alias("staged_rows"),
            count("*").alias("variants"),
            F.max("seq").alias("last_seq"),
        )
        .filter("staged_rows > 1")
        .join(
            tables[table].select(*table.key, lit(True).alias("found")),
            list(table.key),
            "left",
        )
        .select(
            *_identifier_columns(table),
            "staged_rows",
            "variants",
            "last_seq",
            col("found").isNotNull().alias("is_stored"),
        )
        for table, staged_df in _staged_rows_by_table(materialize(documents)).items()
    )


def find_overlong_values(documents: DataFrame) -> DataFrame:
    """Return each value that exceeds its column's maximum length, untruncated, with its ``seq`` and ``pos``."""
    max_lengths = {**PLAYERS.widths, **MATCHES.widths, **PARTICIPANTS.widths}

    def check_lengths(pos: Column, **values: Column) -> Column:
        candidates = [
            struct(
                pos.alias("pos"),
                lit(name).alias("column_name"),
                lit(max_lengths[name]).alias("max_length"),
                length(value).alias("actual_length"),
                value.alias("full_value"),
            )
            for name, value in values.items()
        ]
        return F.filter(
            array(*candidates), lambda x: x["actual_length"] > x["max_length"]
        )

    def check_participant(participant: Column, pos: Column) -> Column:
        return check_lengths(
            pos,
            participantid=participant_key(participant["puuid"], col("matchid")),
            participant_role=when(
                ~col("game_mode").eqNullSafe(SPECIAL_MODE),
                participant["participant_role"],
            ),
            **{name: participant[name] for name in PLAYERS.widths},
        )

    header_violations = check_lengths(
        lit(DOCUMENT_POS), matchid=col("matchid"), gameversion=col("gameversion")
    )
    return documents.select(
        "seq",
        inline(
            concat(
                header_violations,
                F.flatten(transform("participants", check_participant)),
            )
        ),
    )


def union_stored_and_staged(
    documents: DataFrame, tables: Tables
) -> dict[str, DataFrame]:
    """Union each stored table with the rows staged from the latest documents, keyed by table name.

    Only staged rows have a non-null ``seq``.
    """
    latest_df = materialize(flatten.get_latest_documents(documents))
    dfs_by_table = {
        table.name: tables[table].withColumn("seq", lit(None).cast("bigint"))
        for table in STORED_TABLES
    }
    for table, staged_df in {
        **_staged_rows_by_table(latest_df),
        PARTICIPANT_ITEMS: flatten.item_rows(latest_df),
    }.items():
        dfs_by_table[table.name] = dfs_by_table[table.name].unionByName(
            staged_df.select(*table.columns, "seq")
        )
    return dfs_by_table


def find_missing_parent_keys(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key values with no parent row, and count the stored and staged rows that reference each.

    Any row counts as a parent, even an invalid one. Child rows are aggregated by value before the anti join.
    """
    return union_all(
        dfs_by_table[table.name]
        .dropna(subset=[column])
        .groupBy(column)
        .agg(
            count_if(col("seq").isNull()).alias("stored_rows"),
            count("seq").alias("staged_rows"),
        )
        .join(dfs_by_table[parent].select(column).distinct(), column, "left_anti")
        .select(
            lit(table.name).alias("child_table"),
            lit(column).alias("child_column"),
            col(column).cast("string").alias("missing_value"),
            "stored_rows",
            "staged_rows",
        )
        for table, column, parent in FOREIGN_KEY_REFERENCES
    )


def find_orphan_rows(
    dfs_by_table: Mapping[str, DataFrame], missing_keys_df: DataFrame
) -> list[DataFrame]:
    """Return the rows to quarantine because they reference a key from ``find_missing_parent_keys``.

    Tables without orphan rows are not scanned.
    """
    violated_fks = {
        tuple(key)
        for key in missing_keys_df.select("child_table", "child_column")
        .distinct()
        .take(len(FOREIGN_KEY_REFERENCES))
    }

    def select_orphans(table: Table, column: str) -> DataFrame:
        child_df = dfs_by_table[table.name]
        violations_df = missing_keys_df.filter(
            (col("child_table") == table.name) & (col("child_column") == column)
        )
        keys_df = violations_df.select(
            col("missing_value")
            .try_cast(child_df.schema[column].dataType)
            .alias(column)
        )
        return rejected(
            restrict(child_df, keys_df, [column]).withColumn(
                "reason", lit(f"unknown:{column}")
            ),
            table,
        )

    return [
        select_orphans(table, column)
        for table, column, _ in FOREIGN_KEY_REFERENCES
        if (table.name, column) in violated_fks
    ]


def _diff_staged_values(
    table: Table, staged_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    compared_columns = table.updatable or (*flatten.MASKED_IN_SPECIAL_MODE, "win")

    def classify_change(name: str) -> Column:
        old, new = col("old")[name], col(name)
        conditions = {
            "filled": old.isNull() & new.isNotNull(),
            "cleared": old.isNotNull() & new.isNull(),
            "changed": old != new,
        }
        return struct(
            lit(name).alias("column_name"),
            first_matching_label(conditions).alias("change_kind"),
        )

    is_applied = any_of(
        col("old")[name] != col(name) for name in table.updatable
    ).eqNullSafe(True)
    return (
        last_per(staged_df, table.key, flatten.ARRIVAL_ORDER)
        .join(
            stored_df.select(*table.key, struct(*compared_columns).alias("old")),
            list(table.key),
        )
        .select(
            *_identifier_columns(table),
            inline(array(*map(classify_change, compared_columns))),
            "seq",
            is_applied.alias("applied"),
        )
        .filter("change_kind IS NOT NULL")
    )


def stored_value_changes(documents: DataFrame, tables: Tables) -> DataFrame:
    """Find stored values that differ from the latest documents, and flag whether a load would update them.

    A load skips rows whose only changes are to or from NULL, and never updates a participant.
    """
    staged_dfs = _staged_rows_by_table(
        materialize(flatten.get_latest_documents(documents))
    )
    return union_all(
        _diff_staged_values(table, staged_df, tables[table])
        for table, staged_df in staged_dfs.items()
    )
