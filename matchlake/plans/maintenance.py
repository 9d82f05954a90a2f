"""On-demand maintenance jobs that reset, rebuild, repair and compact the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from matchlake.functions.ids import parse_queue_id
from matchlake.functions.logic import first_matching_label
from matchlake.operators.joins import flag_key_exists, restrict
from matchlake.operators.merge import union_all
from matchlake.plans.catalogs import refresh_catalogs
from matchlake.plans.matches import ingest_matches, compute_match_changes
from matchlake.schemas import (
    MATCHES,
    PARTICIPANT_ITEMS,
    PARTICIPANTS,
    QUEUES,
    STORED_TABLES,
)
from matchlake.sources.changes import Changes
from matchlake.sources.documents import validate_match_responses
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import Tables, empty_table
from matchlake.sources.warehouse import Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Reset the nine stored tables to empty. Their previous data files stay on disk."""
    empty_tables = {
        table: empty_table(warehouse.spark, table) for table in STORED_TABLES
    }
    warehouse.publish("create_tables", Changes(replace=empty_tables))


def rebuild_tables(
    warehouse: Warehouse, responses: DataFrame, catalog_responses: DataFrame
) -> None:
    """Rebuild the nine tables from scratch using only the response logs."""
    create_tables(warehouse)
    refresh_catalogs(warehouse, catalog_responses)
    ingest_matches(warehouse, responses)


def compact_tables(warehouse: Warehouse) -> None:
    """Compact the two tables that gain a partition per load into a single partition each."""
    snapshots = {table: warehouse[table] for table in (PARTICIPANTS, PARTICIPANT_ITEMS)}
    warehouse.publish("compact_tables", Changes(replace=snapshots))


def incomplete_matches(tables: Tables) -> DataFrame:
    """Return stored matches that have no participants, or have champions but no items, with the reason in ``problem``."""
    participants_with_items = (
        tables[PARTICIPANT_ITEMS]
        .select("participantid", lit(True).alias("has_items"))
        .distinct()
    )
    match_counts = (
        tables[PARTICIPANTS]
        .join(participants_with_items, "participantid", "left")
        .groupBy("matchid")
        .agg(
            count("championid").alias("with_champion"),
            count("has_items").alias("with_items"),
        )
    )
    checks = {
        "no_participants": col("with_champion").isNull(),
        "no_items": (col("with_champion") > 0) & (col("with_items") == 0),
    }
    validated = (
        tables[MATCHES]
        .join(match_counts, "matchid", "left")
        .select("matchid", first_matching_label(checks).alias("problem"))
    )
    return validated.filter("problem IS NOT NULL")


def repair_partial_loads(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Reload incomplete matches from their latest valid documents, and return the number of rows added per match.

    A player whose name is too long is not rejected if another entry has a valid name for them. Otherwise a second
    repair, with fewer matches in its batch, could accept a player that the first had rejected.
    """
    incomplete = materialize(incomplete_matches(warehouse))
    documents = materialize(
        restrict(validate_match_responses(responses), incomplete, ["matchid"])
    )
    changes = compute_match_changes(warehouse, documents, prefer_fitting_names=True)
    warehouse.publish("repair_partial_loads", changes)

    records_by_type = {
        "document": documents,
        "participant": changes.append[PARTICIPANTS],
        "item": changes.append[PARTICIPANT_ITEMS],
    }
    record_type = col("what")
    repair_stats = (
        union_all(
            df.select("matchid", lit(name).alias("what"))
            for name, df in records_by_type.items()
        )
        .groupBy("matchid")
        .agg(
            bool_or(record_type == "document").alias("has_document"),
            count_if(record_type == "participant").alias("participants_added"),
            count_if(record_type == "item").alias("items_added"),
        )
    )
    defaults = {"has_document": False, "participants_added": 0, "items_added": 0}
    return incomplete.join(repair_stats, "matchid", "left").fillna(defaults)


def fill_participant_queues(warehouse: Warehouse) -> DataFrame:
    """Backfill the participants' ``queueid``, which loads leave null, from their matches.

    Returns the table with each row's ``outcome``: kept, no_queue, unknown_queue or filled.
    """
    match_queues = warehouse[MATCHES].select(
        "matchid", parse_queue_id(col("queueid")).alias("queue")
    )
    known_queues = warehouse[QUEUES].select(col("queueid").alias("queue"))
    skip_conditions = {
        "kept": col("queueid").isNotNull(),
        "no_queue": col("queue").isNull(),
        "unknown_queue": ~col("is_known"),
    }
    filled = materialize(
        warehouse[PARTICIPANTS]
        .join(
            flag_key_exists(match_queues, known_queues, ["queue"], "is_known"),
            "matchid",
            "left",
        )
        .withColumn(
            "outcome", first_matching_label(skip_conditions, otherwise="filled")
        )
        .withColumn(
            "queueid",
            when(col("outcome") == "filled", col("queue")).otherwise(col("queueid")),
        )
        .select(*PARTICIPANTS.columns, "outcome")
    )
    warehouse.publish(
        "fill_participant_queues", Changes(replace={PARTICIPANTS: filled})
    )
    return filled
