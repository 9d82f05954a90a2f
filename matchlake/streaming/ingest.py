"""Incremental ingestion of matches from a stream of API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matchlake.operators.joins import attach, bloom_prefilter
from matchlake.operators.merge import find_existing_keys
from matchlake.plans.matches import compute_match_changes
from matchlake.schemas import PARTICIPANT_ITEMS, PARTICIPANTS, Field, Table
from matchlake.sources.changes import Changes
from matchlake.sources.documents import filter_accepted, validate_match_responses
from matchlake.sources.scratch import materialize
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.journal import process_available_increments

# Matches whose first valid document has been processed, even if all of its rows were rejected.
STREAMED_MATCHES = Table("streamed_matches", (Field("matchid", "string"),))
# Audit log of the stream's inserts: a participant with its source response, or a count of item rows.
STREAMED_ROWS = Table(
    "streamed_rows",
    (
        Field("participantid", "string"),
        Field("seq", "bigint"),
        Field("item_rows", "bigint"),
    ),
)


def incremental_ingest(warehouse: Warehouse, responses: DataFrame) -> None:
    """Load the first valid document of each match that has no participants yet, from a stream of responses.

    Old matches and late responses are never dropped. Documents are treated as if loaded one at a time,
    so the inserted rows do not depend on micro-batch boundaries, stops or restarts. Each micro-batch is
    published separately.
    """

    def get_processed_ids() -> DataFrame:
        return (
            warehouse[PARTICIPANTS]
            .select("matchid")
            .unionByName(warehouse[STREAMED_MATCHES])
        )

    def merge_batch(batch: DataFrame) -> Changes:
        pending = attach(
            batch,
            materialize(find_existing_keys(batch, get_processed_ids(), ["matchid"])),
            ["matchid"],
            "left_anti",
        )
        changes = compute_match_changes(warehouse, pending, one_by_one=True)
        participants = changes.append[PARTICIPANTS].select(
            "participantid", "seq", lit(0).alias("item_rows")
        )
        items = changes.append[PARTICIPANT_ITEMS].select(
            "participantid", lit(1).alias("item_rows")
        )
        changes.append[STREAMED_ROWS] = _aggregate_by_participant(
            participants.unionByName(items, allowMissingColumns=True)
        )
        changes.append[STREAMED_MATCHES] = (
            filter_accepted(pending).select("matchid").distinct()
        )
        return changes

    # Matches processed before this run never reach the journal; merge_batch drops those processed since.
    increments = validate_match_responses(responses).join(
        materialize(get_processed_ids().distinct()), "matchid", "left_anti"
    )
    process_available_increments(
        warehouse, "incremental_ingest", increments, merge_batch, in_turn=True
    )


def _aggregate_by_participant(df: DataFrame) -> DataFrame:
    return df.groupBy("participantid").agg(
        F.max("seq").alias("seq"), F.sum("item_rows").alias("item_rows")
    )


def get_streamed_participants(warehouse: Warehouse) -> DataFrame:
    """Return the participants the stream inserted, with their response's ``seq`` and their new ``item_rows``."""
    inserted = _aggregate_by_participant(warehouse[STREAMED_ROWS]).filter(
        "seq IS NOT NULL"
    )
    candidates = bloom_prefilter(
        warehouse[PARTICIPANTS], warehouse[STREAMED_ROWS], PARTICIPANTS.key
    )
    return candidates.drop("queueid").join(inserted, "participantid")
