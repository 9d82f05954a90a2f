"""Entry points that expose the landed responses as the flattened rows staged during a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from matchlake.operators import flatten, frontier, merge
from matchlake.queries.support import Source, open_tables
from matchlake.schemas import API_RESPONSES, MATCHES, PARTICIPANTS, PLAYERS
from matchlake.sources.documents import (
    account_documents,
    listing_documents,
    match_documents,
)
from matchlake.sources.scratch import materialize


def _read_match_documents(spark: SparkSession, data_dir: Source) -> DataFrame:
    return match_documents(open_tables(spark, data_dir).responses())


def scan_documents(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List every valid account, listing and match document with its entry count."""
    responses = open_tables(spark, data_dir).responses()
    document_types = {
        "account": (account_documents, lit(1)),
        "listing": (listing_documents, array_size("matchids")),
        "match": (match_documents, array_size("participants")),
    }
    return merge.union_all(
        parse(responses).select(
            "seq", lit(doc_type).alias("kind"), entry_count.alias("entries")
        )
        for doc_type, (parse, entry_count) in document_types.items()
    )


def scan_match_listings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Explode valid listings into one row per match id, with its position in the player's history."""
    listings = listing_documents(open_tables(spark, data_dir)[API_RESPONSES])
    return frontier.explode_listings(listings).select("seq", "puuid", "pos", "matchid")


def normalize_matches(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Normalize each valid match document into a match row."""
    return flatten.build_match_rows(_read_match_documents(spark, data_dir))


def extract_players(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Extract a player row from each participant entry."""
    return flatten.build_player_rows(_read_match_documents(spark, data_dir))


def flatten_participants(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Flatten each participant entry into a participant row."""
    return flatten.build_participant_rows(_read_match_documents(spark, data_dir)).drop(
        "queueid"
    )


def unpivot_item_slots(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Unpivot each participant entry into seven item slot rows, including empty slots."""
    return flatten.explode_item_slots(_read_match_documents(spark, data_dir)).drop(
        "matchid"
    )


def filter_item_slots(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the slots loaded as item rows, excluding empty slots and the special game mode."""
    return flatten.item_rows(_read_match_documents(spark, data_dir)).drop("matchid")


def dedupe_players(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Deduplicate players, keeping the latest row by arrival order."""
    return merge.last_per(
        extract_players(spark, data_dir), PLAYERS.key, flatten.ARRIVAL_ORDER
    )


def dedupe_participants(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Deduplicate participants, keeping the latest row by arrival order."""
    return merge.last_per(
        flatten_participants(spark, data_dir), PARTICIPANTS.key, flatten.ARRIVAL_ORDER
    )


def _get_latest_match_rows(spark: SparkSession, data_dir: Source) -> DataFrame:
    return merge.last_per(normalize_matches(spark, data_dir), MATCHES.key, ["seq"])


def new_rows(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the landed matches that a load would insert."""
    existing = open_tables(spark, data_dir)[MATCHES]
    return merge.find_new_rows(
        materialize(_get_latest_match_rows(spark, data_dir)),
        existing,
        MATCHES.key,
        unique=True,
    )


def changed_rows(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the landed matches that a load would apply as updates to existing rows."""
    return merge.find_changed_rows(
        _get_latest_match_rows(spark, data_dir),
        open_tables(spark, data_dir)[MATCHES],
        MATCHES,
    )
