"""Entry points that determine which players and matches to fetch next."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import fetching, frontier
from matchlake.operators.joins import flag_key_exists
from matchlake.queries.support import AS_OF_DATE, Source, open_job, open_tables
from matchlake.schemas import (
    API_RESPONSES,
    CATALOG_RESPONSES,
    MATCHES,
    PARTICIPANTS,
    PLAYERS,
    ROSTER,
)
from matchlake.sources.changes import Changes
from matchlake.sources.documents import account_documents, listing_documents
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import TableFolder


def _resolve_roster_accounts(inputs: TableFolder) -> DataFrame:
    return materialize(
        frontier.resolve_accounts(
            inputs[ROSTER], account_documents(inputs[API_RESPONSES])
        )
    )


def resolve_accounts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Resolve the manually entered roster to player ids, and flag the players that are already stored."""
    inputs = open_tables(spark, data_dir)
    accounts = _resolve_roster_accounts(inputs)
    return flag_key_exists(
        accounts,
        frontier.filter_by_players(inputs[PLAYERS], accounts),
        ["puuid"],
        "is_stored",
    )


def mark_tracked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark the roster's stored players as tracked without loading their history; return all players."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    players = frontier.mark_tracked(
        warehouse[PLAYERS], _resolve_roster_accounts(inputs)
    )
    warehouse.publish("mark_tracked", Changes(replace={PLAYERS: players}))
    return warehouse[PLAYERS]


def stamp_processed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime.date = AS_OF_DATE,
) -> DataFrame:
    """Mark stale players as processed if their recent page has landed with no new matches, to save refresh budget."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    up_to_date_players = frontier.find_up_to_date_players(
        frontier.filter_stale_players(warehouse[PLAYERS], today),
        inputs[API_RESPONSES],
        warehouse[PARTICIPANTS],
    )
    players = frontier.mark_processed(warehouse[PLAYERS], up_to_date_players, today)
    warehouse.publish("stamp_processed", Changes(replace={PLAYERS: players}))
    return warehouse[PLAYERS]


def stale_player_queue(
    spark: SparkSession, data_dir: Source, today: datetime.date = AS_OF_DATE
) -> DataFrame:
    """Rank all players who are due for a refresh, with the run that will process each one."""
    return frontier.stale_player_queue(open_tables(spark, data_dir)[PLAYERS], today)


def next_players(
    spark: SparkSession, data_dir: Source, today: datetime.date = AS_OF_DATE
) -> DataFrame:
    """List the 50 players that the next run will refresh."""
    return frontier.select_players_to_refresh(
        open_tables(spark, data_dir)[PLAYERS], today
    )


def known_matches(
    spark: SparkSession, data_dir: Source, today: datetime.date = AS_OF_DATE
) -> DataFrame:
    """List the stored matches of every stale player, which a refresh can skip."""
    inputs = open_tables(spark, data_dir)
    return frontier.get_stored_matches(
        inputs[PARTICIPANTS], frontier.filter_stale_players(inputs[PLAYERS], today)
    )


def unseen_matches(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the matches in each player's listings that are not yet stored for that player."""
    inputs = open_tables(spark, data_dir)
    return frontier.unseen_matches(
        listing_documents(inputs[API_RESPONSES]), inputs[PARTICIPANTS], inputs[MATCHES]
    )


def recent_page(
    spark: SparkSession, data_dir: Source, today: datetime.date = AS_OF_DATE
) -> DataFrame:
    """List the unseen matches among each stale player's 20 most recent."""
    inputs = open_tables(spark, data_dir)
    stale_players = frontier.filter_stale_players(inputs[PLAYERS], today)
    return frontier.find_recent_matches_to_fetch(
        stale_players, inputs[API_RESPONSES], inputs[PARTICIPANTS]
    )


def recent_fetch_plan(
    spark: SparkSession, data_dir: Source, today: datetime.date = AS_OF_DATE
) -> DataFrame:
    """Plan one fetch per distinct match on the recent pages of all stale players."""
    inputs = open_tables(spark, data_dir)
    return frontier.recent_fetch_plan(
        inputs[PLAYERS], inputs.responses(), inputs[PARTICIPANTS], today
    )


def backfill_pages(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the roster's unseen matches, and flag those that a backfill reaches before it stops paginating."""
    inputs = open_tables(spark, data_dir)
    return frontier.find_backfill_matches(
        _resolve_roster_accounts(inputs), inputs[API_RESPONSES], inputs[PARTICIPANTS]
    )


def due_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime.date = AS_OF_DATE,
) -> DataFrame:
    """Publish and return the requests due to be resent today: lists, history pages and recent matches."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    due = fetching.due_requests(
        inputs[API_RESPONSES],
        inputs[CATALOG_RESPONSES],
        _resolve_roster_accounts(inputs),
        warehouse[PLAYERS],
        warehouse[PARTICIPANTS],
        today,
    )
    warehouse.publish("due_requests", Changes(replace={"due_requests": due}))
    return warehouse.read("due_requests")


def pending_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime.date = AS_OF_DATE,
) -> DataFrame:
    """Publish and return the request paths that the fetcher should send next."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    pending = fetching.pending_requests(
        inputs.responses(),
        inputs[CATALOG_RESPONSES],
        inputs[ROSTER],
        warehouse[PLAYERS],
        warehouse[PARTICIPANTS],
        today,
    )
    warehouse.publish(
        "pending_requests", Changes(replace={"pending_requests": pending})
    )
    return warehouse.read("pending_requests")
