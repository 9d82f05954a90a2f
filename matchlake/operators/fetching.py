"""Build the requests for the fetcher to send, as distinct rows of ``kind`` and ``path``.

``pending_requests`` covers data that has never been fetched, and ``due_requests`` covers data that needs
periodic refreshing. A fetcher sends both sets, logs the responses and repeats until no requests are due.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit

from matchlake.functions import requests
from matchlake.operators import frontier
from matchlake.operators.merge import union_all
from matchlake.sources.catalogs import get_catalog_documents, get_current_version
from matchlake.sources.documents import account_documents, listing_documents
from matchlake.sources.scratch import materialize


def _build_requests(
    df: DataFrame, kind: str, path_template: str, *path_args: Column | str
) -> DataFrame:
    return df.select(
        lit(kind).alias("kind"), format_string(path_template, *path_args).alias("path")
    )


def _build_first_page_requests(
    players: DataFrame, listings: DataFrame, kind: str
) -> DataFrame:
    """Build recent-match requests for players who have no first page in ``listings``."""
    unlisted_players = players.join(
        listings.filter("page_start = 0").select("puuid").distinct(),
        "puuid",
        "left_anti",
    )
    return _build_requests(
        unlisted_players,
        kind,
        requests.LISTING_PATH,
        "puuid",
        lit(0),
        lit(frontier.RECENT_PAGE_SIZE),
    )


def pending_requests(
    responses: DataFrame,
    catalog_responses: DataFrame,
    roster: DataFrame,
    players: DataFrame,
    participants: DataFrame,
    today: datetime.date,
) -> DataFrame:
    """Return requests for the current catalogs and for data that has no valid response yet.

    The latter covers roster accounts, stale players' listings and unseen matches.
    """
    version = materialize(get_current_version(catalog_responses))
    listings = materialize(listing_documents(responses))
    accounts = frontier.resolve_accounts(roster, account_documents(responses))
    unresolved_accounts = (
        accounts.filter("puuid IS NULL").select("path_key").dropna().distinct()
    )
    listed_matches = (
        frontier.explode_listings(listings).select("puuid", "matchid").distinct()
    )
    unseen_ids = materialize(
        frontier.filter_unseen(listed_matches, participants)
        .select("matchid")
        .distinct()
    )
    unfetched_ids = unseen_ids.join(
        frontier.get_fetched_match_ids(responses, unseen_ids), "matchid", "left_anti"
    )
    return union_all(
        [
            _build_requests(
                version, "champions", requests.CHAMPIONS_PATH, "catalog_version"
            ),
            _build_requests(version, "items", requests.ITEMS_PATH, "catalog_version"),
            _build_requests(
                unresolved_accounts, "account", requests.ACCOUNT_PATH, "path_key"
            ),
            _build_first_page_requests(
                frontier.filter_stale_players(players, today), listings, "listing"
            ),
            _build_requests(unfetched_ids, "match", requests.MATCH_PATH, "matchid"),
        ]
    )


def _filter_by_received_date(responses: DataFrame, day: datetime.date) -> DataFrame:
    """Keep the responses received on ``day``, using a range predicate so the scan can skip older log files."""
    start, end = (
        lit(str(day + datetime.timedelta(offset))).cast("timestamp_ntz")
        for offset in (0, 1)
    )
    return responses.filter((col("received_at") >= start) & (col("received_at") < end))


def _get_next_history_pages(
    roster_players: DataFrame, listings: DataFrame, participants: DataFrame
) -> DataFrame:
    """Return each player's first ``page`` with no known unseen matches.

    If that page has already been fetched, the player's backfill is complete and no row is returned.
    """
    pages = frontier.get_latest_history_pages(
        frontier.filter_by_players(listings, roster_players)
    )
    unseen = frontier.filter_unseen(
        frontier.explode_listings(pages),
        frontier.get_stored_matches(participants, roster_players),
    )
    stop_pages = frontier.find_stop_pages(
        materialize(unseen.select("puuid", "page").distinct())
    )
    next_pages = roster_players.join(stop_pages, "puuid", "left").selectExpr(
        "puuid", "coalesce(stop, 0) AS page"
    )
    return next_pages.join(pages, ["puuid", "page"], "left_anti")


def due_requests(
    responses: DataFrame,
    catalog_responses: DataFrame,
    accounts: DataFrame,
    players: DataFrame,
    participants: DataFrame,
    today: datetime.date,
) -> DataFrame:
    """Return the recurring requests that have no valid response from today.

    These are the ``versions`` and ``queues`` lists, the next ``history`` page of each of the roster's resolved
    ``accounts``, and the ``recent`` matches of all other stale players.
    """
    listings = materialize(
        listing_documents(_filter_by_received_date(responses, today))
    )
    roster_players = accounts.select("puuid").dropna().distinct()
    single_row_df = responses.sparkSession.range(1, numPartitions=1)
    list_requests = union_all(
        _build_requests(single_row_df, kind, path)
        for kind, path in requests.LIST_PATHS.items()
    )
    fetched_lists = get_catalog_documents(
        _filter_by_received_date(catalog_responses, today), list(requests.LIST_PATHS)
    )
    next_pages = _get_next_history_pages(roster_players, listings, participants)
    page_size = lit(frontier.HISTORY_PAGE_SIZE)
    other_stale_players = frontier.filter_stale_players(players, today).join(
        roster_players, "puuid", "left_anti"
    )
    return union_all(
        [
            list_requests.join(fetched_lists, "kind", "left_anti"),
            _build_requests(
                next_pages,
                "history",
                requests.LISTING_PATH,
                "puuid",
                col("page").cast("bigint") * page_size,
                page_size,
            ),
            _build_first_page_requests(other_stale_players, listings, "recent"),
        ]
    )
