"""The crawl frontier: which players are due for a refresh, and which of their listed matches are not stored yet."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    max_by,
    posexplode_outer,
)

from matchlake.functions import requests
from matchlake.functions.times import floor_div
from matchlake.operators.joins import attach, flag_key_exists, restrict, bloom_prefilter
from matchlake.operators.merge import last_per, update_by_keys
from matchlake.operators.ordered import Ordering, count_before
from matchlake.sources.documents import listing_documents, match_documents
from matchlake.sources.scratch import materialize

STALE_AFTER_DAYS = 10
PLAYERS_PER_RUN = 50
RECENT_PAGE_SIZE = 20
HISTORY_PAGE_SIZE = 100

# Nulls sort first, so players who were never refreshed have the highest priority.
REFRESH_ORDER = ("last_date_processed", "puuid")


def filter_stale_players(
    players: DataFrame, today: datetime.date, after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Keep players who were never refreshed, or were last refreshed more than ``after_days`` calendar days ago."""
    last_processed = col("last_date_processed")
    return players.filter(
        last_processed.isNull() | (last_processed < date_sub(lit(today), after_days))
    )


def select_players_to_refresh(
    players: DataFrame, today: datetime.date, limit: int = PLAYERS_PER_RUN
) -> DataFrame:
    """Return the first ``limit`` stale players in refresh order."""
    return filter_stale_players(players, today).orderBy(*REFRESH_ORDER).limit(limit)


def stale_player_queue(
    players: DataFrame, today: datetime.date, players_per_run: int = PLAYERS_PER_RUN
) -> DataFrame:
    """Return all stale players with their queue position and the number of the run that will refresh them."""
    ordering = Ordering(keys=[], order=REFRESH_ORDER)
    stale_players = ordering.slice(
        filter_stale_players(players, today).select(*REFRESH_ORDER)
    )
    return ordering.look_back(stale_players, ahead=count_before()).select(
        "puuid",
        datediff(lit(today), "last_date_processed").alias("days_stale"),
        (col("ahead") + 1).alias("queue_position"),
        (floor_div(col("ahead"), players_per_run) + 1).alias("run_no"),
    )


def mark_processed(
    players: DataFrame, refreshed_players: DataFrame, today: datetime.date
) -> DataFrame:
    """Set ``last_date_processed`` to ``today`` for the refreshed players, which removes them from the queue."""
    return update_by_keys(
        players, refreshed_players, "puuid", last_date_processed=today
    )


def mark_tracked(players: DataFrame, tracked_players: DataFrame) -> DataFrame:
    return update_by_keys(players, tracked_players, "puuid", track_history=True)


def resolve_accounts(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each distinct roster entry with its ``path_key`` and the ``puuid`` from the latest response, if any.

    Names must match exactly, except that a ``#`` in the roster's tagline is ignored.
    """
    gamename = col("gamename")
    tagline = col("tagline")
    latest_accounts = accounts.groupBy(gamename, tagline.alias("asked_tagline")).agg(
        max_by("puuid", "seq").alias("puuid")
    )
    return (
        roster.distinct()
        .withColumn("asked_tagline", requests.clean_tagline(tagline))
        .join(latest_accounts, ["gamename", "asked_tagline"], "left")
        .select(
            gamename,
            tagline,
            requests.account_path_key(gamename, tagline).alias("path_key"),
            "puuid",
        )
    )


def filter_by_players(df: DataFrame, players: DataFrame) -> DataFrame:
    return restrict(df, players, ["puuid"])


def filter_responses_by_match_id(
    responses: DataFrame, match_ids: DataFrame
) -> DataFrame:
    """Keep the responses whose requested ``matchid`` is in ``match_ids``.

    A Bloom filter drops most other response bodies before the shuffle.
    """
    distinct_ids = match_ids.select("matchid").dropna().distinct()
    return restrict(
        bloom_prefilter(responses, distinct_ids, ["matchid"]), distinct_ids, ["matchid"]
    )


def get_fetched_match_ids(responses: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Return the ids in ``match_ids`` whose request returned a valid document. Other responses are not parsed."""
    return (
        match_documents(filter_responses_by_match_id(responses, match_ids))
        .select(col("requested").alias("matchid"))
        .distinct()
    )


def get_stored_matches(participants: DataFrame, players: DataFrame) -> DataFrame:
    """Return the distinct (``puuid``, ``matchid``) pairs stored for the given players."""
    return (
        filter_by_players(participants, players)
        .select("puuid", "matchid")
        .dropna()
        .distinct()
    )


def explode_listings(listings: DataFrame) -> DataFrame:
    """Return one row per non-null listed match id. ``pos`` is its position in the player's history, newest first."""
    return (
        listings.select("*", posexplode_outer("matchids").alias("index", "matchid"))
        .filter("matchid IS NOT NULL")
        .withColumn("pos", col("page_start").cast("bigint") + col("index"))
        .drop("matchids", "index")
    )


def filter_unseen(listed_matches: DataFrame, participants: DataFrame) -> DataFrame:
    """Keep the listed matches that have no stored participant row for the listing's player."""
    return listed_matches.join(
        participants.select("puuid", "matchid").distinct(),
        ["puuid", "matchid"],
        "left_anti",
    )


def unseen_matches(
    listings: DataFrame, participants: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each unseen player-match pair from the latest version of each page, with its lowest position."""
    latest_pages = last_per(listings, ["puuid", "page_start", "page_size"], ["seq"])
    listed_matches = (
        explode_listings(latest_pages)
        .groupBy("puuid", "matchid")
        .agg(F.min("pos").alias("pos"))
    )
    return flag_key_exists(
        filter_unseen(listed_matches, participants),
        matches,
        ["matchid"],
        "match_stored",
    )


def find_unseen_recent_matches(
    listings: DataFrame, stored_matches: DataFrame, page_size: int = RECENT_PAGE_SIZE
) -> DataFrame:
    """Return the unseen matches among each listed player's ``page_size`` most recent.

    The limit is applied before stored matches are removed, so older matches never take their place.
    """
    recent = explode_listings(
        last_per(listings.filter("page_start = 0"), ["puuid"], ["seq"])
    ).filter(col("pos") < page_size)
    return filter_unseen(
        recent.groupBy("puuid", "matchid").agg(F.min("pos").cast("int").alias("pos")),
        stored_matches,
    )


def find_recent_matches_to_fetch(
    players: DataFrame,
    responses: DataFrame,
    participants: DataFrame,
    page_size: int = RECENT_PAGE_SIZE,
) -> DataFrame:
    """Run ``find_unseen_recent_matches`` for the given players, parsing only their first pages."""
    first_pages = listing_documents(
        filter_by_players(responses.filter("page_start = 0"), players)
    )
    return find_unseen_recent_matches(
        first_pages, get_stored_matches(participants, players), page_size
    )


def find_up_to_date_players(
    players: DataFrame, responses: DataFrame, participants: DataFrame
) -> DataFrame:
    """Return the ids of players who have a valid recent page with no unseen matches."""
    listed_players = (
        listing_documents(
            filter_by_players(responses.filter("page_start = 0"), players)
        )
        .select("puuid")
        .distinct()
    )
    return listed_players.join(
        find_recent_matches_to_fetch(players, responses, participants),
        "puuid",
        "left_anti",
    )


def recent_fetch_plan(
    players: DataFrame,
    responses: DataFrame,
    participants: DataFrame,
    today: datetime.date,
) -> DataFrame:
    """Build a fetch plan with one row per recent match that stale players are missing.

    Each row has the number of players missing the match, its lowest listing position and whether it has been fetched.
    """
    unseen = find_recent_matches_to_fetch(
        filter_stale_players(players, today), responses, participants
    )
    plan = materialize(
        unseen.groupBy("matchid").agg(
            count("*").alias("wanted_by"), F.min("pos").alias("best_pos")
        )
    )
    return flag_key_exists(
        plan, get_fetched_match_ids(responses, plan), ["matchid"], "landed"
    )


def get_latest_history_pages(
    listings: DataFrame, page_size: int = HISTORY_PAGE_SIZE
) -> DataFrame:
    """Return the latest version of each player's history pages, with a zero-based ``page`` number."""
    page_start = col("page_start")
    history_pages = listings.filter(
        (col("page_size") == page_size)
        & (page_start >= 0)
        & (page_start % page_size == 0)
    )
    return last_per(
        history_pages.withColumn("page", floor_div(page_start, page_size).cast("int")),
        ["puuid", "page"],
        ["seq"],
    )


def find_stop_pages(unseen_matches: DataFrame) -> DataFrame:
    """For each player in ``unseen_matches``, return the first ``page`` with no unseen matches as ``stop``."""
    # The stop page is either page 0 or directly follows a page with unseen matches.
    pages_with_unseen = unseen_matches.select("puuid", "page").distinct()
    return (
        pages_with_unseen.select(
            "puuid", explode(array(lit(0), col("page") + 1)).alias("page")
        )
        .subtract(pages_with_unseen)
        .groupBy("puuid")
        .agg(F.min("page").alias("stop"))
    )


def find_unseen_history_matches(
    listings: DataFrame, stored_matches: DataFrame, page_size: int = HISTORY_PAGE_SIZE
) -> DataFrame:
    """Return the unseen matches on the listed players' history pages, each with the first ``page`` that lists it.

    A backfill stops at a player's first page that is missing or has no unseen matches. Matches before
    that page are ``selected``; the rest are gaps left by stopping early.
    """
    listed_matches = explode_listings(get_latest_history_pages(listings, page_size))
    unseen = materialize(
        filter_unseen(listed_matches, stored_matches).select("puuid", "matchid", "page")
    )
    first_occurrences = unseen.groupBy("puuid", "matchid").agg(
        F.min("page").alias("page")
    )
    with_stop_page = attach(first_occurrences, find_stop_pages(unseen), ["puuid"])
    return with_stop_page.selectExpr(
        "puuid", "matchid", "page", "page < stop AS selected"
    )


def find_backfill_matches(
    players: DataFrame,
    responses: DataFrame,
    participants: DataFrame,
    page_size: int = HISTORY_PAGE_SIZE,
) -> DataFrame:
    """Run ``find_unseen_history_matches`` for the given players, parsing only their history pages."""
    listings = listing_documents(
        filter_by_players(responses.filter(col("page_size") == page_size), players)
    )
    return find_unseen_history_matches(
        listings, get_stored_matches(participants, players), page_size
    )
