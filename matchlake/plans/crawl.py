"""Load matches by player: a full backfill for the roster, and an incremental refresh for stale players.

Each step processes all of its players as one batch, using joins against the same table state. A step only stages its
changed rows in ``StagedTables``, so each table is written once at the end of a run, regardless of the number of steps.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from matchlake.operators import frontier
from matchlake.operators.joins import bloom_prefilter
from matchlake.operators.merge import union_all
from matchlake.plans.matches import compute_match_changes
from matchlake.plans.quarantine import set_aside
from matchlake.schemas import API_RESPONSES, PARTICIPANTS, PLAYERS, REFRESH_LOG
from matchlake.sources.changes import Changes, StagedTables
from matchlake.sources.documents import (
    account_documents,
    find_malformed_accounts,
    validate_listings,
    validate_match_responses,
)
from matchlake.sources.scratch import materialize
from matchlake.sources.tables import Tables
from matchlake.sources.warehouse import Warehouse

UNRESOLVED_ROSTER = "unresolved_roster"


def _parse_player_listings(
    players: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse the players' listings once, and return the valid ones and the malformed ones to quarantine."""
    validated = materialize(
        validate_listings(frontier.filter_by_players(responses, players))
    )
    is_valid = col("matchids").isNotNull()
    return validated.filter(is_valid).drop("body"), set_aside(
        validated.filter(~is_valid), API_RESPONSES, "malformed"
    )


def _prefilter_stored_matches(
    listings: DataFrame, tables: Tables, players: DataFrame
) -> DataFrame:
    """Return the players' stored matches that appear in their listings, plus some Bloom filter false positives."""
    prefiltered = bloom_prefilter(
        tables[PARTICIPANTS], frontier.explode_listings(listings), ["puuid", "matchid"]
    )
    return frontier.get_stored_matches(prefiltered, players)


def _load_requested_matches(
    staged: StagedTables,
    responses: DataFrame,
    requested: DataFrame,
    rejects: list[DataFrame],
) -> Changes:
    validated = validate_match_responses(
        frontier.filter_responses_by_match_id(responses, requested)
    )
    changes = compute_match_changes(staged, validated, other_rejects=rejects)
    staged.apply(changes)
    return changes


@dataclass(frozen=True)
class BackfillPlan:
    """The roster's resolved ``accounts``, the matches to load (``wanted``), and the malformed lookups (``rejects``)."""

    accounts: DataFrame
    wanted: DataFrame
    rejects: list[DataFrame]


def plan_backfill(
    tables: Tables, responses: DataFrame, roster: DataFrame, stop_early: bool = True
) -> BackfillPlan:
    """Find the roster's unseen matches. ``stop_early=False`` also includes those after a fully loaded page."""
    accounts = materialize(
        frontier.resolve_accounts(roster, account_documents(responses))
    )
    listings, malformed = _parse_player_listings(accounts, responses)
    unseen = frontier.find_unseen_history_matches(
        listings, _prefilter_stored_matches(listings, tables, accounts)
    )
    requested = unseen.filter("selected") if stop_early else unseen
    return BackfillPlan(
        accounts,
        requested,
        [
            malformed,
            set_aside(find_malformed_accounts(responses), API_RESPONSES, "malformed"),
        ],
    )


def load_backfill(
    staged: StagedTables, responses: DataFrame, plan: BackfillPlan, today: datetime.date
) -> None:
    """Load the planned matches and mark the roster's players as tracked.

    Roster players who were already stored are marked as processed today. Those inserted by this load keep a null
    ``last_date_processed``, like any new player. Unresolved entries go to the ``unresolved_roster`` table.
    """
    existing_players = frontier.filter_by_players(staged[PLAYERS], plan.accounts)
    _load_requested_matches(staged, responses, plan.wanted, plan.rejects)
    tracked = frontier.filter_by_players(staged[PLAYERS], plan.accounts).withColumn(
        "track_history", lit(True)
    )
    staged.apply(
        Changes(
            replace={
                UNRESOLVED_ROSTER: plan.accounts.filter("puuid IS NULL").drop("puuid")
            },
            update={PLAYERS: frontier.mark_processed(tracked, existing_players, today)},
        )
    )
    staged.settle()


def backfill_roster(
    warehouse: Warehouse,
    responses: DataFrame,
    roster: DataFrame,
    today: datetime.date,
    stop_early: bool = True,
) -> None:
    """Plan, load and publish a backfill. The player updates are published atomically with the matches."""
    staged = StagedTables(warehouse)
    load_backfill(
        staged,
        responses,
        plan_backfill(warehouse, responses, roster, stop_early),
        today,
    )
    warehouse.publish("backfill_roster", staged.changes)


def _load_wave(
    staged: StagedTables,
    responses: DataFrame,
    players: DataFrame,
    today: datetime.date,
    wave: int,
) -> DataFrame:
    """Load the players' recent matches and append to the refresh log. Returns the newly inserted players."""
    listings, malformed = _parse_player_listings(players, responses)
    unseen = materialize(
        frontier.find_unseen_recent_matches(
            listings, _prefilter_stored_matches(listings, staged, players)
        )
    )
    changes = _load_requested_matches(staged, responses, unseen, [malformed])
    log_entries = (
        players.join(
            unseen.groupBy("puuid").agg(count("*").alias("unseen")), "puuid", "left"
        )
        .fillna({"unseen": 0})
        .withColumns({"run_day": lit(today), "wave": lit(wave)})
    )
    staged.apply(Changes(append={REFRESH_LOG: log_entries}))
    staged.settle()
    return changes.append[PLAYERS]


def _get_refresh_log(tables: Tables, day: datetime.date) -> DataFrame:
    return tables[REFRESH_LOG].filter(col("run_day") == lit(day))


def load_stale_players(
    staged: StagedTables,
    responses: DataFrame,
    today: datetime.date,
    budget: int | None = frontier.PLAYERS_PER_RUN,
) -> None:
    """Load the recent matches of up to ``budget`` stale players per day, tracking usage in the refresh log.

    Newly discovered players are stored with a null ``last_date_processed``, which gives them the highest priority.
    The load therefore repeats in waves until the budget is exhausted or no stale players remain.
    """
    budget_used, wave = (
        _get_refresh_log(staged, today)
        .agg(count("*"), coalesce(F.max("wave"), lit(0)))
        .first()
    )
    candidates, batches = staged[PLAYERS], []
    while budget is None or budget_used < budget:
        if budget is None:
            batch = frontier.filter_stale_players(candidates, today)
        else:
            batch = frontier.select_players_to_refresh(
                candidates, today, budget - budget_used
            )
        batch = materialize(batch.select("puuid"))
        batch_size = batch.count()
        if batch_size == 0:
            break
        budget_used = budget_used + batch_size
        wave = wave + 1
        batches.append(batch)
        # If budget remains, this wave covered every stale player, so only the players it inserts can be next.
        candidates = _load_wave(staged, responses, batch, today, wave)
    if batches:
        refreshed = frontier.filter_by_players(staged[PLAYERS], union_all(batches))
        staged.apply(
            Changes(
                update={
                    PLAYERS: refreshed.withColumn("last_date_processed", lit(today))
                }
            )
        )
        staged.settle()


def refresh_stale_players(
    warehouse: Warehouse,
    responses: DataFrame,
    today: datetime.date,
    budget: int | None = frontier.PLAYERS_PER_RUN,
) -> DataFrame:
    """Run ``load_stale_players``, publish its changes and return the day's refresh log entries."""
    staged = StagedTables(warehouse)
    load_stale_players(staged, responses, today, budget)
    warehouse.publish("refresh_stale_players", staged.changes)
    return _get_refresh_log(warehouse, today)


def expand_frontier(
    warehouse: Warehouse, responses: DataFrame, today: datetime.date
) -> DataFrame:
    """Crawl without a budget: refresh all stale players, then those discovered in their matches, until none remain."""
    return refresh_stale_players(warehouse, responses, today, budget=None)
