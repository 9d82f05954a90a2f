"""Elo-style ratings, updated once a month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    greatest,
    least,
    lit,
    sort_array,
    unix_date,
    when,
)

from matchlake.functions.measures import is_win
from matchlake.operators.joins import attach
from matchlake.reports.facts import with_game_month
from matchlake.sources.scratch import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 32.0
RATING_SCALE = 400.0
MAX_MONTHLY_CHANGE = 200.0


def _apply_monthly_results(ratings: DataFrame, results: DataFrame) -> DataFrame:
    """Update the ratings with one month's results, scoring every match against the start-of-month ratings."""
    win = col("win")
    rating = coalesce("rating", lit(INITIAL_RATING))
    rating_diff = avg(when(win, rating)) - avg(when(~win, rating))
    match_deltas = (
        results.join(ratings, "puuid", "left")
        .groupBy("matchid")
        .agg((K_FACTOR / (1 + F.pow(10.0, rating_diff / RATING_SCALE))).alias("stake"))
        .filter("stake IS NOT NULL")
    )
    player_deltas = attach(results, match_deltas, ["matchid"], "inner").select(
        "puuid",
        lit(1).alias("games"),
        when(win, col("stake")).otherwise(-col("stake")).alias("move"),
    )
    net_delta = coalesce(F.sum("move"), lit(0.0))
    clamped_delta = least(
        greatest(net_delta, lit(-MAX_MONTHLY_CHANGE)), lit(MAX_MONTHLY_CHANGE)
    )
    return (
        ratings.unionByName(player_deltas, allowMissingColumns=True)
        .groupBy("puuid")
        .agg(
            F.sum("games").alias("games"),
            (coalesce(F.max("rating"), lit(INITIAL_RATING)) + clamped_delta).alias(
                "rating"
            ),
        )
    )


def compute_player_ratings(games: DataFrame) -> DataFrame:
    """Compute each player's number of rated ``games`` and final ``rating``.

    Winners gain the points that the losers lose, and the amount decreases as the winners' lead in
    mean rating grows. Matches without both winners and losers are not rated. Each month depends on
    the previous one, so months run sequentially; each reads only its own partition of the results.
    """
    results = with_game_month(games).select(
        "puuid", "matchid", is_win().alias("win"), unix_date("month").alias("month")
    )
    results = materialize(results.hint("rebalance", "month"), partition_by=["month"])
    months = results.agg(sort_array(collect_set("month"))).first()[0]
    ratings = results.limit(0).selectExpr(
        "puuid", "CAST(0 AS bigint) AS games", "CAST(0 AS double) AS rating"
    )
    for month in months:
        ratings = materialize(
            _apply_monthly_results(ratings, results.filter(col("month") == month))
        )
    return ratings
