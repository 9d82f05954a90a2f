"""Player reports: overall and monthly results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    month,
    when,
    year,
)

from matchlake.functions.measures import kda_aggregate, win_rate_aggregates
from matchlake.operators.joins import attach, restrict
from matchlake.operators.ordered import Ordering, sum_before
from matchlake.reports.facts import with_game_month
from matchlake.sources.scratch import materialize

AVERAGES = {
    "avg_gold": "gold_earned",
    "avg_damage": "damage_dealt_to_champions",
    "avg_healing": "total_healing",
    "avg_vision": "vision_score",
}


def player_performance(
    participants: DataFrame, players: DataFrame, tracked_only: bool = False
) -> DataFrame:
    """Compute each player's results and averages. Games with null statistics are counted but not averaged."""
    if tracked_only:
        participants = restrict(
            participants, players.filter("track_history"), ["puuid"]
        )
    totals = (
        participants.filter("puuid IS NOT NULL")
        .groupBy("puuid")
        .agg(
            *win_rate_aggregates(),
            kda_aggregate(),
            *(avg(statistic).alias(name) for name, statistic in AVERAGES.items())
        )
    )
    enriched = totals.join(players, "puuid", "left")
    return enriched.select(
        "puuid", "gamename", "tagline", "track_history", *totals.columns[1:]
    )


def champion_pool_trend(games: DataFrame) -> DataFrame:
    """Compute each champion's games, share and rank per player and month.

    Each window partition has one row per champion.
    """
    pool_window = Window.partitionBy("puuid", "month")
    return (
        with_game_month(games)
        .filter("championid IS NOT NULL")
        .groupBy("puuid", "month", "championid")
        .agg(count("*").alias("games"))
        .withColumn("pool_rank", dense_rank().over(pool_window.orderBy(desc("games"))))
        .withColumn("share", col("games") / F.sum("games").over(pool_window))
        .select("puuid", "month", "championid", "games", "share", "pool_rank")
    )


def performance_history(games: DataFrame) -> DataFrame:
    """Compute each player's monthly results and cumulative win rate. Each window partition has one row per month."""
    cumulative_window = Window.partitionBy("puuid").orderBy("month")
    games_to_date = F.sum("games").over(cumulative_window)
    wins_to_date = F.sum("wins").over(cumulative_window)
    return (
        with_game_month(games)
        .groupBy("puuid", "month")
        .agg(*win_rate_aggregates(), kda_aggregate())
        .withColumns(
            {
                "cumulative_games": games_to_date,
                "cumulative_win_rate": wins_to_date / games_to_date,
            }
        )
    )


def player_retention(games: DataFrame) -> DataFrame:
    """Compute retention by cohort (a player's first active month) and months elapsed."""
    months_later = (
        12 * (year("month") - year("cohort")) + month("month") - month("cohort")
    )
    initial_players = when(col("months_later") == 0, col("active_players"))
    return (
        with_game_month(games)
        .groupBy("puuid")
        .agg(collect_set("month").alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", months_later.alias("months_later"))
        .agg(count("*").alias("active_players"))
        .withColumn(
            "cohort_size", F.max(initial_players).over(Window.partitionBy("cohort"))
        )
        .withColumn("retention", col("active_players") / col("cohort_size"))
    )


def role_percentiles(participants: DataFrame) -> DataFrame:
    """Compute each player's exact KDA rank and percentile within each role. Ties share the same rank."""
    player_kda = materialize(
        participants.dropna(subset=["puuid", "kills", "deaths", "assists"])
        .filter("participant_role != ''")
        .groupBy("participant_role", "puuid")
        .agg(count("*").alias("games"), kda_aggregate())
    )
    kda_ordering = Ordering(["participant_role"], order=["kda"])
    histogram = kda_ordering.slice(
        player_kda.groupBy("participant_role", "kda").agg(count("*").alias("tied"))
    )
    role_sizes = histogram.groupBy("participant_role").agg(
        F.sum("tied").alias("role_size")
    )
    cumulative_count = col("below") + col("tied")
    rankings = (
        kda_ordering.look_back(histogram, below=sum_before(col("tied")))
        .transform(attach, role_sizes, ["participant_role"])
        .select(
            "participant_role",
            "kda",
            (col("role_size") - cumulative_count + 1).alias("role_rank"),
            (cumulative_count / col("role_size")).alias("percentile"),
        )
    )
    return attach(player_kda, rankings, ["participant_role", "kda"])
