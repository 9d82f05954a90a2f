"""Champion reports: overall performance, patch trends, matchups and synergy.

Rows are aggregated per champion before any window function or pair generation, so those steps are
bounded by the number of champions regardless of match size or skew in champion picks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lag,
    struct,
    when,
)

from matchlake.functions.ids import parse_patch
from matchlake.functions.measures import kda_aggregate, win_rate_aggregates, is_win


def champion_performance(participants: DataFrame, champions: DataFrame) -> DataFrame:
    """Compute the win rate, pick share, distinct player count and KDA of each played champion."""
    total_picks = F.sum("games").over(Window.partitionBy())
    return (
        participants.filter("championid IS NOT NULL")
        .groupBy("championid")
        .agg(
            *win_rate_aggregates(),
            count_distinct("puuid").alias("player_count"),
            kda_aggregate(),
        )
        .withColumn("pick_share", col("games") / total_picks)
        .join(champions, "championid", "left")
        .select(
            "championid",
            "champion_name",
            "games",
            "wins",
            "win_rate",
            "pick_share",
            "player_count",
            "kda",
        )
    )


def champion_patch_trend(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each champion's win rate and pick share per patch, with the values from its previous played patch."""
    patches = matches.select("matchid", *parse_patch(col("gameversion"))).filter(
        "major IS NOT NULL"
    )
    patch_window = Window.partitionBy("championid").orderBy("major", "minor")
    return (
        participants.filter("championid IS NOT NULL")
        .join(patches, "matchid")
        .groupBy("championid", "major", "minor")
        .agg(*win_rate_aggregates())
        .withColumn(
            "pick_share",
            col("games") / F.sum("games").over(Window.partitionBy("major", "minor")),
        )
        .withColumns(
            {
                f"previous_{name}": lag(name).over(patch_window)
                for name in ("win_rate", "pick_share")
            }
        )
        .drop("wins")
    )


def role_matchups(participants: DataFrame) -> DataFrame:
    """Compute each champion's win rate against each opponent in the same role and match.

    Matchups are counted by multiplying per-champion win and loss counts, which avoids a row-level self-join.
    """
    role_picks = (
        participants.filter(
            "matchid IS NOT NULL AND championid IS NOT NULL AND participant_role != ''"
        )
        .groupBy("matchid", "participant_role", "championid")
        .agg(count_if(is_win()).alias("won"), count_if(~is_win()).alias("lost"))
        .groupBy("matchid", "participant_role")
        .agg(collect_list(struct("championid", "won", "lost")).alias("picks"))
    )
    wins = col("own.won") * col("other.lost")
    losses = col("own.lost") * col("other.won")
    return (
        role_picks.withColumn("own", explode("picks"))
        .withColumn("other", explode("picks"))
        .filter(wins + losses > 0)
        .groupBy(
            "participant_role",
            "own.championid",
            col("other.championid").alias("opponentid"),
        )
        .agg(F.sum(wins + losses).alias("meetings"), F.sum(wins).alias("wins"))
        .withColumn("win_rate", col("wins") / col("meetings"))
    )


def champion_synergy(participants: DataFrame) -> DataFrame:
    """Compute the win rate of each same-team champion pair and the mean of their individual win rates."""
    a, b = col("champion_a"), col("champion_b")
    # Self-pairs hold each champion's individual win rate, which the windows propagate to its other pairs.
    individual_rate = F.max(when(a == b, col("win_rate")))
    rate_a = individual_rate.over(Window.partitionBy(a))
    rate_b = individual_rate.over(Window.partitionBy(b))
    return (
        participants.dropna(subset=["matchid", "championid"])
        .groupBy("matchid", is_win().alias("win"))
        .agg(collect_set("championid").alias("picks"))
        .withColumn("champion_a", explode("picks"))
        .withColumn("champion_b", explode("picks"))
        .filter(a <= b)
        .groupBy(a, b)
        .agg(*win_rate_aggregates())
        .withColumn("expected_win_rate", (rate_a + rate_b) / 2)
        .filter(a < b)
        .withColumnRenamed("games", "sides")
    )
