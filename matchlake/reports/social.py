"""Reports on teammates and the graph of players connected by shared matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, try_divide

from matchlake.functions.measures import is_win
from matchlake.operators.graph import (
    connected_components,
    find_nearest_sources,
    personalized_pagerank,
)
from matchlake.operators.joins import attach, restrict
from matchlake.operators.pairs import SIDE_KEY, count_shared_matches, count_shared_sides
from matchlake.sources.scratch import materialize

MIN_SHARED_SIDES = 3
MIN_SHARED_MATCHES = 3
PAGERANK_ITERATIONS = 10
DAMPING = 0.85


def team_contribution(participants: DataFrame) -> DataFrame:
    """Compute each participant's share of their side's kills, damage and gold; NULL if the side's total is zero."""
    match_participants = participants.filter("matchid IS NOT NULL").withColumn(
        "win", is_win()
    )
    side_totals = match_participants.groupBy(*SIDE_KEY).agg(
        count("*").alias("side_size"),
        F.sum("kills").alias("side_kills"),
        F.sum("damage_dealt_to_champions").alias("side_damage"),
        F.sum("gold_earned").alias("side_gold"),
    )
    return attach(match_participants, side_totals, SIDE_KEY).select(
        "participantid",
        "side_size",
        try_divide(col("kills").cast("bigint") + col("assists"), "side_kills").alias(
            "kill_participation"
        ),
        try_divide("damage_dealt_to_champions", "side_damage").alias("damage_share"),
        try_divide("gold_earned", "side_gold").alias("gold_share"),
    )


def frequent_teammates(
    participants: DataFrame, min_sides: int = MIN_SHARED_SIDES
) -> DataFrame:
    """Return player pairs who played on the same side at least ``min_sides`` times, with their win rate."""
    return count_shared_sides(participants, min_sides).withColumn(
        "win_rate", col("wins") / col("sides")
    )


def premade_groups(
    participants: DataFrame, min_matches: int = MIN_SHARED_MATCHES
) -> DataFrame:
    """Assign each player with frequent teammates to a connected component of the partner graph.

    Partners have shared a side in at least ``min_matches`` distinct matches. A group's ID is its smallest ``puuid``.
    """
    pairs = materialize(count_shared_matches(participants, min_matches))
    partner_stats = (
        pairs.selectExpr(
            "stack(2, puuid_a, puuid_b, puuid_b, puuid_a) AS (puuid, partner)",
            "matches",
        )
        .groupBy("puuid")
        .agg(
            count("*").alias("partners"),
            min_by("partner", struct(-col("matches"), "partner")).alias("best_partner"),
        )
    )
    members = materialize(
        connected_components(pairs.select("puuid_a", "puuid_b")).toDF(
            "puuid", "component"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("puuid").alias("group_id"), count("*").alias("group_size")
    )
    return partner_stats.join(
        attach(members, groups, ["component"]).drop("component"), "puuid"
    )


def _get_memberships(participants: DataFrame) -> DataFrame:
    return participants.select("puuid", "matchid").dropna()


def tracked_distance(participants: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each player's distance, in shared matches, to the nearest tracked player; NULL if unreachable."""
    memberships = materialize(
        restrict(_get_memberships(participants), players, ["puuid"])
    )
    distances = find_nearest_sources(memberships, players.filter("track_history"))
    return players.select("puuid").join(distances, "puuid", "left")


def crawl_priority(participants: DataFrame, players: DataFrame) -> DataFrame:
    """Score players for refresh priority using personalized PageRank seeded with the tracked players."""
    return personalized_pagerank(
        _get_memberships(participants),
        players.filter("track_history"),
        PAGERANK_ITERATIONS,
        DAMPING,
    )
