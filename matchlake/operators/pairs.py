"""Exact co-occurrence counts for players who share several sides, without a full self-join of oversized sides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    row_number,
)

from matchlake.functions.measures import is_win
from matchlake.operators.joins import attach, restrict, tiled_join
from matchlake.sources.scratch import materialize

SIDE_KEY = ["matchid", "win"]
PAIR_KEY = ["puuid_a", "puuid_b"]

# A real side has only a few players. More rows than this indicates a data quality issue.
LARGE_SIDE_THRESHOLD = 32
TILE_ROWS = 512


def _pair_small_sides(members: DataFrame) -> DataFrame:
    return (
        members.groupBy(*SIDE_KEY)
        .agg(collect_set("puuid").alias("players"))
        .withColumn("puuid_a", explode("players"))
        .withColumn("puuid_b", explode("players"))
        .filter("puuid_a < puuid_b")
        .select(*PAIR_KEY, *SIDE_KEY)
    )


def _pair_large_sides(
    members: DataFrame, small_side_pairs: DataFrame, min_sides: int
) -> DataFrame:
    """Return the large sides shared by each pair that can reach ``min_sides``.

    Such a pair either shares a small side, or shares ``min_sides`` large ones. In the latter case the
    smallest of them is not among either player's ``min_sides - 1`` largest sides (prefix filtering,
    Chaudhuri et al., 2006), so the largest sides never have to be self-joined.
    """

    def alias_player(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*SIDE_KEY, col("puuid").alias(alias))

    size_window = Window.partitionBy("puuid").orderBy(desc("size"), *SIDE_KEY)
    largest_sides = members.withColumn("place", row_number().over(size_window)).filter(
        col("place") < min_sides
    )
    prefixes = materialize(
        members.join(largest_sides, [*SIDE_KEY, "puuid"], "left_anti")
    )
    left, right = (alias_player(prefixes, player_col) for player_col in PAIR_KEY)
    prefix_pairs = tiled_join(left, right, SIDE_KEY, TILE_ROWS).filter(
        "puuid_a < puuid_b"
    )
    candidates = small_side_pairs.select(*PAIR_KEY).unionByName(
        prefix_pairs.select(*PAIR_KEY)
    )

    # Verify each candidate pair by probing the sides of whichever player has fewer.
    side_counts = materialize(members.groupBy("puuid").count())
    for player_col in PAIR_KEY:
        candidates = attach(
            candidates,
            side_counts.toDF(player_col, f"{player_col}_sides"),
            [player_col],
            "inner",
        )
    probes = candidates.distinct().selectExpr(
        *PAIR_KEY,
        "IF(puuid_a_sides <= puuid_b_sides, puuid_a, puuid_b) AS rarer",
        "IF(puuid_a_sides <= puuid_b_sides, puuid_b, puuid_a) AS other",
    )
    candidate_sides = tiled_join(
        materialize(probes), alias_player(members, "rarer"), ["rarer"], TILE_ROWS
    )
    return candidate_sides.join(
        alias_player(members, "other"), [*SIDE_KEY, "other"]
    ).select(*PAIR_KEY, *SIDE_KEY)


def _build_teammate_pairs(
    participants: DataFrame, min_sides: int, size_threshold: int
) -> DataFrame:
    """Return one row per pair and shared side. The result is complete for pairs that share at least ``min_sides``."""
    members = participants.dropna(subset=["puuid", "matchid"]).select(
        "matchid", is_win().alias("win"), "puuid"
    )
    # Prune early: most players have too few games to be in any such pair.
    eligible_players = (
        members.groupBy("puuid").count().filter(col("count") >= min_sides)
    )
    members = materialize(restrict(members, eligible_players, ["puuid"]))
    side_sizes = members.groupBy(*SIDE_KEY).agg(count("*").alias("size"))
    large_sides = materialize(side_sizes.filter(col("size") > size_threshold))
    if large_sides.isEmpty():
        return _pair_small_sides(members)
    small_side_pairs = materialize(
        _pair_small_sides(attach(members, large_sides, SIDE_KEY, "left_anti"))
    )
    large_side_members = materialize(
        attach(members, large_sides, SIDE_KEY, "inner").distinct()
    )
    return small_side_pairs.unionByName(
        _pair_large_sides(large_side_members, small_side_pairs, min_sides)
    )


def count_shared_sides(
    participants: DataFrame, min_sides: int, size_threshold: int = LARGE_SIDE_THRESHOLD
) -> DataFrame:
    """Count the shared ``sides`` and ``wins`` of each player pair that was on the same side at least ``min_sides`` times.

    A side is either a match's winners or its remaining participants.
    """
    pairs = _build_teammate_pairs(participants, min_sides, size_threshold).groupBy(
        *PAIR_KEY
    )
    return pairs.agg(count("*").alias("sides"), count_if("win").alias("wins")).filter(
        col("sides") >= min_sides
    )


def count_shared_matches(
    participants: DataFrame,
    min_matches: int,
    size_threshold: int = LARGE_SIDE_THRESHOLD,
) -> DataFrame:
    """Count the distinct ``matches`` in which each player pair shared a side, keeping pairs with at least ``min_matches``."""
    pairs = _build_teammate_pairs(participants, min_matches, size_threshold).groupBy(
        *PAIR_KEY
    )
    return pairs.agg(count_distinct("matchid").alias("matches")).filter(
        col("matches") >= min_matches
    )
