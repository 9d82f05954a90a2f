"""Graph algorithms implemented with joins and aggregations.

Players and matches form a bipartite graph whose edges are (``puuid``, ``matchid``) *memberships*.
Values propagate from players to matches and back, so each iteration is linear in the size of that
table and never generates player pairs. Every iteration aggregates map-side before the shuffle.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from matchlake.operators.joins import attach
from matchlake.operators.merge import union_all
from matchlake.sources.scratch import release_materialized, materialize

# Iterations within one query plan reuse the edge shuffles, but a long plan is slow to optimize.
STEPS_PER_PLAN = 10


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each player reachable from ``sources``, with the minimum ``hops`` and the ``nearest`` source.

    This is a multi-source breadth-first search, with ties broken by the smallest source id. Visited
    players are removed from the memberships once expanded, so each iteration is cheaper than the last.
    """
    frontier = sources.select("puuid", col("puuid").alias("nearest"))
    layers, unvisited, labeled = [], memberships, None
    for hops in count():
        layers.append(frontier.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            return union_all(layers).select("puuid", "hops", "nearest")
        previous_labeled = labeled
        labeled = materialize(unvisited.join(frontier, "puuid", "left"))
        if previous_labeled is not None:
            release_materialized(previous_labeled)
        unvisited = labeled.filter("nearest IS NULL").drop("nearest")
        frontier_matches = (
            labeled.filter("nearest IS NOT NULL")
            .groupBy("matchid")
            .agg(F.min("nearest").alias("nearest"))
        )
        candidates = attach(unvisited, frontier_matches, ["matchid"], "inner")
        frontier = materialize(
            candidates.groupBy("puuid").agg(F.min("nearest").alias("nearest"))
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative node of its ``component``.

    Uses randomized contraction (Bögeholz et al., 2020): each iteration draws a new pseudo-random order
    and merges every node into the minimum of its neighborhood, until no edges remain. An iteration removes
    a constant fraction of the nodes on average, so even a long chain needs only O(log n) iterations.
    """
    edges, contractions = edges.toDF("a", "b"), []
    while not contractions or not edges.isEmpty():
        neighborhoods = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbor)"
        )
        sort_key = struct(xxhash64(lit(len(contractions)), "neighbor"), "neighbor")
        contraction = materialize(
            neighborhoods.groupBy("node").agg(
                F.min(sort_key)["neighbor"].alias("component")
            )
        )
        contractions.append(contraction)
        edges = materialize(
            edges.join(contraction.toDF("a", "new_a"), "a")
            .join(contraction.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
    components = contractions.pop()
    for contraction in reversed(contractions):
        with_final_component = attach(
            contraction, components.toDF("component", "final"), ["component"]
        )
        components = with_final_component.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def personalized_pagerank(
    memberships: DataFrame, sources: DataFrame, num_steps: int, damping: float
) -> DataFrame:
    """Compute each player's ``match_count`` and ``score`` after ``num_steps`` of a random walk with restart.

    The walk restarts at ``sources``. Scores sum to 1, or are all 0 if no source has a match. Duplicate
    memberships count once. The long ids are replaced with numeric surrogate keys during the iterations.
    """
    players = materialize(
        memberships.select("puuid")
        .distinct()
        .join(sources.select("puuid", lit(True).alias("is_source")), "puuid", "left")
        .withColumn("player", monotonically_increasing_id())
    )
    matches = materialize(
        memberships.select("matchid")
        .distinct()
        .withColumn("match", monotonically_increasing_id())
    )
    indexed_memberships = memberships.join(players, "puuid").join(matches, "matchid")
    edges = materialize(indexed_memberships.select("player", "match").distinct())
    match_counts = materialize(
        edges.groupBy("player").agg(F.count("*").alias("match_count"))
    )
    player_counts = edges.groupBy("match").agg(F.count("*").alias("player_count"))
    edges_with_degrees = materialize(
        attach(attach(edges, match_counts, ["player"]), player_counts, ["match"])
    )
    source_players = players.filter("is_source")
    restart_scores = source_players.select(
        "player", lit(1 / max(source_players.count(), 1)).alias("score")
    )

    scores, score = restart_scores, col("score")
    for step in range(1, num_steps + 1):
        player_messages = attach(
            edges_with_degrees.drop("player_count"), scores, ["player"], "inner"
        )
        match_scores = player_messages.groupBy("match").agg(
            F.sum(score / col("match_count")).alias("score")
        )
        match_messages = attach(
            edges_with_degrees.drop("match_count"), match_scores, ["match"], "inner"
        )
        scores = (
            match_messages.select(
                "player", (damping * score / col("player_count")).alias("score")
            )
            .unionByName(restart_scores.withColumn("score", (1 - damping) * score))
            .groupBy("player")
            .agg(F.sum(score).alias("score"))
        )
        if step % STEPS_PER_PLAN == 0 or step == num_steps:
            scores = materialize(scores)
    scored_players = players.join(match_counts, "player").join(scores, "player", "left")
    return scored_players.select("puuid", "match_count", score).fillna({"score": 0.0})
