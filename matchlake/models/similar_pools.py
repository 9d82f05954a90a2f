"""Approximate nearest-neighbor search over champion pools, using locality-sensitive hashing (Charikar, 2002).

Identical pools are deduplicated first. In each of several hash tables, random hyperplanes assign the pools to
buckets, and every tracked player's pool is compared with every pool in its bucket. Buckets are never truncated: one
that is too large for a single task is split into tiles.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from matchlake.operators.joins import attach, flag_key_exists, replicate_into_tiles
from matchlake.operators.merge import top_n_per_key
from matchlake.sources.scratch import materialize

NUM_NEIGHBORS = 5
NUM_HASH_TABLES = 12
POOLS_PER_BUCKET = 2048


def build_champion_pools(participants: DataFrame) -> DataFrame:
    """Build each player's ``pool``: an array of (``championid``, ``games``) structs in ascending order."""
    return (
        participants.dropna(subset=["puuid", "championid"])
        .groupBy("puuid", "championid")
        .agg(count("*").alias("games"))
        .groupBy("puuid")
        .agg(sort_array(collect_list(struct("championid", "games"))).alias("pool"))
    )


def _lsh_bucket(num_planes: int) -> Column:
    """Return the LSH signature of ``pool``: the sign of its projection for each random hyperplane of ``table``."""

    def is_above_plane(plane: Column) -> Column:
        def add_dot_product_term(acc: Column, pick: Column) -> Column:
            return acc + pick["games"] * xxhash64(
                "table", plane, pick["championid"]
            ).cast("double")

        return aggregate("pool", lit(0.0), add_dot_product_term) > 0

    return transform(lit(list(range(num_planes))).cast("array<int>"), is_above_plane)


def _find_top_k_per_tile(tiles: DataFrame, tile_keys: list[str], k: int) -> DataFrame:
    """Return the ``k`` most similar pools for each query pool within each tile, with exact cosine similarities."""

    def compute_top_k(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("pool_id")
        pools = tile["pool"].combine_chunks()
        is_query = tile["searching"].to_numpy()
        champion_ids, game_counts = (
            column.to_numpy() for column in pools.flatten().flatten()
        )
        column_indices = np.unique(champion_ids, return_inverse=True)[1]
        vectors = np.zeros((len(tile), column_indices.max() + 1))
        vectors[pools.value_parent_indices().to_numpy(), column_indices] = game_counts
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        similarities = np.minimum(vectors[is_query] @ vectors[~is_query].T, 1)
        top_k = np.argpartition(
            -similarities, min(k, similarities.shape[1]) - 1, axis=1
        )[:, :k]
        rows = np.repeat(np.arange(len(top_k)), top_k.shape[1])
        cols = top_k.ravel()
        query_ids = tile["pool_id"].filter(is_query)
        candidate_ids = tile["pool_id"].filter(~is_query)
        return pa.table(
            {
                "pool_id": query_ids.take(rows),
                "other": candidate_ids.take(cols),
                "similarity": similarities[rows, cols],
            }
        )

    return tiles.groupBy(*tile_keys).applyInArrow(
        compute_top_k, "pool_id long, other long, similarity double"
    )


def find_similar_champion_pools(
    participants: DataFrame,
    players: DataFrame,
    num_neighbors: int = NUM_NEIGHBORS,
    num_tables: int = NUM_HASH_TABLES,
    bucket_pools: int = POOLS_PER_BUCKET,
) -> DataFrame:
    """Find up to ``num_neighbors`` players with a similar pool for each tracked player.

    The search is approximate, but the returned cosine similarities are exact. The number of hyperplanes is chosen
    to keep the mean bucket size at or below ``bucket_pools``. Increasing ``num_tables`` improves recall.
    """
    tracked_players = players.filter("track_history")
    player_pools = materialize(
        flag_key_exists(
            build_champion_pools(participants), tracked_players, ["puuid"], "tracked"
        )
    )
    distinct_pools = materialize(
        player_pools.groupBy("pool")
        .agg(bool_or("tracked").alias("tracked"))
        .withColumn("pool_id", monotonically_increasing_id())
    )
    num_planes = math.ceil(math.log2(max(distinct_pools.count() / bucket_pools, 1)))
    pools_by_table = distinct_pools.withColumn(
        "table", explode(lit(list(range(num_tables if num_planes else 1))))
    )
    bucketed = materialize(
        pools_by_table.withColumn(
            "bucket", xxhash64("table", _lsh_bucket(num_planes))
        ).drop("table")
    )
    queries, candidates, tile_keys = replicate_into_tiles(
        bucketed.filter("tracked"), bucketed, ["bucket"], bucket_pools
    )
    tiles = queries.withColumn("searching", lit(True)).unionByName(
        candidates.withColumn("searching", lit(False))
    )

    # Keep one extra pool and one extra player to allow for self-matches, which are filtered out below.
    pool_pairs = _find_top_k_per_tile(tiles, tile_keys, num_neighbors + 1).filter(
        "similarity > 0"
    )
    pool_pairs = pool_pairs.groupBy("pool_id", "other").agg(
        F.max("similarity").alias("similarity")
    )
    nearest_pools = top_n_per_key(
        pool_pairs, "pool_id", [desc("similarity"), "other"], num_neighbors + 1
    ).drop("place")
    pool_members = attach(
        player_pools, distinct_pools.drop("tracked"), ["pool"], "inner"
    )
    neighbor_candidates = pool_members.selectExpr(
        "pool_id AS other", "puuid AS neighbor"
    )
    representatives = top_n_per_key(
        neighbor_candidates, "other", ["neighbor"], num_neighbors + 1
    ).drop("place")
    player_pairs = (
        pool_members.filter("tracked")
        .join(nearest_pools.join(representatives, "other"), "pool_id")
        .filter("puuid != neighbor")
    )
    nearest_neighbors = top_n_per_key(
        player_pairs, "puuid", [desc("similarity"), "neighbor"], num_neighbors
    )
    return nearest_neighbors.select("puuid", "neighbor", "similarity")
