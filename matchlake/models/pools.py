"""Champion recommendations from item-based collaborative filtering on players' champion pools."""

import datetime

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
)

from matchlake.models.features import played_before
from matchlake.session import repartition_if_needed
from matchlake.sources.scratch import materialize

NUM_RECOMMENDATIONS = 5

# Corrects for popularity bias, which would make widely played champions look similar to all others.
POPULARITY_DISCOUNT = 0.3


def _build_vote_vectors(co_occurrences: DataFrame, candidates: Column) -> DataFrame:
    """Build each champion's ``votes`` vector: the discounted fraction of its players who also play each candidate."""
    shared_players = col("shared")

    def compute_similarity(candidate: Column) -> Column:
        overlap = coalesce(shared_players[candidate["championid"]], lit(0))
        return (
            overlap
            / shared_players[col("voter")]
            / candidate["players"] ** POPULARITY_DISCOUNT
        )

    return (
        co_occurrences.groupBy("voter")
        .agg(
            map_from_entries(collect_list(struct("championid", "players"))).alias(
                "shared"
            )
        )
        .withColumn("candidates", candidates)
        .select(
            "voter",
            array_to_vector(transform("candidates", compute_similarity)).alias("votes"),
        )
    )


def recommend_champions(
    games: DataFrame,
    cutoff: datetime.date,
    num_recommendations: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend the top champions that each player has not played, using only games before ``cutoff``.

    A candidate's score is the sum of its co-occurrence similarities to the player's champions. Every
    candidate is scored for every player, as one vector per player, and ties are broken by popularity.
    """
    pools = materialize(
        games.filter(played_before(cutoff))
        .dropna(subset=["puuid", "championid"])
        .groupBy("puuid")
        .agg(sort_array(collect_set("championid")).alias("played"))
    )
    picks = repartition_if_needed(pools, "puuid").withColumn("voter", explode("played"))
    pairs = picks.withColumn("championid", explode("played"))
    co_occurrences = materialize(
        pairs.groupBy("voter", "championid").agg(count("*").alias("players"))
    )
    by_popularity = sort_array(collect_list(struct("players", "championid")), asc=False)
    candidates = co_occurrences.filter("voter = championid").agg(by_popularity).scalar()

    scores = vector_to_array(col("votes"))
    ranking = sort_array(
        transform(scores, lambda score, index: struct(-score, index.alias("place")))
    )
    ranked_champions = transform(
        ranking, lambda entry: col("champions")[entry["place"]]
    )
    recommendations = F.slice(
        array_except(ranked_champions, "played"), 1, num_recommendations
    )
    return (
        picks.join(
            materialize(_build_vote_vectors(co_occurrences, candidates)), "voter"
        )
        .groupBy("puuid", "played")
        .agg(Summarizer.sum(col("votes")).alias("votes"))
        .withColumn("champions", candidates["championid"])
        .select(
            "puuid", posexplode(recommendations).alias("suggestion_rank", "championid")
        )
        .withColumn("suggestion_rank", col("suggestion_rank") + 1)
    )
