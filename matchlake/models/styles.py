"""Cluster players into play styles by their per-minute statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, greatest, lit, stddev_pop

from matchlake.models.features import filter_complete_games
from matchlake.schemas import STATISTICS
from matchlake.session import run_concurrently
from matchlake.sources.scratch import materialize

NUM_STYLES = 5
MIN_GAMES = 5
# Keeps the rates finite for a player whose total game duration is near zero.
MIN_SECONDS = 1e-6
# k-means only finds a local optimum, so fit with several seeds and keep the model with the lowest training cost.
KMEANS_SEEDS = (1, 2, 3)

PROFILE_COLUMNS = [f"{name}_per_minute" for name in STATISTICS]


def build_player_profiles(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute per-minute statistics for each player with at least ``min_games`` complete games."""
    total_seconds = greatest(F.sum("duration"), lit(MIN_SECONDS))
    rates = [
        (60 * F.sum(statistic) / total_seconds).alias(name)
        for statistic, name in zip(STATISTICS, PROFILE_COLUMNS)
    ]
    profiles = (
        filter_complete_games(games)
        .filter("puuid IS NOT NULL")
        .groupBy("puuid")
        .agg(count("*").alias("games"), *rates)
    )
    return profiles.filter(col("games") >= min_games)


def player_styles(games: DataFrame, num_styles: int = NUM_STYLES) -> DataFrame:
    """Return the player profiles with a ``style`` assigned by k-means on the standardized statistics.

    Clusters are numbered in order of gold earned, so style ids tend to be stable across runs.
    """
    profiles = materialize(build_player_profiles(games))
    num_profiles, means, stddevs = profiles.agg(
        count("*"),
        array(*map(avg, PROFILE_COLUMNS)),
        array(*map(stddev_pop, PROFILE_COLUMNS)),
    ).first()
    if num_profiles == 0:
        return profiles.withColumn("style", lit(0))
    standardized = [
        (col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(PROFILE_COLUMNS, means, stddevs)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*standardized)))
    # MLlib's block solver fails when there are fewer distinct profiles than clusters.
    estimators = [
        KMeans(k=num_styles, seed=seed, solver="row", maxIter=30, tol=0.01)
        for seed in KMEANS_SEEDS
    ]
    models = run_concurrently(
        games.sparkSession,
        [lambda kmeans=kmeans: kmeans.fit(features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = [tuple(center) for center in best_model.clusterCenters()]
    style_ids = lit([sorted(centers).index(center) for center in centers])
    return best_model.transform(features_df).select(
        *profiles.columns, get(style_ids, "prediction").alias("style")
    )


def style_summary(profiles: DataFrame) -> DataFrame:
    """Return the player count and mean profile for each style."""
    return profiles.groupBy("style").agg(
        count("*").alias("players"),
        *(avg(name).alias(name) for name in PROFILE_COLUMNS),
    )
