"""Detection of outlier games, such as thrown or abandoned ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from matchlake.models.features import duration_bucket, filter_complete_games, pace
from matchlake.operators.joins import attach
from matchlake.schemas import STATISTICS
from matchlake.sources.scratch import materialize

PEER_GROUP_KEYS = ["participant_role", "championid", "band"]

# A game is an outlier when the root mean square of its z-scores exceeds this threshold.
OUTLIER_THRESHOLD = 2.5
# The number of games at which a group's own estimates and those of its whole role are weighted equally.
SHRINKAGE_GAMES = 20
# Prevents a low-variance statistic from turning small differences into extreme z-scores.
MIN_STDDEV = 0.1


def _pooled_stats(*keys: str) -> Column:
    """Return a statistic's mean, standard deviation and shrinkage weight, pooled by role and ``keys``."""
    window = Window.partitionBy("statistic", "participant_role", *keys)
    num_games, total, sum_squares = (
        F.sum(name).over(window) for name in ("games", "sums.total", "sums.squares")
    )
    stddev = sqrt(
        greatest(sum_squares / num_games - (total / num_games) ** 2, lit(0.0))
    )
    weight = num_games / (num_games + SHRINKAGE_GAMES)
    return struct(
        (total / num_games).alias("mean"), stddev.alias("spread"), weight.alias("trust")
    )


def _compute_peer_baselines(paces: DataFrame) -> DataFrame:
    """Compute each peer group's ``norms``: role baselines adjusted for champion and duration, in statistic order."""

    def weighted_offset(group: str, metric: str) -> Column:
        return col(f"{group}.trust") * (
            col(f"{group}.{metric}") - col(f"role.{metric}")
        )

    sums = [
        struct(F.sum(name).alias("total"), F.sum(col(name) ** 2).alias("squares"))
        for name in STATISTICS
    ]
    mean = (
        col("role.mean")
        + weighted_offset("champion", "mean")
        + weighted_offset("length", "mean")
    )
    stddev = greatest(
        col("role.spread") + weighted_offset("length", "spread"), lit(MIN_STDDEV)
    )
    baseline = struct("statistic", mean.alias("mean"), stddev.alias("spread"))
    return (
        paces.groupBy(*PEER_GROUP_KEYS)
        .agg(count("*").alias("games"), array(*sums).alias("all_sums"))
        .select(
            *PEER_GROUP_KEYS, "games", posexplode("all_sums").alias("statistic", "sums")
        )
        .withColumns(
            {
                "role": _pooled_stats(),
                "champion": _pooled_stats("championid"),
                "length": _pooled_stats("band"),
            }
        )
        .groupBy(*PEER_GROUP_KEYS)
        .agg(sort_array(collect_list(baseline)).alias("norms"))
    )


def score_performance_outliers(
    games: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score each complete game by its distance from the baseline for its champion, role and duration.

    ``score`` is the root mean square of the seven statistics' z-scores. ``top_statistic`` has the
    largest absolute z-score, and ``top_deviation`` is its signed z-score. Reports can exclude games
    flagged ``is_unusual`` with an anti join on ``participantid``.
    """
    id_columns = ["participantid", "puuid", "matchid", "championid", "participant_role"]
    paces = filter_complete_games(games).withColumns(
        {"band": duration_bucket(), **{name: pace(name) for name in STATISTICS}}
    )
    baselines = [col("norms")[index] for index in range(len(STATISTICS))]
    z_scores = [
        ((col(name) - baseline["mean"]) / baseline["spread"]).alias(name)
        for name, baseline in zip(STATISTICS, baselines)
    ]

    score = sqrt(sum(col(name) ** 2 for name in STATISTICS) / len(STATISTICS))
    abs_z_scores = array(*map(F.abs, STATISTICS))
    top_index = array_position(abs_z_scores, array_max(abs_z_scores)).cast("int") - 1
    return (
        attach(paces, materialize(_compute_peer_baselines(paces)), PEER_GROUP_KEYS)
        .select(*id_columns, *z_scores)
        .withColumns({"score": score, "furthest": top_index})
        .select(
            *id_columns,
            "score",
            get(lit(list(STATISTICS)), "furthest").alias("top_statistic"),
            get(array(*STATISTICS), "furthest").alias("top_deviation"),
            (col("score") > threshold).alias("is_unusual"),
        )
    )
