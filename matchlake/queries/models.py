"""Entry points for model training and scoring."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake.models import (
    item_effects,
    outliers,
    pools,
    predictions,
    ratings,
    similar_pools,
    styles,
)
from matchlake.queries.support import (
    TRAINING_CUTOFF,
    Source,
    open_job,
    open_tables,
    read_tables,
)
from matchlake.reports.facts import games
from matchlake.schemas import ITEMS, MATCHES, PARTICIPANT_ITEMS, PARTICIPANTS, PLAYERS
from matchlake.sources.changes import Changes
from matchlake.sources.tables import Tables
from matchlake.sources.warehouse import Warehouse


def _build_games(tables: Tables) -> DataFrame:
    return games(tables[PARTICIPANTS], tables[MATCHES])


def _run_and_save_model(warehouse: Warehouse, job, *args) -> DataFrame:
    """Run a prediction job and save its model in the warehouse under the job's name."""
    run = warehouse.begin(job.__name__)
    scores = job(*args, model_path=warehouse.fresh_folder(run, job.__name__))
    warehouse.finish(run, Changes())
    return scores


def win_from_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a classifier on game stats and predict the win probability of each game after the training period."""
    _, warehouse = open_job(spark, data_dir, output_dir)
    return _run_and_save_model(
        warehouse, predictions.win_from_stats, _build_games(warehouse), cutoff
    )


def win_from_draft(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the winner of each match after the training period from its champion picks."""
    _, warehouse = open_job(spark, data_dir, output_dir)
    return _run_and_save_model(
        warehouse,
        predictions.win_from_draft,
        warehouse[PARTICIPANTS],
        warehouse[MATCHES],
        cutoff,
    )


def infer_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Infer the role of participants whose role is missing."""
    _, warehouse = open_job(spark, data_dir, output_dir)
    return _run_and_save_model(
        warehouse, predictions.infer_roles, _build_games(warehouse), cutoff
    )


def player_styles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster players into five play styles, and publish each cluster's size and mean profile."""
    _, warehouse = open_job(spark, data_dir, output_dir)
    clustered_players = styles.player_styles(_build_games(warehouse))
    warehouse.publish(
        "player_styles",
        Changes(replace={"style_summary": styles.style_summary(clustered_players)}),
    )
    return clustered_players.select("puuid", "games", "style")


def recommend_champions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Publish and return five recommended champions per player, excluding those they have already played."""
    _, warehouse = open_job(spark, data_dir, output_dir)
    recommendations = pools.recommend_champions(_build_games(warehouse), cutoff)
    warehouse.publish(
        "recommend_champions",
        Changes(replace={"champion_suggestions": recommendations}),
    )
    return warehouse.read("champion_suggestions")


def similar_champion_pools(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find five players with a similar champion pool for each tracked player."""
    return similar_pools.find_similar_champion_pools(
        *read_tables(spark, data_dir, PARTICIPANTS, PLAYERS)
    )


def player_ratings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute monthly player ratings from match results and the strength of both teams."""
    return ratings.compute_player_ratings(_build_games(open_tables(spark, data_dir)))


def unusual_performances(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Flag the games that are outliers for their champion, role and duration."""
    return outliers.score_performance_outliers(
        _build_games(open_tables(spark, data_dir))
    )


def item_win_effects(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate each item's effect on win probability, controlling for gold, game duration and champion."""
    tables = open_tables(spark, data_dir)
    return item_effects.estimate_item_win_effects(
        tables[PARTICIPANT_ITEMS], _build_games(tables), tables[ITEMS]
    )
