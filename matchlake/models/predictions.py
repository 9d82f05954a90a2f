"""Classifiers that are trained on games before a ``cutoff`` date, saved, and used to score the remaining games."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from matchlake.functions.measures import is_win
from matchlake.models import classifier
from matchlake.models.features import (
    ROLES,
    filter_complete_games,
    performance_features,
    played_before,
    tokens,
)
from matchlake.schemas import STATISTICS
from matchlake.sources.scratch import materialize

TEAM_SIZE = 5
NUM_PERFORMANCE_FEATURES = len(STATISTICS) + 1

# Performance statistics are strong predictors and need little regularization.
PERFORMANCE_PENALTY = 5.0
# Drafts are weak predictors, so shrink a champion's coefficient toward zero unless many matches support it.
DRAFT_PENALTY = 20.0


def win_from_stats(
    games: DataFrame, cutoff: datetime.date, model_path: str
) -> DataFrame:
    """Predict the win probability of each held-out game from its statistics, duration, role and champion."""
    examples = materialize(
        filter_complete_games(games).select(
            "participantid",
            played_before(cutoff).alias("is_past"),
            is_win().alias("label"),
            performance_features().alias("numbers"),
            tokens(champion=col("championid"), role=col("participant_role")).alias(
                "tokens"
            ),
        )
    )
    classifier.fit(
        examples.filter("is_past"),
        model_path,
        2,
        NUM_PERFORMANCE_FEATURES,
        PERFORMANCE_PENALTY,
    )
    predictions = classifier.score(examples.filter("NOT is_past"), model_path)
    return predictions.selectExpr(
        "participantid", "label AS win", "probability[1] AS win_probability"
    )


def infer_roles(games: DataFrame, cutoff: datetime.date, model_path: str) -> DataFrame:
    """Predict the role of each unlabeled game. Held-out labeled games are also scored, for model evaluation."""
    roles = lit(list(ROLES))
    label = array_position(roles, col("participant_role")) - 1
    examples = materialize(
        filter_complete_games(games.dropna(subset=["championid", "match_time"])).select(
            "participantid",
            "participant_role",
            (played_before(cutoff) & (label >= 0)).eqNullSafe(True).alias("is_lesson"),
            label.alias("label"),
            performance_features().alias("numbers"),
            tokens(champion=col("championid")).alias("tokens"),
        )
    )
    classifier.fit(
        examples.filter("is_lesson"),
        model_path,
        len(ROLES),
        NUM_PERFORMANCE_FEATURES,
        PERFORMANCE_PENALTY,
    )
    predicted_role = get(roles, col("prediction").cast("int")).alias("predicted_role")
    predictions = classifier.score(examples.filter("NOT is_lesson"), model_path)
    return predictions.select("participantid", "participant_role", predicted_role)


def _build_drafts(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per 5v5 match with no null champions. The first side has the smallest ``participantid``."""
    return (
        participants.groupBy("matchid")
        .agg(
            count("*").alias("rows"),
            count("championid").alias("champions"),
            count_if("win").alias("winners"),
            min_by(is_win(), "participantid").alias("first_side_won"),
            collect_set(
                struct("championid", "participant_role", is_win().alias("win"))
            ).alias("picks"),
        )
        .filter((col("rows") == 2 * TEAM_SIZE) & (col("winners") == TEAM_SIZE))
        .filter(col("champions") == col("rows"))
        .join(matches, "matchid")
        .select("matchid", "match_time", "first_side_won", "picks")
    )


def _build_side_examples(drafts: DataFrame, side_won: Column) -> DataFrame:
    """Build one example per draft from one side's perspective.

    The match result is only used to separate allies from opponents, so the label does not leak into the tokens.
    """

    def encode_pick(pick: Column) -> Column:
        return concat(
            when(pick["win"] == side_won, "with=").otherwise("against="),
            pick["championid"],
        )

    empty_features = array().cast("array<double>")
    return drafts.withColumns(
        {
            "label": side_won,
            "numbers": empty_features,
            "tokens": transform("picks", encode_pick),
        }
    )


def win_from_draft(
    participants: DataFrame, matches: DataFrame, cutoff: datetime.date, model_path: str
) -> DataFrame:
    """Predict the first side's win probability in each held-out match from the champion picks.

    Each training match is included from both sides, so a champion has equal and opposite effects as ally and opponent.
    """
    drafts = materialize(_build_drafts(participants, matches))
    first_side_won = col("first_side_won")
    train_drafts = drafts.filter(played_before(cutoff))
    train_df = _build_side_examples(train_drafts, first_side_won).unionByName(
        _build_side_examples(train_drafts, ~first_side_won)
    )
    classifier.fit(
        train_df,
        model_path,
        classes=2,
        numbers=0,
        penalty=DRAFT_PENALTY,
        standardize=False,
    )
    predictions = classifier.score(
        _build_side_examples(drafts.filter(~played_before(cutoff)), first_side_won),
        model_path,
    )
    return predictions.selectExpr(
        "matchid", "first_side_won", "probability[1] AS win_probability"
    )
