"""Estimates of each item's effect on win probability.

Raw win rates are biased toward expensive items, because winners earn more gold and long games fill
more slots. A linear probability model controls for gold, game duration, champion, role and the
participant's other items. Items are those held at the end of a match, so the result is an adjusted
association, not a causal estimate.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
)

from matchlake.functions.measures import is_win
from matchlake.models.features import duration_bucket, pace, tokens
from matchlake.reports.items import collect_baskets
from matchlake.sources.scratch import materialize

ITEM_TOKEN_PREFIX = "item="
# Gold is split into buckets 5% wide so that its effect can be nonlinear.
GOLD_BUCKET_WIDTH = 0.05
# The effect of an item with this many holders is shrunk halfway to zero.
RIDGE_PENALTY = 10

EFFECT_SCHEMA = pa.schema(
    {"itemid": pa.int64(), "effect": pa.float64(), "standard_error": pa.float64()}
)


def _count_co_occurrences(
    examples: DataFrame, vocabulary: pa.ChunkedArray
) -> np.ndarray:
    """Build the token co-occurrence matrix. Its size depends on the catalogs and buckets, not the number of games."""
    pairs = (
        examples.select(sort_array("tokens").alias("tokens"))
        .select("tokens", posexplode("tokens").alias("place", "first"))
        .select(
            "first",
            explode(F.slice("tokens", col("place") + 1, size("tokens"))).alias(
                "second"
            ),
        )
        .groupBy("first", "second")
        .count()
        .toArrow()
    )
    pairs = pairs.filter(
        pc.field("first").isin(vocabulary) & pc.field("second").isin(vocabulary)
    )
    first, second = (
        pc.index_in(pairs[column], vocabulary).to_numpy()
        for column in ("first", "second")
    )
    counts = np.zeros((len(vocabulary), len(vocabulary)))
    counts[first, second] = counts[second, first] = pairs["count"].to_numpy()
    return counts


def _fit_effects(examples: DataFrame) -> list[dict]:
    """Fit each item's ridge coefficient. Spark aggregates the normal equations and the driver solves them exactly."""
    num_examples, num_wins = examples.agg(count("*"), F.sum("label")).first()
    # A token present in every example is collinear with the intercept.
    token_stats = (
        examples.select(explode("tokens").alias("token"), "label")
        .groupBy("token")
        .agg(count("*").cast("double").alias("uses"), F.sum("label").alias("wins"))
        .filter(col("uses") < num_examples)
        .toArrow()
        .sort_by("token")
    )
    if not num_wins or num_wins == num_examples or not len(token_stats):
        return []
    vocabulary = token_stats["token"]
    token_counts = token_stats["uses"].to_numpy()
    centered_xtx = (
        _count_co_occurrences(examples, vocabulary)
        - np.outer(token_counts, token_counts) / num_examples
    )
    centered_xty = (
        token_stats["wins"].to_numpy() - token_counts * num_wins / num_examples
    )
    inverse = np.linalg.inv(centered_xtx + RIDGE_PENALTY * np.eye(len(vocabulary)))
    effects = inverse @ centered_xty
    residual_sum_squares = (
        num_wins * (1 - num_wins / num_examples)
        - 2 * effects @ centered_xty
        + effects @ centered_xtx @ effects
    )
    # The penalty keeps the effective number of parameters below the number of examples, for any vocabulary size.
    degrees_of_freedom = (
        num_examples - 1 - (len(vocabulary) - RIDGE_PENALTY * inverse.trace())
    )
    std_errors = np.sqrt(residual_sum_squares / degrees_of_freedom * inverse.diagonal())
    return [
        {
            "itemid": int(token.removeprefix(ITEM_TOKEN_PREFIX)),
            "effect": effect,
            "standard_error": std_error,
        }
        for token, effect, std_error in zip(vocabulary.to_pylist(), effects, std_errors)
        if token.startswith(ITEM_TOKEN_PREFIX)
    ]


def estimate_item_win_effects(
    items: DataFrame, games: DataFrame, game_items: DataFrame
) -> DataFrame:
    """Return each item's ``holders`` count, raw ``win_rate``, and adjusted ``effect`` with its ``standard_error``.

    An effect of 0.02 means two more wins per hundred games. It is NULL if it cannot be estimated
    because every participant holds the item or all games have the same outcome.
    """
    controls = tokens(
        champion=col("championid"),
        role=col("participant_role"),
        gold=floor(pace("gold_earned") / GOLD_BUCKET_WIDTH),
        length=duration_bucket(),
    )
    item_tokens = transform(
        "itemids", lambda itemid: concat(lit(ITEM_TOKEN_PREFIX), itemid)
    )
    examples = materialize(
        games.filter(
            "championid IS NOT NULL AND gold_earned IS NOT NULL AND duration > 0"
        )
        .join(collect_baskets(items), "participantid")
        .select(
            "itemids",
            is_win().cast("double").alias("label"),
            concat(item_tokens, controls).alias("tokens"),
        )
    )
    effects = games.sparkSession.createDataFrame(
        pa.Table.from_pylist(_fit_effects(examples), EFFECT_SCHEMA)
    )
    return (
        examples.select(explode("itemids").alias("itemid"), "label")
        .groupBy("itemid")
        .agg(count("*").alias("holders"), avg("label").alias("win_rate"))
        .join(effects, "itemid", "left")
        .join(game_items, "itemid", "left")
        .select(
            "itemid",
            "item_name",
            "gold_cost",
            "holders",
            "win_rate",
            "effect",
            "standard_error",
        )
    )
