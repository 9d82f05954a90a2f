"""Game features and the time-based train/test split shared by the models."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    floor,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from matchlake.functions.times import MILLIS_PER_DAY
from matchlake.schemas import STATISTICS

ROLES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")

# No match lasts this many seconds; a higher duration was recorded in milliseconds.
MAX_PLAUSIBLE_DURATION_SECONDS = 6 * 3600


def filter_complete_games(games: DataFrame) -> DataFrame:
    """Keep games that have all seven statistics and a positive duration."""
    return games.dropna(subset=list(STATISTICS)).filter("duration > 0")


def played_before(cutoff: datetime.date) -> Column:
    return (
        col("match_time") < (cutoff - datetime.date(1970, 1, 1)).days * MILLIS_PER_DAY
    )


def duration_minutes() -> Column:
    """Return the game duration in minutes, clamped to a minimum of 1."""
    duration = col("duration")
    seconds = when(
        duration > MAX_PLAUSIBLE_DURATION_SECONDS, duration / 1000
    ).otherwise(duration)
    return greatest(seconds / 60, lit(1.0))


def pace(statistic: str) -> Column:
    """Return a statistic's rate per 30 minutes, log-scaled so that a few outliers cannot dominate a fit."""
    return log1p(greatest(col(statistic), lit(0)) / duration_minutes() * 30)


def performance_features() -> Column:
    """Return an array of each statistic's ``pace`` and the log of the game duration."""
    return array(*map(pace, STATISTICS), log(duration_minutes()))


def duration_bucket() -> Column:
    """Bucket the game duration into five-minute intervals."""
    return floor(duration_minutes() / 5)


def tokens(**columns: Column) -> Column:
    """Encode categorical columns as an array of ``name=value`` strings, skipping nulls."""
    return array_compact(
        array(*(concat(lit(f"{name}="), value) for name, value in columns.items()))
    )
