"""Metrics shared by all reports, defined over participant rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, greatest, lit


def is_win() -> Column:
    """Return whether a row is a win. A NULL result counts as a loss."""
    return coalesce("win", lit(False))


def win_rate_aggregates() -> list[Column]:
    """Return the ``games``, ``wins`` and ``win_rate`` aggregate expressions."""
    games, wins = count("*"), count_if("win")
    return [games.alias("games"), wins.alias("wins"), (wins / games).alias("win_rate")]


def kda_ratio(kills: Column, deaths: Column, assists: Column) -> Column:
    """Compute the kill-death-assist ratio from totals. Zero deaths count as one; NULL kills or assists give NULL."""
    return (kills + assists) / greatest(deaths, lit(1))


def kda_aggregate() -> Column:
    """Return an aggregate expression that computes ``kda`` from a group's totals."""
    return kda_ratio(F.sum("kills"), F.sum("deaths"), F.sum("assists")).alias("kda")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of NULL when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
