"""Publish the dashboard datasets."""

from pyspark.sql import DataFrame

from matchlake.reports.champions import champion_performance
from matchlake.reports.facts import headline_figures, participant_facts
from matchlake.reports.matches import match_distribution
from matchlake.reports.players import (
    champion_pool_trend,
    performance_history,
    player_performance,
)
from matchlake.schemas import CHAMPIONS, MATCHES, PLAYERS, QUEUES
from matchlake.sources.changes import Changes
from matchlake.sources.warehouse import Warehouse


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Atomically replace all dashboard datasets and return the headline figures.

    The wide fact table is written first. The other datasets read the few columns they need from
    it, so participants are joined to their matches only once.
    """
    run = warehouse.begin("refresh_dashboard")
    facts = warehouse.write(run, "participant_facts", participant_facts(warehouse))
    datasets = {
        "player_performance": player_performance(facts, warehouse[PLAYERS]),
        "champion_pool_trend": champion_pool_trend(facts),
        "performance_history": performance_history(facts),
        "champion_performance": champion_performance(facts, warehouse[CHAMPIONS]),
        "match_distribution": match_distribution(warehouse[MATCHES], warehouse[QUEUES]),
        "headline_figures": headline_figures(facts),
    }
    warehouse.finish(run, Changes(replace=datasets))
    return warehouse.read("headline_figures")
