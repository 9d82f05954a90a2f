"""Entry points for the reports."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.queries.support import Source, open_tables, read_tables
from matchlake.reports import (
    champions,
    estimates,
    facts,
    items,
    matches,
    players,
    social,
    timelines,
)
from matchlake.schemas import (
    CATALOG_RESPONSES,
    CHAMPION_TAGS,
    CHAMPIONS,
    ITEM_TAGS,
    ITEMS,
    MATCHES,
    PARTICIPANT_ITEMS,
    PARTICIPANTS,
    PLAYERS,
    QUEUES,
)
from matchlake.sources.documents import match_documents


def _read_games(spark: SparkSession, data_dir: Source) -> DataFrame:
    return facts.games(*read_tables(spark, data_dir, PARTICIPANTS, MATCHES))


def participant_facts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Denormalize the nine tables into one wide row per participant."""
    return facts.participant_facts(open_tables(spark, data_dir))


def player_performance(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Summarize each player's results and averages."""
    return players.player_performance(
        *read_tables(spark, data_dir, PARTICIPANTS, PLAYERS)
    )


def champion_pool_trend(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank each player's champions by games played per month."""
    return players.champion_pool_trend(_read_games(spark, data_dir))


def performance_history(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each player's monthly results and cumulative win rate."""
    return players.performance_history(_read_games(spark, data_dir))


def player_retention(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute player retention by monthly cohort."""
    return players.player_retention(_read_games(spark, data_dir))


def role_percentiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank each player's KDA within each role."""
    return players.role_percentiles(*read_tables(spark, data_dir, PARTICIPANTS))


def player_recent_form(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each player's form over a rolling 20-game window."""
    return timelines.player_recent_form(_read_games(spark, data_dir))


def player_streaks(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find each player's longest and current streaks."""
    return timelines.player_streaks(_read_games(spark, data_dir))


def play_sessions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Group each player's games into sessions."""
    return timelines.play_sessions(_read_games(spark, data_dir))


def player_name_history(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Reconstruct each player's name history from the landed match documents."""
    return timelines.player_name_history(
        match_documents(open_tables(spark, data_dir).responses())
    )


def champion_performance(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each champion's popularity, win rate and KDA."""
    return champions.champion_performance(
        *read_tables(spark, data_dir, PARTICIPANTS, CHAMPIONS)
    )


def champion_patch_trend(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Track each champion's pick share and win rate across patches."""
    return champions.champion_patch_trend(
        *read_tables(spark, data_dir, PARTICIPANTS, MATCHES)
    )


def role_matchups(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each champion's win rate against each opponent in the same role."""
    return champions.role_matchups(*read_tables(spark, data_dir, PARTICIPANTS))


def champion_synergy(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each champion pair's win rate with the champions' individual win rates."""
    return champions.champion_synergy(*read_tables(spark, data_dir, PARTICIPANTS))


def match_distribution(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count matches by queue and five-minute duration bucket."""
    return matches.match_distribution(*read_tables(spark, data_dir, MATCHES, QUEUES))


def peak_concurrency(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute daily match starts and peak concurrent matches."""
    return matches.peak_concurrency(*read_tables(spark, data_dir, MATCHES))


def item_performance(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each champion's win rate with and without each item."""
    return items.item_performance(
        *read_tables(spark, data_dir, PARTICIPANT_ITEMS, PARTICIPANTS, ITEMS)
    )


def champion_top_builds(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List each champion's three most played sets of finished items."""
    return items.champion_top_builds(
        *read_tables(spark, data_dir, PARTICIPANT_ITEMS, PARTICIPANTS, ITEMS)
    )


def frequent_item_sets(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Mine frequent itemsets from participant inventories."""
    return items.frequent_item_sets(*read_tables(spark, data_dir, PARTICIPANT_ITEMS))


def tag_spending(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate gold spent by champion tag and item tag."""
    tables = read_tables(
        spark,
        data_dir,
        PARTICIPANT_ITEMS,
        PARTICIPANTS,
        ITEMS,
        ITEM_TAGS,
        CHAMPION_TAGS,
    )
    return items.tag_spending(*tables)


def inventory_cost_at_patch(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each participant's inventory cost using prices as of the match's patch."""
    tables = read_tables(
        spark, data_dir, PARTICIPANT_ITEMS, PARTICIPANTS, MATCHES, CATALOG_RESPONSES
    )
    return items.inventory_cost_at_patch(*tables)


def team_contribution(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each participant's share of their team's kills, damage and gold."""
    return social.team_contribution(*read_tables(spark, data_dir, PARTICIPANTS))


def frequent_teammates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the players who frequently play together."""
    return social.frequent_teammates(*read_tables(spark, data_dir, PARTICIPANTS))


def premade_groups(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find groups of players who frequently play on the same team."""
    return social.premade_groups(*read_tables(spark, data_dir, PARTICIPANTS))


def tracked_distance(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each player's distance to the nearest tracked player, in shared-match hops."""
    return social.tracked_distance(*read_tables(spark, data_dir, PARTICIPANTS, PLAYERS))


def crawl_priority(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Score players by how closely they are connected to tracked players."""
    return social.crawl_priority(*read_tables(spark, data_dir, PARTICIPANTS, PLAYERS))


def approx_active_players(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate daily and rolling 30-day active players."""
    return estimates.approx_active_players(_read_games(spark, data_dir))


def approx_stat_quantiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate the quantiles of each statistic for each champion."""
    return estimates.approx_stat_quantiles(*read_tables(spark, data_dir, PARTICIPANTS))


def approx_popular_builds(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find the most frequent builds with estimated counts."""
    return estimates.approx_popular_builds(
        *read_tables(spark, data_dir, PARTICIPANT_ITEMS, ITEMS)
    )


def approx_champion_overlap(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate the player overlap for each pair of champions."""
    return estimates.approx_champion_overlap(
        *read_tables(spark, data_dir, PARTICIPANTS)
    )
