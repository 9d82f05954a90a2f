"""Item reports: builds, spending and win rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from matchlake.functions.ids import parse_patch
from matchlake.functions.measures import win_rate_aggregates, total
from matchlake.operators.itemsets import find_frequent_itemsets
from matchlake.operators.joins import attach
from matchlake.operators.merge import last_per
from matchlake.sources.catalogs import get_catalog_documents, explode_catalog_entries

FINISHED_ITEM_DEPTH = 3
TOP_BUILDS = 3
MIN_SUPPORT_DENOMINATOR = 200
NUM_ITEM_SLOTS = 7


def _format_item_ids(itemids: Column | str) -> Column:
    return concat_ws(",", sort_array(itemids).cast("array<string>"))


def collect_baskets(items: DataFrame) -> DataFrame:
    """Collect the distinct ``itemids`` of each participant with at least one item."""
    valid_items = items.dropna(subset=["participantid", "itemid"])
    return valid_items.groupBy("participantid").agg(
        collect_set("itemid").alias("itemids")
    )


def collect_builds(items: DataFrame, game_items: DataFrame) -> DataFrame:
    """Return each participant's ``build``: their distinct finished item ids, sorted and comma-separated."""
    finished_items = game_items.filter(col("item_depth") >= FINISHED_ITEM_DEPTH)
    baskets = collect_baskets(items.join(finished_items, "itemid", "left_semi"))
    return baskets.select("participantid", _format_item_ids("itemids").alias("build"))


def item_performance(
    items: DataFrame, participants: DataFrame, game_items: DataFrame
) -> DataFrame:
    """Compute the hold rate and the win rate with and without the item, per champion and item."""
    # Append a null item to every basket to compute the champion totals in the same pass.
    champion_window = Window.partitionBy("championid")
    is_total = col("itemid").isNull()
    total_games, total_wins = (
        F.max(when(is_total, col(name))).over(champion_window)
        for name in ("games", "wins")
    )
    metrics = {
        "holders": col("games"),
        "hold_rate": col("games") / total_games,
        "win_rate_without": try_divide(
            total_wins - col("wins"), total_games - col("games")
        ),
    }
    return (
        collect_baskets(items)
        .join(participants.filter("championid IS NOT NULL"), "participantid")
        .withColumn("itemid", explode(array_append("itemids", lit(None))))
        .groupBy("championid", "itemid")
        .agg(*win_rate_aggregates())
        .withColumns(metrics)
        .filter(~is_total)
        .join(game_items, "itemid", "left")
        .select(
            "championid",
            "itemid",
            "item_name",
            "holders",
            "hold_rate",
            "win_rate",
            "win_rate_without",
        )
    )


def champion_top_builds(
    items: DataFrame,
    participants: DataFrame,
    game_items: DataFrame,
    top_n: int = TOP_BUILDS,
) -> DataFrame:
    """Return each champion's ``top_n`` most played builds, breaking ties by most wins, then by build string."""
    rank_window = Window.partitionBy("championid").orderBy(
        desc("games"), desc("wins"), "build"
    )
    return (
        collect_builds(items, game_items)
        .join(participants.filter("championid IS NOT NULL"), "participantid")
        .groupBy("championid", "build")
        .agg(*win_rate_aggregates())
        .withColumn("build_rank", row_number().over(rank_window))
        .filter(col("build_rank") <= top_n)
        .select("championid", "build_rank", "build", "games", "wins")
    )


def frequent_item_sets(
    items: DataFrame, support_denominator: int = MIN_SUPPORT_DENOMINATOR
) -> DataFrame:
    """Find itemsets of two to seven items with support of at least ``1 / support_denominator``, with exact counts."""
    itemsets = find_frequent_itemsets(
        collect_baskets(items).select("itemids"),
        support_denominator,
        max_size=NUM_ITEM_SLOTS,
    ).filter("size(members) >= 2")
    return itemsets.select(
        _format_item_ids("members").alias("item_set"),
        size("members").alias("set_size"),
        "baskets",
        "support",
    )


def tag_spending(
    items: DataFrame,
    participants: DataFrame,
    game_items: DataFrame,
    item_tags: DataFrame,
    champion_tags: DataFrame,
) -> DataFrame:
    """Aggregate gold spent by champion tag and item tag.

    Item rows are pre-aggregated per champion and item, so only that small table is joined to the tags.
    """
    participant_items = items.join(participants, "participantid")
    purchases = participant_items.groupBy("championid", "itemid").agg(
        count("*").alias("bought")
    )
    tags_by_item = item_tags.groupBy("itemid").agg(
        collect_set("item_tag").alias("tags")
    )
    # Append a null tag to every purchase to compute the total spend per champion tag.
    tags_and_total = array_append(coalesce("tags", array()), lit(None))
    total_gold = F.max(when(col("item_tag").isNull(), col("gold"))).over(
        Window.partitionBy("champion_tag")
    )
    return (
        purchases.join(champion_tags.dropna().distinct(), "championid")
        .join(game_items, "itemid", "left")
        .join(tags_by_item, "itemid", "left")
        .withColumn("item_tag", explode(tags_and_total))
        .groupBy("champion_tag", "item_tag")
        .agg(
            F.sum("bought").alias("item_rows"),
            total(col("bought") * col("gold_cost")).alias("gold"),
        )
        .withColumn("gold_share", try_divide("gold", total_gold))
        .filter("item_tag IS NOT NULL")
    )


def _patch_sort_key(version: Column) -> Column:
    """Encode a patch version as a single number that sorts by (major, minor)."""
    major, minor = parse_patch(version)
    return major.cast("bigint") * 10**9 + minor


def price_history(catalog_responses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of item prices.

    Each ``price`` is valid for patches in [``since``, ``until``). ``until`` is NULL for the current price.
    """
    catalogs = (
        get_catalog_documents(catalog_responses, ["items"])
        .withColumn("since", _patch_sort_key(col("catalog_version")))
        .filter("since IS NOT NULL")
    )
    item_window = Window.partitionBy("itemid").orderBy("since")
    return (
        explode_catalog_entries(last_per(catalogs, ["since"], ["seq"]))
        .selectExpr("id AS itemid", "since", "gold_cost AS price")
        .dropna()
        .withColumn(
            "is_change", ~col("price").eqNullSafe(lag("price").over(item_window))
        )
        .filter("is_change")
        .select(
            "itemid", "price", "since", lead("since").over(item_window).alias("until")
        )
    )


def inventory_cost_at_patch(
    items: DataFrame,
    participants: DataFrame,
    matches: DataFrame,
    catalog_responses: DataFrame,
) -> DataFrame:
    """Compute each participant's inventory cost using the latest known prices as of the match's patch."""
    match_patch = col("played_at")
    patches = matches.select(
        "matchid", _patch_sort_key(col("gameversion")).alias("played_at")
    ).dropna()
    prices = price_history(catalog_responses).withColumnRenamed("itemid", "priced_item")
    is_effective = (col("since") <= match_patch) & (
        col("until").isNull() | (match_patch < col("until"))
    )
    # Hint a sort-merge join: item rows compress so well that Spark would otherwise broadcast the largest table.
    participant_patches = (
        participants.join(patches, "matchid")
        .select("participantid", match_patch)
        .hint("merge")
    )
    return (
        attach(items, participant_patches, ["participantid"], "inner")
        .join(prices, (col("itemid") == col("priced_item")) & is_effective, "left")
        .groupBy("participantid")
        .agg(
            count("*").alias("item_rows"),
            count_if(col("price").isNull()).alias("unpriced_rows"),
            total("price").alias("cost"),
        )
    )
