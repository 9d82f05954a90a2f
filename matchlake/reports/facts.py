"""Participant facts joined to their dimensions, used as the base for the other reports."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from matchlake.functions.ids import parse_queue_id
from matchlake.functions.times import utc_month
from matchlake.operators.joins import attach
from matchlake.operators.short_ids import IdEncoder
from matchlake.schemas import (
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
from matchlake.sources.tables import Tables

DIMENSIONS = {
    "month": "all_months",
    "queue": "all_queues",
    "participant_role": "all_roles",
}


def games(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Inner-join participants to their matches, adding ``match_time`` and ``duration``."""
    return participants.join(
        matches.select("matchid", "match_time", "duration"), "matchid"
    )


def with_game_month(games: DataFrame) -> DataFrame:
    """Drop games with a null ``puuid`` or ``match_time`` and add the UTC ``month``."""
    return games.dropna(subset=["puuid", "match_time"]).withColumn(
        "month", utc_month(col("match_time"))
    )


def _coalesce_empty_array(col_name: str, element_type: str) -> Column:
    return coalesce(col_name, array().cast(f"array<{element_type}>")).alias(col_name)


def _build_item_lookup(tables: Tables) -> Column:
    """Build a map from item id to ``gold_cost`` and ``tags``. Catalog size is fixed, so every task gets a full copy."""
    tags = (
        tables[ITEM_TAGS]
        .dropna()
        .groupBy("itemid")
        .agg(collect_set("item_tag").alias("tags"))
    )
    entry = struct(
        "itemid", struct("gold_cost", _coalesce_empty_array("tags", "string"))
    )
    return (
        tables[ITEMS]
        .join(tags, "itemid", "full")
        .agg(map_from_entries(collect_list(entry)))
        .scalar()
    )


def _aggregate_inventories(tables: Tables) -> DataFrame:
    """Collect item ids per participant. Only the ids are shuffled; costs and tags are looked up afterwards."""
    return (
        tables[PARTICIPANT_ITEMS]
        .dropna(subset=["participantid", "itemid"])
        # collect_list sorts its input, and an input split of this table has far more rows than a shuffle partition.
        .repartition("participantid")
        .groupBy("participantid")
        .agg(sort_array(collect_list("itemid")).alias("itemids"))
    )


def _with_item_details(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``item_gold`` and ``item_tags`` by looking up each row's ``itemids``."""
    total_gold = aggregate(
        array_compact("held.gold_cost"),
        lit(0).cast("bigint"),
        lambda acc, cost: acc + cost,
    )
    return (
        rows.withColumn("catalog", _build_item_lookup(tables))
        .withColumn(
            "held",
            array_compact(transform("itemids", lambda itemid: col("catalog")[itemid])),
        )
        .withColumns(
            {
                "item_gold": total_gold,
                "item_tags": sort_array(array_distinct(flatten("held.tags"))),
            }
        )
    )


def participant_facts(tables: Tables) -> DataFrame:
    """Denormalize all nine stored tables into one wide row per participant.

    The queue comes from the match. Unmatched dimension attributes are null.
    """
    queue = parse_queue_id(col("queueid")).alias("queue")
    matches = tables[MATCHES].select(
        "matchid", "match_time", "duration", "gameversion", queue
    )
    champion_tags = (
        tables[CHAMPION_TAGS]
        .groupBy("championid")
        .agg(sort_array(collect_set("champion_tag")).alias("champion_tags"))
    )
    participant_cols = [name for name in PARTICIPANTS.columns if name != "queueid"]
    id_encoder = IdEncoder(tables[PARTICIPANTS])
    # The last shuffle co-locates each player's rows, so downstream aggregations see few distinct players per task.
    return (
        tables[PARTICIPANTS]
        .join(_aggregate_inventories(tables), "participantid", "left")
        .transform(id_encoder.shorten)
        .join(matches, "matchid", "left")
        .transform(_with_item_details, tables)
        .transform(id_encoder.restore, tables[PLAYERS])
        .join(tables[QUEUES].withColumnRenamed("queueid", "queue"), "queue", "left")
        .join(tables[CHAMPIONS], "championid", "left")
        .join(champion_tags, "championid", "left")
        .select(
            *participant_cols,
            *(
                "gamename",
                "tagline",
                "track_history",
                "match_time",
                "duration",
                "gameversion",
                "champion_name",
            ),
            *("queue", "queue_name", "queue_description"),
            _coalesce_empty_array("itemids", "bigint"),
            coalesce("item_gold", lit(0)).alias("item_gold"),
            _coalesce_empty_array("champion_tags", "string"),
            _coalesce_empty_array("item_tags", "string"),
        )
    )


def _expand_grouping_sets(rows: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row once per grouping set, nulling and flagging the rolled-up dimensions.

    Equivalent to the expansion in a cube, but preserves the input partitioning.
    """
    for dimension in dimensions:
        rollup_flag = DIMENSIONS[dimension]
        rows = rows.withColumn(rollup_flag, explode(lit([False, True])))
        rows = rows.withColumn(dimension, when(~col(rollup_flag), col(dimension)))
    return rows


def _count_distinct_players(rows: DataFrame) -> DataFrame:
    """Compute the exact distinct player count for every cube cell.

    Cells are deduplicated within each player's array of dimension combinations, whose size is bounded by the
    number of months, queues and roles. This avoids holding a copy of the player id for each cell in a task.
    """

    def build_cells(rollup_flags: tuple[bool, ...]) -> Column:
        def build_cell(values: Column) -> Column:
            flag_cols = (
                lit(flag).alias(name)
                for name, flag in zip(DIMENSIONS.values(), rollup_flags)
            )
            dim_cols = (
                when(lit(not flag), values[name]).alias(name)
                for name, flag in zip(DIMENSIONS, rollup_flags)
            )
            return struct(*flag_cols, *dim_cols)

        return sort_array(transform("played", build_cell))

    grouping_sets = product((False, True), repeat=len(DIMENSIONS))
    # Drop adjacent duplicates from the sorted array, because array_distinct is quadratic on structs.
    distinct_cells = F.filter(
        "cells", lambda cell, index: ~cell.eqNullSafe(get("cells", index - 1))
    )
    return (
        rows.groupBy("puuid")
        .agg(collect_set(struct(*DIMENSIONS)).alias("played"))
        .select(
            "puuid", explode(array(*map(build_cells, grouping_sets))).alias("cells")
        )
        .select("puuid", inline(distinct_cells))
        .groupBy(*DIMENSIONS.values(), *DIMENSIONS)
        .agg(count("puuid").alias("player_count"))
    )


def headline_figures(facts: DataFrame) -> DataFrame:
    """Compute games, wins and exact distinct match and player counts over a cube of month, queue and role.

    ``all_months``, ``all_queues`` and ``all_roles`` distinguish a rolled-up dimension from a null
    value. A built-in cube with both distinct counts would shuffle up to 16 copies of every row. Here
    players are expanded only after their shuffle, and matches only by role: a match has one month and
    one queue, so the match count is additive across those two dimensions.
    """
    group_cols = [*DIMENSIONS.values(), *DIMENSIONS]
    rows = facts.withColumn("month", utc_month(col("match_time")))
    player_counts = _count_distinct_players(rows)
    sums = [F.sum(name).alias(name) for name in ("games", "wins", "match_count")]
    totals = (
        _expand_grouping_sets(rows, "participant_role")
        .groupBy(*DIMENSIONS, "all_roles", "matchid")
        .agg(count("*").alias("games"), count_if("win").alias("wins"))
        .withColumn("match_count", col("matchid").isNotNull().cast("int"))
        .transform(_expand_grouping_sets, "month", "queue")
        .groupBy(*group_cols)
        .agg(*sums)
    )
    win_rate = (col("wins") / col("games")).alias("win_rate")
    return attach(totals, player_counts, group_cols).select(
        *group_cols, "games", "wins", win_rate, "match_count", "player_count"
    )
