"""Approximate reports using mergeable sketches, where exact results would shuffle every row many times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from matchlake.functions.times import utc_day
from matchlake.reports.facts import with_game_month
from matchlake.reports.items import collect_builds
from matchlake.schemas import STATISTICS
from matchlake.sources.scratch import materialize

ACTIVE_DAYS = 30
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 buckets give distinct counts a standard error of 0.8%.
LOG_SKETCH_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# With this many counters, the error in a build's count is at most 0.022% of all participants.
MAX_TRACKED_BUILDS = 10_000
MIN_POPULAR_SHARE = 0.00075
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
SKETCH_MERGE_PARTITIONS = 128


def approx_active_players(games: DataFrame) -> DataFrame:
    """Estimate daily and rolling 30-day active players per UTC day, with an exact game count."""
    daily_sketches = (
        with_game_month(games)
        .groupBy(utc_day(col("match_time")).alias("day"))
        .agg(
            count("*").alias("games"),
            hll_sketch_agg(_to_sketch_key("puuid"), LOG_SKETCH_SIZE).alias("players"),
        )
    )
    is_same_day = col("ahead") == 0
    return (
        daily_sketches.withColumn(
            "ahead", explode(sequence(lit(0), lit(ACTIVE_DAYS - 1)))
        )
        .groupBy(date_add("day", "ahead").alias("match_day"))
        .agg(
            F.max(when(is_same_day, col("games"))).alias("games"),
            F.max(when(is_same_day, hll_sketch_estimate("players"))).alias(
                "players_1d"
            ),
            hll_sketch_estimate(hll_union_agg("players")).alias("players_30d"),
        )
        .filter("games IS NOT NULL")
    )


def _to_sketch_key(col_name: str) -> Column:
    """Hash a string column to a number, because sketches ignore empty strings."""
    return xxhash64(col_name)


def approx_stat_quantiles(participants: DataFrame) -> DataFrame:
    """Estimate four quantiles per champion and statistic, with an exact count of non-null values."""
    summaries = [
        struct(
            lit(name).alias("statistic"),
            count(name).alias("value_count"),
            percentile_approx(name, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for name in STATISTICS
    ]
    return (
        participants.filter("championid IS NOT NULL")
        .groupBy("championid")
        .agg(array(*summaries).alias("summaries"))
        .select("championid", inline("summaries"))
        .filter("value_count > 0")
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_popular_builds(items: DataFrame, game_items: DataFrame) -> DataFrame:
    """Return frequent builds with their estimated ``holders``, out of ``total`` participants with a build.

    Every build with at least 0.1% support is reported, and none below 0.05%. A frequent-items sketch
    finds them without shuffling the long tail of rare builds.
    """
    sketch = expr(f"approx_top_k_accumulate(build, {MAX_TRACKED_BUILDS})")
    counts = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_BUILDS}), {MAX_TRACKED_BUILDS})"
    )
    return (
        collect_builds(items, game_items)
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        # Without a grouping key, Spark fails to combine the sketches when a partition is empty.
        .groupBy(lit("all"))
        .agg(counts.alias("counts"), F.sum("total").alias("total"))
        .select(inline("counts").alias("build", "holders"), "total")
        .filter(col("holders") >= MIN_POPULAR_SHARE * col("total"))
    )


def approx_champion_overlap(participants: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the player sets for each pair of played champions.

    Players are aggregated into one theta sketch per champion, so the self-join is on sketches, not player rows.
    """
    valid_participants = participants.dropna(subset=["puuid", "championid"])
    sketches = materialize(
        valid_participants.groupBy("championid").agg(
            theta_sketch_agg(_to_sketch_key("puuid"), LOG_SKETCH_SIZE).alias("players")
        )
    )
    champion_ids = sketches.agg(collect_list("championid")).scalar()
    left, right = (
        sketches.toDF(f"champion_{suffix}", f"players_{suffix}") for suffix in "ab"
    )
    a, b = col("players_a"), col("players_b")
    union_size = (
        theta_sketch_estimate(a) + theta_sketch_estimate(b) - col("both_players")
    )
    return (
        left.repartition(
            participants.sparkSession.sparkContext.defaultParallelism, "champion_a"
        )
        .withColumn("others", champion_ids)
        .withColumn("champion_b", explode("others"))
        .filter("champion_a < champion_b")
        .join(right, "champion_b")
        .withColumn("both_players", theta_sketch_estimate(theta_intersection(a, b)))
        .select(
            "champion_a",
            "champion_b",
            union_size.alias("either_players"),
            "both_players",
        )
    )
