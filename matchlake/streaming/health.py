"""Streaming health metrics for the game service, derived from its API responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, hour, lit

from matchlake.functions.measures import total
from matchlake.functions.requests import (
    OK,
    THROTTLED,
    UNAVAILABLE,
    response_outcome,
    retry_wait_seconds,
)
from matchlake.functions.times import epoch_micros, floor_div
from matchlake.operators.joins import attach
from matchlake.schemas import Field, Table
from matchlake.sources.changes import Changes
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.journal import process_available_increments

EPISODE_GAP_SECONDS = 60

_METRIC_COLUMNS = ("usable", "throttled", "unavailable", "failed", "wait_seconds")
RESPONSE_HEALTH = Table(
    "response_health",
    (
        Field("run_day", "date"),
        Field("hour_of_day", "int"),
        Field("kind", "string"),
        *(Field(name, "bigint") for name in _METRIC_COLUMNS),
    ),
    key=("run_day", "hour_of_day", "kind"),
)
THROTTLE_EPISODES = Table(
    "throttle_episodes",
    (
        Field("kind", "string"),
        *(
            Field(name, "bigint")
            for name in ("start_us", "end_us", "responses", "throttled")
        ),
    ),
)


def stream_response_health(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Incrementally update and return the response counts per UTC hour, kind and outcome."""
    status = col("status")
    received_at = col("received_at")
    flags = {
        "usable": status == OK,
        "throttled": status == THROTTLED,
        "unavailable": status == UNAVAILABLE,
    }
    increments = responses.select(
        received_at.cast("date").alias("run_day"),
        hour(received_at).alias("hour_of_day"),
        "kind",
        *(
            flag.cast("int").alias(name)
            for name, flag in (
                flags | {"failed": response_outcome() == "failed"}
            ).items()
        ),
        retry_wait_seconds().alias("wait_seconds"),
    )

    def merge_batch(batch: DataFrame) -> Changes:
        by_hour = (
            warehouse[RESPONSE_HEALTH].unionByName(batch).groupBy(*RESPONSE_HEALTH.key)
        )
        return Changes(
            replace={
                RESPONSE_HEALTH: by_hour.agg(
                    *(total(name).alias(name) for name in _METRIC_COLUMNS)
                )
            }
        )

    process_available_increments(
        warehouse, RESPONSE_HEALTH.name, increments, merge_batch
    )
    return warehouse[RESPONSE_HEALTH]


def _merge_bursts(bursts: DataFrame, gap_us: int) -> DataFrame:
    """Sessionize bursts by kind, merging those that overlap or are at most ``gap_us`` apart.

    Bursts are first pre-aggregated into time buckets of width ``gap_us``, so the size of a window
    partition depends on the time range covered and not on the number of responses.
    """
    sums = [F.sum(name).alias(name) for name in ("responses", "throttled")]
    aggregations = [
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        *sums,
    ]
    window = Window.partitionBy("kind").orderBy("start_us")
    previous_end_us = F.max("end_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy("kind", floor_div(col("start_us"), gap_us).alias("stretch"))
        .agg(*aggregations)
        .withColumn("opens", col("start_us") - previous_end_us > gap_us)
        .withColumn("episode", count_if("opens").over(window))
        .groupBy("kind", "episode")
        .agg(*aggregations)
    )


def stream_throttle_episodes(
    warehouse: Warehouse, responses: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Incrementally update and return the episodes of throttled and unavailable responses.

    An episode ends when its kind has no such response for more than ``gap_seconds``. A late
    response is counted at its event time and can merge two episodes into one.
    """
    gap_us = gap_seconds * 1_000_000
    received_us = epoch_micros(col("received_at"))
    bursts = responses.filter(response_outcome() == "retry").select(
        "kind",
        received_us.alias("start_us"),
        received_us.alias("end_us"),
        lit(1).alias("responses"),
        (col("status") == THROTTLED).cast("int").alias("throttled"),
    )

    def merge_batch(batch: DataFrame) -> Changes:
        time_ranges = batch.groupBy("kind").agg(
            F.min("start_us").alias("first_us"), F.max("end_us").alias("last_us")
        )
        existing = attach(warehouse[THROTTLE_EPISODES], time_ranges, ["kind"])
        is_affected = expr(
            f"(end_us >= first_us - {gap_us} AND start_us <= last_us + {gap_us}) IS TRUE"
        )
        affected, unaffected = (
            existing.filter(cond).select(*batch.columns)
            for cond in (is_affected, ~is_affected)
        )
        merged = _merge_bursts(affected.unionByName(batch), gap_us).drop("episode")
        return Changes(replace={THROTTLE_EPISODES: unaffected.unionByName(merged)})

    process_available_increments(warehouse, THROTTLE_EPISODES.name, bursts, merge_batch)
    bounds_ms = [
        floor_div(col(f"{bound}_us"), 1000).alias(f"{bound}_ms")
        for bound in ("start", "end")
    ]
    return warehouse[THROTTLE_EPISODES].select(
        "kind", *bounds_ms, "responses", "throttled"
    )
