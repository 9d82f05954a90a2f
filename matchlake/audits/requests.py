"""Audit the fetcher's request logs for failures, retries, redundant requests and ingestion lag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from matchlake.functions.measures import total
from matchlake.functions.requests import response_outcome, retry_wait_seconds
from matchlake.functions.times import epoch_micros, epoch_millis, floor_div
from matchlake.operators.joins import attach
from matchlake.operators.merge import first_per, union_all
from matchlake.operators.ordered import Ordering, count_before, previous_row, sum_before
from matchlake.schemas import Table
from matchlake.sources.documents import (
    ACCEPTED,
    parse_match_bodies,
    filter_successful_responses,
)
from matchlake.sources.scratch import materialize

REQUEST_COLUMNS = (
    "kind",
    "gamename",
    "tagline",
    "puuid",
    "page_start",
    "page_size",
    "matchid",
)
MAX_LAG_MS = 2**63 - 1


def triage_responses(logs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each response's ``outcome`` and the required wait before a retry."""
    outcome_columns = [
        response_outcome().alias("outcome"),
        retry_wait_seconds().alias("wait_seconds"),
    ]
    return union_all(
        log_df.select(
            lit(table.name).alias("source"), "seq", "kind", "status", *outcome_columns
        )
        for table, log_df in logs.items()
    )


def request_retries(responses: DataFrame) -> DataFrame:
    """Return one row per retry chain of a request. A chain ends at the first non-retryable response.

    ``wait_seconds`` is the total backoff the service requested between attempts, and ``early_retries``
    counts the retries whose response arrived before the backoff had elapsed.
    """
    attempts_df = responses.select(
        *REQUEST_COLUMNS,
        "seq",
        "status",
        epoch_micros(col("received_at")).alias("micros"),
        retry_wait_seconds().alias("wait"),
    )
    request_ordering = Ordering(REQUEST_COLUMNS, order=["micros", "seq"])
    chains_df = request_ordering.look_back(
        request_ordering.slice(attempts_df),
        chain=count_before(col("wait").isNull()),
        last=previous_row("micros", "wait"),
    )
    # The response preceding a chain's first attempt ended the previous chain, so its wait is NULL.
    arrival_order = struct(*request_ordering.order)
    required_wait = col("last.wait").cast("bigint")
    return (
        chains_df.groupBy(*REQUEST_COLUMNS, "chain")
        .agg(
            min_by("seq", arrival_order).alias("first_seq"),
            count("*").alias("attempts"),
            max_by("status", arrival_order).alias("final_status"),
            floor_div(F.max("micros") - F.min("micros"), 1000).alias("elapsed_ms"),
            total(required_wait).alias("wait_seconds"),
            count_if(
                col("micros") - col("last.micros") < required_wait * 1_000_000
            ).alias("early_retries"),
        )
        .select(
            "first_seq",
            "kind",
            "attempts",
            "final_status",
            "elapsed_ms",
            "wait_seconds",
            "early_retries",
        )
    )


def redundant_fetches(responses: DataFrame, participants: DataFrame) -> DataFrame:
    """Count, per match, the fetches made when it was already stored or a valid response had already been received."""
    # Compare bodies by SHA-256 digest to avoid shuffling them.
    hashed_df = (
        filter_successful_responses(responses, "match")
        .filter("matchid IS NOT NULL")
        .selectExpr(
            "seq",
            "matchid AS requested",
            "body",
            "octet_length(body) AS bytes",
            "sha2(body, 256) AS digest",
        )
    )
    fetches_df = materialize(
        parse_match_bodies(
            hashed_df, keep=["seq", "requested", "bytes", "digest"]
        ).select("seq", col("requested").alias("matchid"), "bytes", "digest", "verdict")
    )
    stored_df = participants.select("matchid", lit(True).alias("was_stored")).distinct()
    match_status_df = (
        fetches_df.groupBy("matchid")
        .agg(F.min(when(col("verdict") == ACCEPTED, col("seq"))).alias("first_valid"))
        .join(stored_df, "matchid", "left")
        .fillna({"was_stored": False})
    )
    is_redundant = col("was_stored") | (col("seq") > col("first_valid"))
    return (
        attach(fetches_df, match_status_df, ["matchid"])
        .groupBy("matchid", "was_stored")
        .agg(
            count("*").alias("fetches"),
            count_if(is_redundant).alias("redundant"),
            total(when(is_redundant, col("bytes"))).alias("redundant_bytes"),
            count_distinct("digest").alias("distinct_bodies"),
        )
        .filter("redundant > 0")
    )


def ingest_lag(documents: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum lag from match time to first ingestion, per ingestion day."""
    first_arrivals_df = first_per(
        documents.select("matchid", "seq", "received_at", "match_time"),
        ["matchid"],
        ["seq"],
    )
    lag_ms = coalesce(
        try_subtract(epoch_millis(col("received_at")), "match_time"), lit(MAX_LAG_MS)
    )
    lag_ordering = Ordering(["run_day"], order=["lag"])
    histogram_df = lag_ordering.slice(
        first_arrivals_df.filter("match_time IS NOT NULL")
        .groupBy(col("received_at").cast("date").alias("run_day"), lag_ms.alias("lag"))
        .agg(count("*").alias("matches"))
    )
    daily_counts_df = histogram_df.groupBy("run_day").agg(
        F.sum("matches").alias("match_count")
    )
    cumulative_df = attach(
        lag_ordering.look_back(histogram_df, younger=sum_before(col("matches"))),
        daily_counts_df,
        ["run_day"],
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * (col("younger") + col("matches")) >= percent * col(
            "match_count"
        )
        return F.min(when(reaches_percentile, col("lag")))

    return cumulative_df.groupBy("run_day", "match_count").agg(
        percentile(50).alias("median_lag_ms"),
        percentile(95).alias("p95_lag_ms"),
        F.max("lag").alias("max_lag_ms"),
    )
