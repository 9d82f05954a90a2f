"""Match reports: duration distribution and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    min_by,
    struct,
    try_add,
)

from matchlake.functions.ids import parse_queue_id
from matchlake.functions.times import utc_day
from matchlake.operators.ordered import Ordering, sum_before

BUCKET_SECONDS = 300


def match_distribution(
    matches: DataFrame, queues: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Count matches per queue and duration bucket, with each bucket's share of the queue's matches."""
    counts = matches.groupBy(
        parse_queue_id(col("queueid")).alias("queue"),
        floor(col("duration") / bucket_seconds).alias("bucket"),
    ).agg(count("*").alias("match_count"))
    share = col("match_count") / F.sum("match_count").over(Window.partitionBy("queue"))
    return (
        counts.withColumn("queue_share", share)
        .join(queues.withColumnRenamed("queueid", "queue"), "queue", "left")
        .select(
            "queue",
            "bucket",
            "queue_name",
            "queue_description",
            "match_count",
            "queue_share",
        )
    )


def peak_concurrency(matches: DataFrame) -> DataFrame:
    """Compute the number of match starts per UTC day and the peak concurrency at any of those starts.

    Uses a sweep line (a running total over start and end events) to avoid a self-join on matches.
    """
    start_time = col("match_time")
    end_time = greatest(
        ceil(start_time + 1000 * col("duration")), try_add(start_time, lit(1))
    )
    events = (
        matches.filter("match_time IS NOT NULL AND duration > 0")
        .select(start_time, end_time.alias("over_at"))
        .selectExpr("stack(2, match_time, 1, over_at, -1) AS (instant, step)")
        .groupBy("instant")
        .agg(count_if(col("step") > 0).alias("starts"), F.sum("step").alias("change"))
    )
    time_ordering = Ordering(keys=[], order=["instant"])
    concurrency = col("running_before") + col("change")
    return (
        time_ordering.look_back(
            time_ordering.slice(events), running_before=sum_before(col("change"))
        )
        .filter("starts > 0")
        .groupBy(utc_day(col("instant")).alias("match_day"))
        .agg(
            F.sum("starts").alias("started"),
            F.max(concurrency).alias("peak"),
            min_by("instant", struct(-concurrency, "instant")).alias("peak_time"),
        )
    )
