"""Entry points for the streaming jobs. Rerunning a job with the same ``output_dir`` processes only new data."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.queries.support import open_job
from matchlake.schemas import PARTICIPANTS
from matchlake.streaming import health, ingest, listings, participants


def incremental_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new matches incrementally and return the participants added by the stream."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    ingest.incremental_ingest(warehouse, inputs.response_stream())
    return ingest.get_streamed_participants(warehouse)


def stream_response_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of usable, throttled and failed requests."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return health.stream_response_health(warehouse, inputs.response_stream())


def stream_throttle_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track episodes of rate limiting and outages."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return health.stream_throttle_episodes(warehouse, inputs.response_stream())


def stream_player_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each player's latest name by match time."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return participants.stream_player_names(warehouse, inputs.response_stream())


def stream_champion_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per champion over deduplicated participants."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return participants.stream_champion_totals(
        warehouse, inputs.response_stream(), inputs[PARTICIPANTS]
    )


def stream_listing_fetches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join previously unseen match ids from listings to their fetches within one hour."""
    inputs, warehouse = open_job(spark, data_dir, output_dir)
    return listings.stream_listing_fetches(
        warehouse, inputs.response_stream(), inputs[PARTICIPANTS]
    )
