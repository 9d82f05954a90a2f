"""Streaming check that the matches discovered in listings are subsequently fetched."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, lit, struct, when

from matchlake.functions.times import epoch_micros, floor_div
from matchlake.operators.frontier import explode_listings
from matchlake.operators.joins import attach, restrict
from matchlake.operators.merge import find_new_rows
from matchlake.operators.ordered import Ordering, max_before
from matchlake.schemas import Field, Table
from matchlake.sources.changes import Changes
from matchlake.sources.documents import listing_documents, match_documents
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.journal import process_available_increments

FOLLOW_UP_MINUTES = 60

_EVENT_FIELDS = (
    Field("seq", "bigint"),
    Field("matchid", "string"),
    Field("micros", "bigint"),
)
MATCH_FETCHES = Table("match_fetches", _EVENT_FIELDS)
LISTING_FETCHES = Table(
    "listing_fetches",
    (*_EVENT_FIELDS, Field("fetch_seq", "bigint"), Field("delay_ms", "bigint")),
)


def pair_with_fetches(
    listed: DataFrame, fetches: DataFrame, within_minutes: int = FOLLOW_UP_MINUTES
) -> DataFrame:
    """As-of join each listed id to its first fetch from the listing's time until ``within_minutes`` later, if any.

    A regular join would pair all listings of a popular match with all of its fetches. Instead, both are
    unioned and ordered by descending time, so that a listing's fetch is the nearest preceding one.
    """
    fetch, micros = col("fetch"), col("micros")
    descending_time = Ordering(
        ["matchid"], order=["minus_micros", "is_listing", "minus_seq"]
    )
    events = (
        listed.withColumn("is_listing", lit(True))
        .unionByName(fetches.withColumn("is_listing", lit(False)))
        .withColumns({"minus_micros": -micros, "minus_seq": -col("seq")})
    )
    fetch_struct = when(
        ~col("is_listing"), struct("minus_micros", "minus_seq", "micros", "seq")
    )
    delay_us = fetch["micros"] - micros
    is_on_time = delay_us <= within_minutes * 60_000_000
    return (
        descending_time.look_back(
            descending_time.slice(events), fetch=max_before(fetch_struct)
        )
        .filter("is_listing")
        .withColumns(
            {
                "fetch_seq": when(is_on_time, fetch["seq"]),
                "delay_ms": when(is_on_time, floor_div(delay_us, 1000)),
            }
        )
        .select(*LISTING_FETCHES.columns)
    )


def stream_listing_fetches(
    warehouse: Warehouse, responses: DataFrame, participants: DataFrame
) -> DataFrame:
    """Incrementally update and return all unseen listed ids, each with its fetch within the hour, if any.

    Listings and fetches may arrive late or out of order. A run recomputes only the matches with new events.
    """
    event_columns = ["seq", "matchid", epoch_micros(col("received_at")).alias("micros")]
    listings = listing_documents(responses).withColumn(
        "matchids", array_distinct("matchids")
    )
    fetched = match_documents(responses).withColumn("matchid", col("requested"))
    # Fetch events are identified by a null puuid.
    listed_events = explode_listings(listings).select(*event_columns, "puuid")
    events = listed_events.unionByName(
        fetched.select(*event_columns), allowMissingColumns=True
    )

    def merge_batch(batch: DataFrame) -> Changes:
        def union_existing(df: DataFrame, table: Table) -> DataFrame:
            existing = restrict(warehouse[table], affected_ids, ["matchid"])
            return df.select(*MATCH_FETCHES.columns).unionByName(
                existing.select(*MATCH_FETCHES.columns)
            )

        affected_ids = batch.select("matchid").distinct()
        listed = find_new_rows(
            batch.filter("puuid IS NOT NULL"), participants, ["puuid", "matchid"]
        )
        fetches = batch.filter("puuid IS NULL")
        paired = pair_with_fetches(
            union_existing(listed, LISTING_FETCHES),
            union_existing(fetches, MATCH_FETCHES),
        )
        unaffected = attach(
            warehouse[LISTING_FETCHES], affected_ids, ["matchid"], "left_anti"
        )
        return Changes(
            replace={LISTING_FETCHES: unaffected.unionByName(paired)},
            append={MATCH_FETCHES: fetches},
        )

    process_available_increments(warehouse, LISTING_FETCHES.name, events, merge_batch)
    return warehouse[LISTING_FETCHES].drop("micros")
