"""Parse and validate match, listing and account documents from the response log.

Parsing is the most expensive step of a load, and Spark does not push joins below it. Jobs that
need only a subset of the documents should filter the responses before passing them in.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    from_json,
    schema_of_variant,
    struct,
    when,
)

from matchlake.functions import strict_json as strict
from matchlake.functions.ids import match_key
from matchlake.functions.logic import prevent_pushdown, first_matching_label
from matchlake.functions.requests import OK
from matchlake.functions.strict_json import JsonField

ACCEPTED, EMPTY = "accepted", "empty"

# Champions, statistics and items in this game mode are not comparable with those of other modes.
SPECIAL_MODE = "STRAWBERRY"

# API field mappings for a match's `info` object and each of its participants.
HEADER_FIELDS = (
    JsonField("platformId", "string", "platform"),
    JsonField("gameId", "bigint", "game_id"),
    JsonField("gameCreation", "bigint", "match_time"),
    JsonField("gameDuration", "double", "duration"),
    JsonField("queueId", "bigint", "queueid"),
    JsonField("gameVersion", "string", "gameversion"),
    JsonField("gameMode", "string", "game_mode"),
)
ENTRY_FIELDS = (
    JsonField("puuid", "string", "puuid"),
    JsonField("riotIdGameName", "string", "gamename"),
    JsonField("riotIdTagline", "string", "tagline"),
    JsonField("championId", "bigint", "championid"),
    JsonField("teamPosition", "string", "participant_role"),
    JsonField("goldEarned", "int", "gold_earned"),
    JsonField("totalDamageDealtToChampions", "int", "damage_dealt_to_champions"),
    JsonField("totalHeal", "int", "total_healing"),
    JsonField("kills", "int", "kills"),
    JsonField("deaths", "int", "deaths"),
    JsonField("assists", "int", "assists"),
    JsonField("visionScore", "int", "vision_score"),
    JsonField("win", "boolean", "win"),
)
ITEM_SLOT_FIELDS = tuple(
    JsonField(f"item{slot}", "bigint", f"item{slot}") for slot in range(7)
)
PARTICIPANT_FIELDS = ENTRY_FIELDS + ITEM_SLOT_FIELDS

ACCOUNT_SCHEMA = "puuid string"
LISTING_SCHEMA = "array<string>"
MATCH_SCHEMA = f"info struct<{strict.fields_to_schema(HEADER_FIELDS)}, participants array<struct<{strict.fields_to_schema(PARTICIPANT_FIELDS)}>>>"
PARTICIPANTS_TYPE = (
    "array<struct<"
    + ", ".join(f"{field.column} {field.type}" for field in PARTICIPANT_FIELDS)
    + ">>"
)
INFO_SHAPE = strict.variant_object_schema(
    strict.field_keys(HEADER_FIELDS),
    participants=f"array<{strict.variant_object_schema(strict.field_keys(PARTICIPANT_FIELDS))}>",
)


def filter_successful_responses(responses: DataFrame, *kinds: str) -> DataFrame:
    """Return responses of the given kinds with HTTP status 200."""
    return responses.filter(col("kind").isin(*kinds) & (col("status") == OK))


@cache
def _match_verdict() -> Column:
    """Return the first failed check, or ``accepted``, based on the ``document``, ``info`` and ``typed`` columns.

    The expression is cached because building it takes on the order of a thousand JVM calls.
    """
    document = col("document")
    info = col("info")
    decode_failed = strict.decode_failed(col("typed"))
    entries = info["participants"]
    is_special_mode = strict.equals_json_string(info["gameMode"], SPECIAL_MODE)
    # The full document is only re-inspected in the rare case that the participants array is NULL.
    entries_missing = entries.isNull()
    has_info = strict.has(document, "$.info")
    info_text = strict.at(document, "$.info", "string")

    def has_missing_key(entry: Column) -> Column:
        return entry.isNotNull() & (
            strict.has_missing_fields(entry, ENTRY_FIELDS)
            | (strict.has_missing_fields(entry, ITEM_SLOT_FIELDS) & ~is_special_mode)
        )

    def has_wrong_type(entry: Column) -> Column:
        return entry.isNull() | strict.has_coerced_fields(entry, ENTRY_FIELDS)

    info_has_missing_key = (
        strict.has_missing_fields(info, HEADER_FIELDS)
        | (entries_missing & ~strict.has(document, "$.info.participants"))
        | exists(entries, has_missing_key)
    )
    has_null_puuid = exists(entries, lambda entry: strict.is_json_null(entry["puuid"]))
    failure_conditions = {
        "unparsable": entries_missing
        & strict.at(document, "$", strict.ANY_OBJECT).isNull(),
        EMPTY: entries_missing
        & when(info.isNull(), has_info & info_text.isNull()).otherwise(
            info_text == "{}"
        ),
        "missing_key": when(info.isNull(), ~has_info).otherwise(info_has_missing_key),
        "wrong_type": entries_missing
        | decode_failed
        | strict.has_coerced_fields(info, HEADER_FIELDS)
        | exists(entries, has_wrong_type),
        "null_id": strict.is_json_null(info["platformId"])
        | strict.is_json_null(info["gameId"])
        | has_null_puuid,
    }
    return first_matching_label(failure_conditions, otherwise=ACCEPTED)


def parse_match_bodies(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Validate and decode the match document in each row's ``body``.

    Returns the ``keep`` columns and a ``verdict``: unparsable, empty, missing_key, wrong_type,
    null_id or accepted. Accepted documents have their header columns and an array of
    ``participants``; all others retain their original ``body`` instead.
    """
    body = col("body")
    document = col("document")
    verdict = _match_verdict()
    validated_df = (
        df.withColumns(
            {
                "document": strict.prepare_json(body),
                "typed": strict.decode(body, MATCH_SCHEMA),
            }
        )
        .withColumn("info", strict.at(document, "$.info", INFO_SHAPE))
        .select(
            *keep,
            body,
            prevent_pushdown(struct(verdict.alias("verdict"), "typed.info")).alias(
                "outcome"
            ),
        )
    )
    header_columns = {
        field.column: col(f"outcome.info.{field.key}") for field in HEADER_FIELDS
    }
    decoded_columns = {
        "matchid": match_key(
            header_columns.pop("platform"), header_columns.pop("game_id")
        ),
        **header_columns,
        "participants": col("outcome.info.participants").cast(PARTICIPANTS_TYPE),
    }
    is_accepted = col("outcome.verdict") == ACCEPTED
    return validated_df.select(
        *keep,
        "outcome.verdict",
        *(
            when(is_accepted, value).alias(name)
            for name, value in decoded_columns.items()
        ),
        when(~is_accepted, body).alias("body"),
    )


def validate_match_responses(responses: DataFrame) -> DataFrame:
    """Parse all successful match responses and add their validation ``verdict``.

    ``requested`` is the match ID from the request. ``matchid`` comes from the document and may differ.
    """
    match_responses = filter_successful_responses(responses, "match").withColumnRenamed(
        "matchid", "requested"
    )
    return parse_match_bodies(match_responses, keep=["seq", "received_at", "requested"])


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("verdict") == ACCEPTED).drop("verdict", "body")


def match_documents(responses: DataFrame) -> DataFrame:
    """Return the valid match documents, including duplicates."""
    return filter_accepted(validate_match_responses(responses))


def _parse_listing_ids() -> Column:
    """Parse the match IDs from a listing response; NULL if the response is invalid."""
    body = col("body")
    is_id_list = schema_of_variant(
        strict.at(strict.prepare_json(body), "$", "variant")
    ).isin("ARRAY<STRING>", "ARRAY<VOID>")
    is_valid = col("puuid").isNotNull() & col("page_start").isNotNull() & is_id_list
    return when(is_valid, from_json(body, LISTING_SCHEMA))


def _parse_account_puuid() -> Column:
    """Parse the player ID from an account response; NULL if the response is invalid."""
    body = col("body")
    raw_puuid = strict.at(strict.prepare_json(body), "$.puuid", "variant")
    return when(strict.is_text(raw_puuid), from_json(body, ACCOUNT_SCHEMA)["puuid"])


def validate_listings(responses: DataFrame) -> DataFrame:
    """Parse all successful listing responses. Valid rows get ``matchids``; malformed rows retain their ``body``."""
    page_columns = [
        "seq",
        "received_at",
        "puuid",
        "page_start",
        "page_size",
        prevent_pushdown(_parse_listing_ids()).alias("matchids"),
    ]
    validated_df = filter_successful_responses(responses, "listing").select(
        *page_columns, "body"
    )
    return validated_df.withColumn("body", when(col("matchids").isNull(), col("body")))


def listing_documents(responses: DataFrame) -> DataFrame:
    """Return the valid pages of players' match listings. ``matchids`` is newest first and may contain nulls."""
    return validate_listings(responses).filter("matchids IS NOT NULL").drop("body")


def account_documents(responses: DataFrame) -> DataFrame:
    """Return the valid account lookups: the requested ``gamename`` and ``tagline``, and the resolved ``puuid``."""
    lookup_columns = [
        "seq",
        "gamename",
        "tagline",
        prevent_pushdown(_parse_account_puuid()).alias("puuid"),
    ]
    return (
        filter_successful_responses(responses, "account")
        .select(*lookup_columns)
        .filter("puuid IS NOT NULL")
    )


def find_malformed_accounts(responses: DataFrame) -> DataFrame:
    """Return successful account responses that fail validation."""
    return filter_successful_responses(responses, "account").filter(
        _parse_account_puuid().isNull()
    )
