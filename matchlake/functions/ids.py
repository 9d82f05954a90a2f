"""Column expressions for building keys and parsing catalog ids, queue ids and patch versions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, when

# Maps the service's alias queue ids to their canonical ids.
QUEUE_ALIASES = {710: 700}

_PATCH_PATTERN = r"\A([0-9]{1,9})\.([0-9]{1,9})(?:\.|\z)"


def match_key(platform: Column, game_id: Column) -> Column:
    return concat(platform, lit("_"), game_id.cast("string"))


def participant_key(puuid: Column, matchid: Column) -> Column:
    return concat(puuid, matchid)


def parse_catalog_id(text: Column) -> Column:
    """Parse a catalog id of 1 to 18 digits without padding; return NULL for anything else."""
    return when(text.rlike(r"\A(?:0|[1-9][0-9]{0,17})\z"), text.try_cast("bigint"))


def resolve_queue_alias(
    queueid: Column, aliases: Mapping[int, int] = QUEUE_ALIASES
) -> Column:
    return coalesce(
        *(
            when(queueid == alias, canonical_id)
            for alias, canonical_id in aliases.items()
        ),
        queueid
    )


def parse_queue_id(queueid: Column) -> Column:
    """Parse a match's queue id string into the canonical catalog queue id, or NULL if it is not an integer."""
    return resolve_queue_alias(
        when(queueid.rlike(r"\A[0-9]{1,18}\z"), queueid.try_cast("bigint"))
    )


def parse_patch(version: Column) -> list[Column]:
    """Extract ``major`` and ``minor`` from a version such as 7.10.489. Both are NULL if it cannot be parsed."""
    return [
        regexp_extract(version, _PATCH_PATTERN, group).try_cast("int").alias(name)
        for group, name in enumerate(("major", "minor"), start=1)
    ]
