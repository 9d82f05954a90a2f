"""Flatten valid match documents into rows for the four match tables.

Rows keep the ``seq`` of their response and the ``pos`` of their participant entry, because the
merge rules depend on arrival order and DataFrames are unordered.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, posexplode_outer, when

from matchlake.functions.ids import participant_key
from matchlake.functions.measures import is_win
from matchlake.operators.merge import last_per
from matchlake.schemas import STATISTICS
from matchlake.sources.documents import ITEM_SLOT_FIELDS, SPECIAL_MODE

ARRIVAL_ORDER = ("seq", "pos")
MASKED_IN_SPECIAL_MODE = ("championid", "participant_role", *STATISTICS)
SLOT_COLUMNS = tuple(slot.column for slot in ITEM_SLOT_FIELDS)
EMPTY_SLOT_ITEM_ID = 0


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each match."""
    return last_per(documents, ["matchid"], ["seq"])


def explode_participants(documents: DataFrame) -> DataFrame:
    """Return one row per participant entry, keeping the document-level columns."""
    # With a non-outer explode, Spark would infer a filter on the array's size and evaluate the array twice.
    return (
        documents.select("*", posexplode_outer("participants").alias("pos", "entry"))
        .filter("pos IS NOT NULL")
        .select("*", "entry.*")
        .drop("participants", "entry")
        .withColumn("participantid", participant_key(col("puuid"), col("matchid")))
    )


def build_match_rows(documents: DataFrame) -> DataFrame:
    """Build one match row per document. ``queueid`` is cast to string, and queue aliases are not resolved."""
    queueid = col("queueid").cast("string").alias("queueid")
    return documents.select(
        "seq", "matchid", "match_time", "duration", queueid, "gameversion"
    )


def build_player_rows(documents: DataFrame) -> DataFrame:
    """Build one player row per entry, with the defaults for a new player: untracked and never refreshed."""
    return explode_participants(documents).select(
        *ARRIVAL_ORDER,
        "puuid",
        "gamename",
        "tagline",
        lit(False).alias("track_history"),
        lit(None).cast("date").alias("last_date_processed"),
    )


def build_participant_rows(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one participant row per entry.

    Special-mode rows keep only their ids and result. ``queueid`` is left null and populated later.
    """
    is_regular_mode = ~col("game_mode").eqNullSafe(SPECIAL_MODE)
    return explode_participants(documents).select(
        *extra_columns,
        *ARRIVAL_ORDER,
        "participantid",
        "puuid",
        "matchid",
        *(
            when(is_regular_mode, col(name)).alias(name)
            for name in MASKED_IN_SPECIAL_MODE
        ),
        is_win().alias("win"),
        lit(None).cast("bigint").alias("queueid"),
    )


def unpivot_slots(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot ``SLOT_COLUMNS`` into one row per entry and item slot."""
    slots = posexplode(array(*SLOT_COLUMNS)).alias("item_slot", "itemid")
    return entries.select(
        *extra_columns, *ARRIVAL_ORDER, "matchid", "game_mode", "participantid", slots
    )


def filter_filled_slots(slots: DataFrame) -> DataFrame:
    is_filled = ~col("itemid").eqNullSafe(EMPTY_SLOT_ITEM_ID) & ~col(
        "game_mode"
    ).eqNullSafe(SPECIAL_MODE)
    return slots.filter(is_filled).drop("game_mode")


def explode_item_slots(documents: DataFrame) -> DataFrame:
    """Return one row for each of an entry's seven item slots, including empty ones."""
    return unpivot_slots(explode_participants(documents))


def item_rows(documents: DataFrame) -> DataFrame:
    """Build one row per filled item slot, excluding the special mode. An unknown (null) item counts as filled."""
    return filter_filled_slots(explode_item_slots(documents))
