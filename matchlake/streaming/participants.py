"""Player names and champion totals, updated incrementally from a stream of match documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchlake.functions.measures import total, is_win
from matchlake.operators import flatten
from matchlake.operators.merge import first_per, last_per, find_new_rows
from matchlake.schemas import Field, Table
from matchlake.sources.changes import Changes
from matchlake.sources.documents import match_documents
from matchlake.sources.scratch import materialize
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.journal import process_available_increments

PLAYER_NAMES = Table(
    "player_names",
    (
        *(Field(name, "string") for name in ("puuid", "gamename", "tagline")),
        Field("match_time", "bigint"),
        Field("seq", "bigint"),
        Field("pos", "int"),
    ),
)

_TOTAL_COLUMNS = ("games", "new_games", "wins", "kills", "deaths", "assists")
CHAMPION_TOTALS = Table(
    "champion_totals",
    tuple(Field(name, "bigint") for name in ("championid", *_TOTAL_COLUMNS)),
)
COUNTED_PARTICIPANTS = Table(
    "counted_participants", (Field("participantid", "string"),)
)


def stream_player_names(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Incrementally update and return the latest name of each player.

    Names are ordered by match time, so a backfill of old matches cannot restore an outdated name.
    """
    order_by = ["match_time", *flatten.ARRIVAL_ORDER]
    name_updates = (
        flatten.explode_participants(match_documents(responses))
        .filter("match_time IS NOT NULL AND gamename != '' AND tagline != ''")
        .select(*PLAYER_NAMES.columns)
    )

    def merge_batch(batch: DataFrame) -> Changes:
        return Changes(
            replace={
                PLAYER_NAMES: last_per(
                    warehouse[PLAYER_NAMES].unionByName(batch), ["puuid"], order_by
                )
            }
        )

    process_available_increments(
        warehouse, PLAYER_NAMES.name, name_updates, merge_batch
    )
    return warehouse[PLAYER_NAMES].drop("pos")


def _to_champion_totals(participants: DataFrame, is_new: bool) -> DataFrame:
    counts = {
        "games": lit(1),
        "new_games": lit(int(is_new)),
        "wins": is_win().cast("int"),
    }
    return (
        participants.filter("championid IS NOT NULL")
        .withColumns(counts)
        .select(*CHAMPION_TOTALS.columns)
    )


def _sum_by_champion(totals: DataFrame) -> DataFrame:
    return totals.groupBy("championid").agg(
        *(total(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def stream_champion_totals(
    warehouse: Warehouse, responses: DataFrame, initial_participants: DataFrame
) -> DataFrame:
    """Incrementally update and return the totals per champion.

    Totals are seeded from ``initial_participants``, which must be the same on every run. Any other
    participant is counted once, using their last entry in the first response that contains them.
    """
    order_by = ["seq", "entries_after"]
    entries = flatten.build_participant_rows(match_documents(responses)).select(
        "participantid",
        "seq",
        (-col("pos")).alias("entries_after"),
        "championid",
        "win",
        "kills",
        "deaths",
        "assists",
    )

    def get_current_totals() -> DataFrame:
        if warehouse.has(CHAMPION_TOTALS.name):
            return warehouse[CHAMPION_TOTALS]
        return _sum_by_champion(_to_champion_totals(initial_participants, is_new=False))

    def merge_batch(batch: DataFrame) -> Changes:
        counted_ids = initial_participants.select("participantid").unionByName(
            warehouse[COUNTED_PARTICIPANTS]
        )
        new_rows = materialize(
            first_per(
                find_new_rows(batch, counted_ids, ["participantid"]),
                ["participantid"],
                order_by,
            )
        )
        totals = _sum_by_champion(
            get_current_totals().unionByName(_to_champion_totals(new_rows, is_new=True))
        )
        return Changes(
            replace={CHAMPION_TOTALS: totals}, append={COUNTED_PARTICIPANTS: new_rows}
        )

    process_available_increments(warehouse, CHAMPION_TOTALS.name, entries, merge_batch)
    return get_current_totals()
