"""Compact surrogate keys for player ids, which make up most of a participant row and do not compress."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_list, when, xxhash64

from matchlake.functions.ids import participant_key


class IdEncoder:
    """Encodes the long ids in rows of ``participants`` to reduce shuffle size, and restores them after the last shuffle.

    While encoded, ``puuid`` holds the id's hash from ``hash_fn``. The encoding is lossless: an id with a hash collision
    stays in the row, and so does a ``participantid`` that cannot be derived from the row's player and match.
    """

    def __init__(
        self, participants: DataFrame, hash_fn: Callable[[str], Column] = xxhash64
    ):
        self._ids = participants.select("puuid").dropna().distinct()
        collisions = (
            self._ids.groupBy(hash_fn("puuid").alias("code"))
            .count()
            .filter("count > 1")
            .agg(collect_list("code"))
        )
        self._key = {
            "puuid": when(col("puuid").isNotNull(), hash_fn("puuid")),
            "ambiguous_id": when(
                array_contains(collisions.scalar(), hash_fn("puuid")), col("puuid")
            ).otherwise(""),
        }
        self._composed = participant_key(col("puuid"), col("matchid"))

    def shorten(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "is_composed", col("participantid").eqNullSafe(self._composed)
            )
            .withColumn(
                "participantid", when(~col("is_composed"), col("participantid"))
            )
            .withColumns(self._key)
        )

    def restore(self, df: DataFrame, players: DataFrame) -> DataFrame:
        """Restore the original ids and add the ``players`` columns, which are null if no player matches."""
        id_lookup = (
            self._ids.join(players, "puuid", "left")
            .withColumn("long_id", col("puuid"))
            .withColumns(self._key)
        )
        return (
            df.join(id_lookup, list(self._key), "left")
            .withColumn("puuid", col("long_id"))
            .withColumn(
                "participantid",
                when(col("is_composed"), self._composed).otherwise(
                    col("participantid")
                ),
            )
            .drop("ambiguous_id", "long_id", "is_composed")
        )
