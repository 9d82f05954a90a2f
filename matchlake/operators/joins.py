"""Skew-resistant joins for data where one key holds a large share of the rows.

Only ``bloom_prefilter`` forces a broadcast, and its size is bounded. Elsewhere Spark broadcasts a side that
it measures to be small, and otherwise shuffles both sides and splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from matchlake.functions.logic import all_of
from matchlake.sources.scratch import materialize

BLOOM_FILTER_WORDS = 2**20


def attach(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to a DataFrame with one row per key, such as their own group totals.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come straight from a shuffle
    made for the join, and no later step relies on the join's partitioning. An aggregation by the same key,
    before or after, would prevent that. Null-safe equality partitions by expressions other than the
    bare keys, so this join never shares its shuffles with such an aggregation.
    """
    key_aliases = {key: f"attached_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(per_key.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def restrict(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``others`` on non-null keys. Keys may be skewed in ``rows``, but not in ``others``."""
    return attach(
        rows.dropna(subset=list(keys)), others.select(*keys).dropna(), keys, "left_semi"
    )


def bloom_prefilter(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Filter ``rows`` to those whose key may occur in ``others``, without shuffling them. An exact join must follow.

    The keys of ``others`` are hashed into a Bloom filter of at most ``num_words`` 64-bit words. There are no
    false negatives, and the false positive rate grows with the number of keys that share a word.
    """
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = others.groupBy(word_index.alias("sieve_word")).agg(
        bitwise_not(bit_or(bitmask)).alias("unset_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        bitmask.bitwiseAND(col("unset_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def replicate_into_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt and replicate both sides into tiles of about ``size`` rows each.

    Every left and right row with the same key share exactly one tile. Returns both sides and the tile key columns.
    Use this for work that grows with the product of a key's row counts: its input is small, so AQE would not
    detect the skew.
    """
    sides = {"row": left, "column": right}
    row_tile_counts, column_tile_counts = (
        side.groupBy(*keys).agg(ceil(count("*") / size).alias(f"tile_{axis}s"))
        for axis, side in sides.items()
    )
    tile_counts = materialize(
        attach(row_tile_counts, column_tile_counts, keys, "inner")
    )
    tile_keys = [*keys, "tile_row", "tile_column"]
    # An explicit partition count stops AQE from coalescing the small partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(salt_axis: str, replica_axis: str) -> DataFrame:
        return (
            attach(sides[salt_axis], tile_counts, keys, "inner")
            .withColumn(
                f"tile_{salt_axis}",
                pmod(xxhash64(*sides[salt_axis].columns), f"tile_{salt_axis}s"),
            )
            .withColumn(
                f"tile_{replica_axis}",
                explode(sequence(lit(0), col(f"tile_{replica_axis}s") - 1)),
            )
            .drop("tile_rows", "tile_columns")
            .repartition(num_partitions, *tile_keys)
        )

    return (
        salt_and_replicate("row", "column"),
        salt_and_replicate("column", "row"),
        tile_keys,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Inner join with salting, so that a key that is skewed on both sides is spread over many tasks."""
    left, right, tile_keys = replicate_into_tiles(left, right, keys, size)
    return left.join(right, tile_keys).drop(*tile_keys[len(keys) :])


def flag_key_exists(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` that is true if the row's key exists in ``others``. Null keys never match."""
    existing_keys = (
        others.select(*keys).dropna().distinct().withColumn(flag_col, lit(True))
    )
    return attach(rows, existing_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )
