"""Skew-resistant running aggregates and lag values over ordered groups of any size.

A plain window sorts a whole group in one task, which fails when one player, request or day holds a
large share of a table. Here the rows are first range-partitioned by the sort order into evenly sized
*slices*, so a skewed group spans many slices. Windows run within a slice, and a group's aggregate over
earlier slices is joined in from a carry-over table with at most one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from matchlake.operators.joins import attach
from matchlake.sources.scratch import materialize

SLICE = "slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's preceding rows; ``merge`` combines an earlier and a later partial result."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    needs_order: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows. The first row gets 0."""
    return RunningAggregate(
        value,
        F.sum,
        lambda earlier, later: coalesce(earlier, lit(0)) + coalesce(later, lit(0)),
    )


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count the preceding rows, or only those that meet ``condition`` if it is given."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum of ``value`` over the preceding rows. The first row gets NULL."""
    return RunningAggregate(value, F.max, greatest)


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Take the previous row's columns as a struct, like ``lag``. The first row gets NULL."""
    return RunningAggregate(
        struct(*columns),
        last,
        lambda earlier, later: coalesce(later, earlier),
        needs_order=True,
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Ordering:
    """Groups rows by ``keys`` (empty for a global order) and sorts ascending by ``order``, which must break all ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the slice id. Boundaries are sampled, so materialize to keep them stable."""
        return materialize(
            df.repartitionByRange(*self.keys, *self.order).withColumn(
                SLICE, spark_partition_id()
            )
        )

    def look_back(self, sliced: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add the named running aggregates to sliced rows. Calling it again on the result does not reshuffle the rows."""
        slice_window = _preceding_rows_window([SLICE, *self.keys], self.order)
        partials = sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        joined = attach(
            partials, broadcast(self._carried(sliced, aggregates)), [SLICE, *self.keys]
        )
        merged_cols = {
            name: agg.merge(col("carried")[name], col(name))
            for name, agg in aggregates.items()
        }
        return joined.withColumns(merged_cols).drop("carried")

    def _carried(
        self, sliced: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each slice's carry-over from earlier slices.

        Only a slice's last group can continue into the next slice, so there is at most one row per slice.
        """
        if self.keys:
            last_groups = (
                sliced.groupBy(SLICE)
                .agg(F.max(struct(*self.keys)).alias("last"))
                .select("last.*")
            )
            sliced = attach(sliced, broadcast(last_groups), self.keys, "left_semi")
        slice_aggs = [
            (
                max_by(agg.value, struct(*self.order))
                if agg.needs_order
                else agg.aggregate(agg.value)
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        preceding_slices = _preceding_rows_window(self.keys, [SLICE])
        carry_cols = [
            agg.aggregate(col(name)).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            sliced.groupBy(SLICE, *self.keys)
            .agg(*slice_aggs)
            .withColumn(
                "carried",
                when(count("*").over(preceding_slices) > 0, struct(*carry_cols)),
            )
            .filter("carried IS NOT NULL")
            .select(SLICE, *self.keys, "carried")
        )
