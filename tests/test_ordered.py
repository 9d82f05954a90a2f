"""Test that sliced look-back aggregates match a sequential loop and that a hot key is split across slices."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from matchlake.operators.ordered import (
    SLICE,
    Ordering,
    count_before,
    max_before,
    previous_row,
    sum_before,
)
from matchlake.reports.facts import games
from tests.compare import assert_same_rows, collect_dicts, collect_tuples


@pytest.fixture(autouse=True)
def many_slices(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    return [
        (rng.choice([*keys, f"k{n}"]), n, rng.choice([None, None, -5, 0, n]))
        for n in range(800)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_look_back_aggregates_match_sequential_loop(spark, rows, keys):
    expected, rows_by_key = [], defaultdict(list)
    for key, n, value in rows:
        preceding_rows = rows_by_key[key if keys else "all"]
        non_null_values = [value for _, value in preceding_rows if value is not None]
        last_row = (
            dict(zip(("n", "value"), preceding_rows[-1])) if preceding_rows else None
        )
        expected.append(
            {
                "n": n,
                "count": len(preceding_rows),
                "sum": sum(non_null_values),
                "max": max(non_null_values, default=None),
                "last": last_row,
            }
        )
        preceding_rows.append((n, value))

    ordering, value = Ordering(keys, ["n"]), col("value")
    sliced_df = ordering.slice(
        spark.createDataFrame(rows, "key string, n int, value int").repartition(5)
    )
    aggregates = {
        "count": count_before(),
        "sum": sum_before(value),
        "max": max_before(value),
        "last": previous_row("n", "value"),
    }
    assert_same_rows(
        collect_dicts(
            ordering.look_back(sliced_df, **aggregates).select("n", *aggregates)
        ),
        expected,
    )


def test_hot_key_is_split_across_slices(spark, rows):
    sliced_df = Ordering(["key"], ["n"]).slice(
        spark.createDataFrame(rows, "key string, n int, value int")
    )
    group_sizes = [
        size
        for (size,) in collect_tuples(sliced_df.groupBy(SLICE, "key").count(), "count")
    ]
    assert max(group_sizes) < len(rows) / 8
