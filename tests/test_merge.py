import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.operators.frontier import mark_tracked, mark_processed
from matchlake.operators.merge import find_changed_rows, insert_missing, upsert
from matchlake.schemas import ITEM_TAGS, ITEMS, PLAYERS
from tests.compare import collect_tuples
from tests.datasets import make_df


def table(spark, table_def, *rows):
    return make_df(
        spark, table_def, [dict(zip(table_def.columns, row)) for row in rows]
    )


STORED_ROWS = [
    (1, "a", 100, 1),
    (2, "b", 100, 1),
    (3, "c", 100, None),
    (4, "d", 100, 2),
    (5, "e", 100, 2),
    (6, "f", 100, 1),
]
BATCH_ROWS = [
    (1, "a", 100, 1),
    (2, "b", 150, 1),
    (3, "c", 100, 2),
    (4, "d", 100, None),
    (5, "e", 150, None),
    (7, "g", 100, None),
]


@pytest.mark.parametrize("null_safe, updated", [(False, {2, 5}), (True, {2, 3, 4, 5})])
def test_upsert_overwrites_entire_row_only_when_changed(spark, null_safe, updated):
    stored_df = table(spark, ITEMS, *STORED_ROWS)
    batch_df = table(spark, ITEMS, *BATCH_ROWS)
    expected = {(*row, "kept") for row in STORED_ROWS if row[0] not in updated}
    expected |= {(*row, "updated") for row in BATCH_ROWS if row[0] in updated} | {
        (*BATCH_ROWS[-1], "inserted")
    }
    assert (
        set(collect_tuples(upsert(stored_df, batch_df, ITEMS, null_safe))) == expected
    )
    assert {
        itemid
        for (itemid,) in collect_tuples(
            find_changed_rows(batch_df, stored_df, ITEMS, null_safe), "itemid"
        )
    } == updated


def test_upsert_preserves_tracking_state_when_player_is_renamed(spark):
    processed_date = datetime.date(2024, 1, 5)
    stored_df = table(spark, PLAYERS, ("p", "fox", "T", True, processed_date))
    batch_df = table(spark, PLAYERS, ("p", "Fox", "T", False, None))
    assert collect_tuples(upsert(stored_df, batch_df, PLAYERS)) == [
        ("p", "Fox", "T", True, processed_date, "updated")
    ]


def test_insert_missing_preserves_duplicates_on_both_sides(spark):
    stored_df = table(spark, ITEM_TAGS, (1, "A"), (1, "A"))
    batch_df = table(spark, ITEM_TAGS, (1, "A"), (1, "B"), (1, "B"))
    assert (
        collect_tuples(insert_missing(stored_df, batch_df, ITEM_TAGS))
        == [(1, "A", "kept")] * 2 + [(1, "B", "inserted")] * 2
    )


def test_mark_processed_and_mark_tracked_update_only_selected_players(spark):
    processed_date = datetime.date(2024, 2, 1)
    players_df = table(spark, PLAYERS, ("p",), ("q",))
    selected_df = table(spark, PLAYERS, ("p",), ("p",), ("unknown",), (None,))
    updated_df = mark_tracked(
        mark_processed(players_df, selected_df, processed_date), selected_df
    )
    assert collect_tuples(updated_df) == [
        ("p", None, None, True, processed_date),
        ("q", None, None, None, None),
    ]


ITEM_ROWS_STRATEGY = st.dictionaries(
    st.integers(0, 12),
    st.tuples(st.sampled_from([None, "a", "A"]), st.sampled_from([None, 1, 2])),
)


@settings(max_examples=8, deadline=None, database=None)
@given(ITEM_ROWS_STRATEGY, ITEM_ROWS_STRATEGY)
def test_upsert_returns_one_row_per_key_and_is_idempotent(
    spark, stored_rows, batch_rows
):
    stored_df, batch_df = (
        table(spark, ITEMS, *((key, *row) for key, row in rows.items()))
        for rows in (stored_rows, batch_rows)
    )
    merged_rows = collect_tuples(
        upsert(stored_df, batch_df.repartition(3), ITEMS), *ITEMS.columns
    )
    assert sorted(row[0] for row in merged_rows) == sorted(
        stored_rows.keys() | batch_rows.keys()
    )
    assert collect_tuples(
        upsert(table(spark, ITEMS, *merged_rows), batch_df, ITEMS)
    ) == [(*row, "kept") for row in merged_rows]
