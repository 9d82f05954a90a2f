"""Tests that approximate aggregations stay within their documented error bounds."""

import datetime
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

from matchlake.queries import reports
from matchlake.reports import estimates
from matchlake.schemas import STATISTICS
from tests.compare import collect_dicts, collect_tuples
from tests.datasets import read_folder


def test_active_players_within_error_bounds(spark, data_dir):
    tables = read_folder(data_dir)
    match_times = {row["matchid"]: row["match_time"] for row in tables["game_matches"]}
    players_by_day = defaultdict(list)
    for row in tables["match_participants"]:
        if row["puuid"] is not None and match_times.get(row["matchid"]) is not None:
            players_by_day[match_times[row["matchid"]] // 86_400_000].append(
                row["puuid"]
            )

    result = {
        (row["match_day"] - datetime.date(1970, 1, 1)).days: row
        for row in collect_dicts(reports.approx_active_players(spark, data_dir))
    }
    assert {day: row["games"] for day, row in result.items()} == {
        day: len(players) for day, players in players_by_day.items()
    }
    for day, row in result.items():
        for column, window_days in (("players_1d", 1), ("players_30d", 30)):
            exact_count = len(
                {
                    puuid
                    for offset in range(window_days)
                    for puuid in players_by_day.get(day - offset, ())
                }
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_stat_quantiles_within_error_bounds(spark, data_dir):
    values = defaultdict(list)
    for row in read_folder(data_dir)["match_participants"]:
        for name in STATISTICS:
            if row["championid"] is not None and row[name] is not None:
                values[row["championid"], name].append(row[name])

    result = collect_dicts(reports.approx_stat_quantiles(spark, data_dir))
    assert len(result) == len(values)
    for row in result:
        sorted_values = sorted(values[row["championid"], row["statistic"]])
        assert (
            row["value_count"] == len(sorted_values)
            and row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        )
        for column, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(sorted_values, row[column]) + 1
            max_rank = bisect_right(sorted_values, row[column])
            tolerance = 0.005 * len(sorted_values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def check_popular_builds(result, exact_counts):
    total = exact_counts.total()
    assert {
        build for build, count in exact_counts.items() if count >= 0.001 * total
    } <= {row["build"] for row in result}
    for row in result:
        assert row["total"] == total and exact_counts[row["build"]] >= 0.0005 * total
        assert abs(row["holders"] - exact_counts[row["build"]]) <= 0.0005 * total


def test_popular_builds_within_error_bounds(spark, data_dir):
    tables = read_folder(data_dir)
    finished_item_ids = {
        row["itemid"] for row in tables["game_items"] if (row["item_depth"] or 0) >= 3
    }
    items_by_participant = defaultdict(set)
    for row in tables["participant_items"]:
        if row["participantid"] is not None and row["itemid"] in finished_item_ids:
            items_by_participant[row["participantid"]].add(row["itemid"])
    exact_counts = Counter(
        ",".join(map(str, sorted(items))) for items in items_by_participant.values()
    )
    check_popular_builds(
        collect_dicts(reports.approx_popular_builds(spark, data_dir)), exact_counts
    )


def test_popular_builds_when_long_tail_exceeds_sketch_capacity(spark):
    itemid_expr = "IF(id % 4 = 0, -floor(sqrt(id / 4)), id) AS itemid"
    items_df = spark.range(400_000).selectExpr(
        "CAST(id AS string) AS participantid", itemid_expr
    )
    exact_counts = Counter(
        {
            str(item): count
            for item, count in collect_tuples(items_df.groupBy("itemid").count())
        }
    )
    catalog_df = items_df.selectExpr("itemid", "3 AS item_depth").distinct()
    check_popular_builds(
        collect_dicts(estimates.approx_popular_builds(items_df, catalog_df)),
        exact_counts,
    )


def test_champion_overlap_within_error_bounds(spark, data_dir):
    players_by_champion = defaultdict(set)
    for row in read_folder(data_dir)["match_participants"]:
        if row["puuid"] is not None and row["championid"] is not None:
            players_by_champion[row["championid"]].add(row["puuid"])

    result = collect_tuples(reports.approx_champion_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(
        combinations(sorted(players_by_champion), 2)
    )
    for a, b, union_size, intersection_size in result:
        tolerance = 0.05 * len(players_by_champion[a] | players_by_champion[b]) + 2
        assert (
            abs(union_size - len(players_by_champion[a] | players_by_champion[b]))
            <= tolerance
            and abs(
                intersection_size - len(players_by_champion[a] & players_by_champion[b])
            )
            <= tolerance
        )


def test_champion_overlap_when_players_exceed_sketch_capacity(spark):
    picks_df = spark.range(400_000).selectExpr(
        "CAST(id % 300000 AS string) AS puuid", "id div 200000 AS championid"
    )
    [(_, _, union_size, intersection_size)] = collect_tuples(
        estimates.approx_champion_overlap(picks_df)
    )
    assert (
        abs(union_size - 300_000) < 15_000 and abs(intersection_size - 100_000) < 15_000
    )
