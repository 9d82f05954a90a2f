"""Test the models against held-out games, brute-force references and synthetic data with known effects."""

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from matchlake.models import predictions
from matchlake.models.features import ROLES, played_before
from matchlake.models.item_effects import estimate_item_win_effects
from matchlake.models.outliers import score_performance_outliers
from matchlake.models.similar_pools import find_similar_champion_pools
from matchlake.queries import models
from matchlake.queries.support import TRAINING_CUTOFF, read_tables
from matchlake.reports.facts import games
from matchlake.schemas import (
    ITEMS,
    MATCHES,
    PARTICIPANT_ITEMS,
    PARTICIPANTS,
    PLAYERS,
    STATISTICS,
)
from matchlake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_dicts, run_sql
from tests.datasets import make_df, make_participant, read_folder

CUTOFF_MS = 1_698_796_800_000
GAMES_QUERY = "SELECT p.*, match_time, duration FROM match_participants p JOIN game_matches USING (matchid)"
COMPLETE_GAMES_QUERY = f"{GAMES_QUERY} WHERE duration > 0 AND {' AND '.join(f'{name} IS NOT NULL' for name in STATISTICS)}"


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    positive_ranks = pd.Series(scores).rank()[labels]
    num_positives = labels.sum()
    return (
        (positive_ranks.sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def test_win_from_stats_meets_holdout_auc_and_is_calibrated(spark, large_dir):
    scores_pdf = to_pandas(models.win_from_stats(spark, large_dir))
    assert compute_roc_auc(scores_pdf.win, scores_pdf.win_probability) >= 0.8
    assert abs(scores_pdf.win_probability.mean() - scores_pdf.win.mean()) <= 0.05


def test_win_from_stats_scores_every_holdout_game(spark, data_dir):
    scores_df = (
        models.win_from_stats(spark, data_dir)
        .where("win_probability BETWEEN 0 AND 1")
        .drop("win_probability")
    )
    holdout_query = f"SELECT participantid, coalesce(win, false) AS win FROM ({COMPLETE_GAMES_QUERY}) WHERE match_time >= {CUTOFF_MS}"
    assert_same_rows(
        collect_dicts(scores_df), run_sql(data_dir, holdout_query).to_pylist()
    )


@pytest.mark.parametrize("folder, least", [("small_dir", 0.5), ("large_dir", 0.62)])
def test_win_from_draft_outperforms_random_baseline(spark, request, folder, least):
    scores_pdf = to_pandas(
        models.win_from_draft(spark, request.getfixturevalue(folder))
    )
    assert (
        compute_roc_auc(scores_pdf.first_side_won, scores_pdf.win_probability) > least
    )


def test_win_from_draft_scores_every_complete_holdout_match(spark, data_dir):
    scores_df = (
        models.win_from_draft(spark, data_dir)
        .where("win_probability BETWEEN 0 AND 1")
        .drop("win_probability")
    )
    holdout_query = f"""
        SELECT matchid, arg_min(coalesce(win, false), participantid) AS first_side_won
        FROM ({GAMES_QUERY}) WHERE match_time >= {CUTOFF_MS}
        GROUP BY matchid HAVING count(*) = 10 AND count(championid) = 10 AND count(*) FILTER (win) = 5"""
    assert_same_rows(
        collect_dicts(scores_df), run_sql(data_dir, holdout_query).to_pylist()
    )


def test_infer_roles_meets_holdout_accuracy(spark, large_dir):
    labeled_pdf = to_pandas(
        models.infer_roles(spark, large_dir).where(col("participant_role").isin(*ROLES))
    )
    assert (labeled_pdf.participant_role == labeled_pdf.predicted_role).mean() >= 0.88


def test_infer_roles_covers_every_game_outside_training_set(spark, data_dir):
    roles_df = (
        models.infer_roles(spark, data_dir)
        .where(col("predicted_role").isin(*ROLES))
        .drop("predicted_role")
    )
    non_training_query = f"""
        SELECT participantid, participant_role FROM ({COMPLETE_GAMES_QUERY})
        WHERE championid IS NOT NULL AND match_time IS NOT NULL
          AND (match_time >= {CUTOFF_MS} OR coalesce(participant_role, '') NOT IN {ROLES})"""
    assert_same_rows(
        collect_dicts(roles_df), run_sql(data_dir, non_training_query).to_pylist()
    )


def test_holdout_labels_do_not_leak_into_probabilities(spark, small_dir, tmp_path):
    participants_df, matches_df = read_tables(spark, small_dir, PARTICIPANTS, MATCHES)
    original_df = games(participants_df, matches_df).fillna({"win": False})
    flipped_df = original_df.withColumn(
        "win", col("win") == played_before(TRAINING_CUTOFF)
    )

    def predict_probabilities(games_df, name):
        stats_scores_df = predictions.win_from_stats(
            games_df, TRAINING_CUTOFF, f"{tmp_path}/{name}-stats"
        )
        draft_scores_df = predictions.win_from_draft(
            games_df, matches_df, TRAINING_CUTOFF, f"{tmp_path}/{name}-draft"
        )
        return {
            row[0]: row.win_probability
            for row in stats_scores_df.collect() + draft_scores_df.collect()
        }

    assert predict_probabilities(flipped_df, "flipped") == pytest.approx(
        predict_probabilities(original_df, "known"), abs=1e-6
    )


@pytest.mark.parametrize("model", [models.win_from_draft, models.win_from_stats])
def test_probabilities_are_independent_of_partition_count(
    spark, small_dir, settings, model
):
    def predict_probabilities(num_partitions):
        settings(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        return {
            row[0]: row.win_probability for row in model(spark, small_dir).collect()
        }

    assert predict_probabilities("3") == pytest.approx(
        predict_probabilities("8"), abs=1e-6
    )


def test_player_styles_form_compact_clusters(spark, large_dir, tmp_path):
    styles_pdf = (
        to_pandas(models.player_styles(spark, large_dir, str(tmp_path)))
        .set_index("puuid")
        .sort_index()
    )
    games_by_player = (
        run_sql(large_dir, COMPLETE_GAMES_QUERY).to_pandas().groupby("puuid")
    )
    totals_pdf = games_by_player[[*STATISTICS, "duration"]].sum()[
        games_by_player.size() >= 5
    ]
    assert (
        styles_pdf.games.to_dict() == games_by_player.size()[totals_pdf.index].to_dict()
    )

    rates = (
        totals_pdf[list(STATISTICS)]
        .div(totals_pdf.duration, axis=0)
        .loc[styles_pdf.index]
        .to_numpy()
    )
    features = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    labels = styles_pdf["style"].to_numpy()
    distances = np.stack(
        [
            ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert distances[labels, np.arange(len(labels))].sum() <= 0.62 * (features**2).sum()
    summary_rows = Warehouse(spark, tmp_path).read("style_summary").collect()
    assert {row.style: row.players for row in summary_rows} == Counter(labels) and len(
        summary_rows
    ) == 5


def get_champion_pools_around_cutoff(data_dir):
    train_pools = defaultdict(set)
    holdout_pools = defaultdict(set)
    for row in run_sql(data_dir, GAMES_QUERY).to_pylist():
        if None not in (row["puuid"], row["championid"], row["match_time"]):
            (train_pools if row["match_time"] < CUTOFF_MS else holdout_pools)[
                row["puuid"]
            ].add(row["championid"])
    return train_pools, holdout_pools


def get_recommendations(spark, data_dir):
    recommendations = defaultdict(dict)
    for row in collect_dicts(models.recommend_champions(spark, data_dir)):
        recommendations[row["puuid"]][row["championid"]] = row["suggestion_rank"]
    return recommendations


def test_recommends_top_k_unplayed_champions_for_every_player(spark, data_dir):
    (train_pools, _), recommendations = get_champion_pools_around_cutoff(
        data_dir
    ), get_recommendations(spark, data_dir)
    train_champions = set().union(*train_pools.values())
    assert set(recommendations) <= set(train_pools)
    for puuid, pool in train_pools.items():
        assert set(recommendations[puuid]) <= train_champions - pool
        assert sorted(recommendations[puuid].values()) == list(
            range(1, 1 + min(5, len(train_champions - pool)))
        )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    (train_pools, holdout_pools), recommendations = get_champion_pools_around_cutoff(
        large_dir
    ), get_recommendations(spark, large_dir)
    player_counts = Counter(
        champion for pool in train_pools.values() for champion in pool
    )
    by_popularity = sorted(
        player_counts, key=lambda champion: (-player_counts[champion], champion)
    )
    baseline = {
        puuid: [champion for champion in by_popularity if champion not in pool][:5]
        for puuid, pool in train_pools.items()
    }
    hits = [
        sum(bool(holdout_pools[puuid] & set(top_k[puuid])) for puuid in train_pools)
        for top_k in (recommendations, baseline)
    ]
    assert hits[0] > 1.1 * hits[1]


def test_similar_pools_have_exact_cosine_similarity_and_near_optimal_neighbors(
    spark, data_dir
):
    tables = read_folder(data_dir)
    participants_pdf = pd.DataFrame(tables["match_participants"]).dropna(
        subset=["puuid", "championid"]
    )
    pick_counts = pd.crosstab(participants_pdf.puuid, participants_pdf.championid)
    unit_vectors = pick_counts.div(np.linalg.norm(pick_counts, axis=1), axis=0)
    tracked_puuids = [
        row["puuid"]
        for row in tables["players"]
        if row["track_history"] and row["puuid"] in unit_vectors.index
    ]
    similarities = unit_vectors.loc[tracked_puuids] @ unit_vectors.T

    result_pdf = to_pandas(models.similar_champion_pools(spark, data_dir))
    exact_top_k = {
        puuid: similarities.loc[puuid]
        .drop(puuid)
        .nlargest(5)
        .loc[lambda values: values > 0]
        for puuid in tracked_puuids
    }
    assert Counter(result_pdf.puuid) == +Counter(
        {puuid: len(values) for puuid, values in exact_top_k.items()}
    )
    assert (
        not result_pdf.duplicated(["puuid", "neighbor"]).any()
        and (result_pdf.puuid != result_pdf.neighbor).all()
    )
    assert list(result_pdf.similarity) == pytest.approx(
        [similarities.at[pair] for pair in zip(result_pdf.puuid, result_pdf.neighbor)]
    )
    assert result_pdf.similarity.sum() >= 0.97 * sum(
        values.sum() for values in exact_top_k.values()
    )


def create_champion_pool_dfs(spark, pools):
    rows = [
        make_participant(puuid, f"m{n}", championid=pick)
        for puuid in pools
        for n, pick in enumerate(pools[puuid])
    ]
    return make_df(spark, PARTICIPANTS, rows), make_df(
        spark, PLAYERS, [{"puuid": "tracked", "track_history": True}]
    )


@pytest.mark.parametrize("bucket_pools", [4, 2048])
def test_finds_identical_large_pools_among_many_small_pools(spark, bucket_pools):
    large_pool = list(range(1, 21))
    small_pools = [
        *combinations(large_pool, 1),
        *combinations(large_pool[-4:], 2),
        *combinations(large_pool[-4:], 3),
    ]
    pools = {f"specialist{picks}{n}": picks for picks in small_pools for n in range(10)}
    pools |= dict.fromkeys(["tracked", *(f"twin{n}" for n in range(5))], large_pool)
    result_df = find_similar_champion_pools(
        *create_champion_pool_dfs(spark, pools), bucket_pools=bucket_pools
    )
    assert dict(result_df.drop("puuid").collect()) == pytest.approx(
        {f"twin{n}": 1.0 for n in range(5)}
    )


def test_similar_pools_stay_within_error_bound_with_small_buckets(spark, large_dir):
    input_dfs = read_tables(spark, large_dir, PARTICIPANTS, PLAYERS)
    approx_total, exact_total = (
        find_similar_champion_pools(*input_dfs, bucket_pools=size)
        .agg(F.sum("similarity"))
        .first()[0]
        for size in (64, 10**6)
    )
    assert 0.9 * exact_total <= approx_total <= exact_total


def test_player_ratings(spark, data_dir):
    matches_by_month = defaultdict(lambda: defaultdict(lambda: ([], [])))
    for row in run_sql(
        data_dir, f"{GAMES_QUERY} WHERE puuid IS NOT NULL AND match_time IS NOT NULL"
    ).to_pylist():
        match_date = datetime.date(1970, 1, 1) + datetime.timedelta(
            row["match_time"] // 86_400_000
        )
        matches_by_month[match_date.year, match_date.month][row["matchid"]][
            bool(row["win"])
        ].append(row["puuid"])

    ratings = defaultdict(lambda: 1500.0)
    game_counts = Counter()
    for month in sorted(matches_by_month):
        rating_deltas = defaultdict(float)
        for losers, winners in filter(all, matches_by_month[month].values()):
            rating_diff = np.mean([ratings[puuid] for puuid in winners]) - np.mean(
                [ratings[puuid] for puuid in losers]
            )
            for team, sign in ((winners, 1), (losers, -1)):
                game_counts.update(team)
                for puuid in team:
                    rating_deltas[puuid] += sign * 32 / (1 + 10 ** (rating_diff / 400))
        for puuid, delta in rating_deltas.items():
            ratings[puuid] += max(-200, min(200, delta))
    expected = [
        {"puuid": puuid, "games": count, "rating": ratings[puuid]}
        for puuid, count in game_counts.items()
    ]
    assert_same_rows(collect_dicts(models.player_ratings(spark, data_dir)), expected)


def test_flags_injected_outliers_with_few_false_positives(spark, small_dir):
    games_df = games(*read_tables(spark, small_dir, PARTICIPANTS, MATCHES))
    is_injected = (xxhash64("participantid") % 200 == 0) & col("participant_role").isin(
        *ROLES
    )
    outlier_stats = {
        "kills": 0,
        "deaths": 25,
        "assists": 0,
        "damage_dealt_to_champions": 300,
        "vision_score": 0,
    }
    games_df = games_df.withColumns(
        {
            name: when(is_injected, value).otherwise(col(name))
            for name, value in outlier_stats.items()
        }
    )
    scores_pdf = to_pandas(
        score_performance_outliers(games_df).withColumn(
            "planted", is_injected.eqNullSafe(True)
        )
    )
    assert len(scores_pdf) == run_sql(small_dir, COMPLETE_GAMES_QUERY).num_rows
    assert (
        scores_pdf.is_unusual[scores_pdf.planted].mean() >= 0.9
        and scores_pdf.is_unusual[~scores_pdf.planted].mean() <= 0.02
    )


def test_item_effects_control_for_confounding_by_gold_earned(spark):
    rng = random.Random(5)
    causal_item = 1
    confounded_item = 2
    baseline_item = 3
    participants, items = [], []
    for n in range(8000):
        has_high_gold = rng.random() < 0.5
        has_causal_item = rng.random() < 0.5
        win = rng.random() < 0.2 + 0.4 * has_high_gold + 0.2 * has_causal_item
        participants.append(
            make_participant(
                f"p{n}",
                "m",
                championid=1,
                gold_earned=15000 if has_high_gold else 7000,
                win=win,
            )
        )
        inventory = (
            [baseline_item]
            + [causal_item] * has_causal_item
            + [confounded_item] * (rng.random() < (0.8 if has_high_gold else 0.1))
        )
        items += [{"participantid": f"p{n}m", "itemid": itemid} for itemid in inventory]
    games_df = games(
        make_df(spark, PARTICIPANTS, participants),
        make_df(spark, MATCHES, [{"matchid": "m", "duration": 1800.0}]),
    )
    effects_df = estimate_item_win_effects(
        make_df(spark, PARTICIPANT_ITEMS, items), games_df, make_df(spark, ITEMS, [])
    )
    estimates = {row.itemid: row for row in effects_df.collect()}
    assert estimates[confounded_item].win_rate > estimates[baseline_item].win_rate + 0.1
    assert (
        abs(estimates[confounded_item].effect)
        < 3 * estimates[confounded_item].standard_error
        < 0.06
    )
    assert (
        abs(estimates[causal_item].effect - 0.2)
        < 3 * estimates[causal_item].standard_error
        < 0.06
    )


def test_item_effects_have_standard_errors_with_high_item_cardinality(spark):
    participants = [
        make_participant(f"p{n}", "m", championid=1, gold_earned=9000, win=n % 3 == 0)
        for n in range(2100)
    ]
    items = [
        {"participantid": f"p{itemid // 2}m", "itemid": itemid}
        for itemid in range(4200)
    ]
    matches_df = make_df(spark, MATCHES, [{"matchid": "m", "duration": 1800.0}])
    games_df = games(make_df(spark, PARTICIPANTS, participants), matches_df)
    effects_df = estimate_item_win_effects(
        make_df(spark, PARTICIPANT_ITEMS, items), games_df, make_df(spark, ITEMS, [])
    )
    assert effects_df.where("standard_error BETWEEN 0.01 AND 1").count() == 4200
