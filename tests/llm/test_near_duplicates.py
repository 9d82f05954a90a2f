import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from matchlake.llm.minhash import sample_consistent_weighted
from matchlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words


def brute_force_clusters(texts, threshold=0.8):
    """Cluster texts by all-pairs weighted Jaccard similarity, using each cluster's first row index as its ID."""
    shingle_counts = {}
    for text in texts:
        tokens = re.sub(r"[^\w\s]", "", text.lower()).split()
        shingle_counts[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 2 - math.log(count, len(shingle_counts) + 1)
        for shingle, count in doc_freqs.items()
    }
    vectors = {
        text: Counter(
            {
                shingle: (1 + math.log(count)) * idf[shingle]
                for shingle, count in counts.items()
            }
        )
        for text, counts in shingle_counts.items()
    }
    shingle_sets, total_weights = (
        {text: agg(vector) for text, vector in vectors.items()}
        for agg in (set, Counter.total)
    )
    cluster_ids = {text: texts.index(text) for text in vectors}
    for (left, left_vector), (right, right_vector) in combinations(vectors.items(), 2):
        overlap = sum(
            min(left_vector[shingle], right_vector[shingle])
            for shingle in shingle_sets[left] & shingle_sets[right]
        )
        if overlap and overlap >= threshold * (
            total_weights[left] + total_weights[right] - overlap
        ):
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                text: min_id if cluster_id == max_id else cluster_id
                for text, cluster_id in cluster_ids.items()
            }
    return [(doc_id, cluster_ids[text]) for doc_id, text in enumerate(texts)]


def generate_near_duplicates(seed):
    """Generate groups of texts by randomly editing earlier members, so similarities fall on both sides of 0.8."""
    rng, texts = random.Random(seed), []
    for group_id, size in enumerate([90, 25, 8, 3, 2, 2, 1, 1, 1, 1]):
        members = [words(group_id, 150)]
        while len(members) < size:
            members.append(variant := list(rng.choice(members)))
            for _ in range(rng.randrange(6)):
                variant[rng.randrange(len(variant))] = f"edit{rng.randrange(1000)}"
        texts += map(" ".join, members)
    return rng.sample(texts, len(texts))


def test_sample_collision_rate_matches_weighted_jaccard_similarity():
    weights = np.random.default_rng(0).uniform(0.2, 6, (2, 60))
    features = np.concatenate([np.arange(60), np.arange(10, 70)]).astype(np.uint64)
    samples = sample_consistent_weighted(
        features, weights.ravel(), np.array([0, 60, 120]), 5000
    )
    overlap = np.minimum(weights[0, 10:], weights[1, :50]).sum()
    assert (samples[:, 0] == samples[:, 1]).mean() == pytest.approx(
        overlap / (weights.sum() - overlap), abs=0.02
    )


@pytest.mark.parametrize(
    "seed, options", [(1, {}), (2, {"tile_shingles": 1500}), (3, {"threshold": 0.9})]
)
def test_clusters_match_brute_force(spark, seed, options):
    texts = generate_near_duplicates(seed)
    expected = brute_force_clusters(texts, options.get("threshold", 0.8))
    assert (
        collect_tuples(cluster_near_duplicates(documents(spark, texts), **options))
        == expected
    )
    assert 10 < len({cluster_id for _, cluster_id in expected}) < len(set(texts))


def test_compares_full_text_ignoring_case_and_punctuation(spark):
    prefix = generate_text(1, 20_000)
    text = generate_text(2)
    texts = [
        f"{prefix} {generate_text(3, 20_000)}",
        f"{prefix} {generate_text(4, 20_000)}",
        text,
        text.upper().replace(" ", ",\n"),
    ]
    assert collect_tuples(
        cluster_near_duplicates(documents(spark, [*texts, "a b", "A, b!", "b a"]))
    ) == [(0, 0), (1, 1), (2, 2), (3, 2), (4, 4), (5, 4), (6, 6)]


def test_skewed_exact_and_near_duplicates_form_one_cluster_each(spark):
    text_col = when(col("id") % 3 == 0, generate_text(1, 200)).when(
        col("id") % 3 == 1, concat(lit(generate_text(2, 200)), "id")
    )
    docs_df = spark.range(6000).select(
        col("id").alias("doc_id"), text_col.otherwise(concat("id")).alias("text")
    )
    assert collect_tuples(cluster_near_duplicates(docs_df)) == [
        (i, i if i % 3 == 2 else i % 3) for i in range(6000)
    ]


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "twice"),
        (None, "no id"),
        (5, "same id"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("text_id", "block", "doc", "key", "size")}
    )
    singletons = [
        (doc_id, doc_id) for doc_id in [*range(2, len(EDGE_CASE_TEXTS)), 5, None]
    ]
    duplicates = [(0, 0), (1, 0), (20, 20), (20, 20), (None, 20)]
    assert Counter(collect_tuples(cluster_near_duplicates(docs_df))) == Counter(
        singletons + duplicates
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        set(rows) - {(1, ""), (None, "twice")}
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
