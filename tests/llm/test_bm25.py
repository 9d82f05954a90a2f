import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matchlake.llm import bm25
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def tokenize(text):
    return re.sub(r"[^\w\s]", "", (text or "").lower()).split()


def brute_force_bm25(docs, queries, k=10, k1=1.2, b=0.75):
    doc_term_freqs = [(doc_id, Counter(tokenize(text))) for doc_id, text in docs]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(docs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    avg_doc_length = np.mean([tf.total() for _, tf in doc_term_freqs])
    for query_id, text in queries:
        scored, query_terms = [], set(tokenize(text))
        for doc_id, tf in doc_term_freqs:
            length_norm = k1 * (1 - b + b * tf.total() / avg_doc_length)
            score = math.fsum(
                idf[t] * tf[t] * (k1 + 1) / (tf[t] + length_norm)
                for t in query_terms & tf.keys()
            )
            scored += [(-score, doc_id)] * (score > 0)
        for rank, (neg_score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, doc_id, pytest.approx(-neg_score, abs=1e-6)


def make_queries_df(spark, texts):
    return documents(spark, texts).toDF("query_id", "text")


@pytest.mark.parametrize(
    "shard_bytes, block_terms, k", [(2**25, 10**6, 10), (100_000, 300, 3)]
)
def test_search_matches_brute_force(spark, shard_bytes, block_terms, k):
    texts = [
        generate_text(seed if seed % 3 else 0, 5 + seed % 50 if seed % 3 else 30)
        for seed in range(2400)
    ] + EDGE_CASE_TEXTS
    query_texts = [
        *texts[:20],
        *(generate_text(seed, seed % 4 + 1) for seed in range(5000, 5020)),
        *EDGE_CASE_TEXTS,
        "unheard",
    ]
    index = bm25.build_index(documents(spark, texts).repartition(2), shard_bytes)
    result_df = bm25.search(
        index, make_queries_df(spark, query_texts), k, block_terms=block_terms
    )
    assert collect_tuples(result_df) == list(
        brute_force_bm25(list(enumerate(texts)), enumerate(query_texts), k)
    )


def test_search_skips_postings_of_common_term(monkeypatch):
    texts = [f"common filler{i} {'rare' * (i % 500 == 0)}" for i in range(10_000)]
    shard_index = bm25._build_shard_index(
        pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    )
    common, rare = (
        bm25._extract_distinct_terms(pa.array([word]))[0][0].as_py()
        for word in ("common", "rare")
    )
    terms, idf = map(np.array, zip(*sorted([(common, 0.1), (rare, 6.0)])))
    searcher = bm25._ShardSearcher(
        shard_index, bm25._QueryTermStats(terms, idf, 2.0, 1.2, 0.75)
    )
    original_read = bm25._ShardSearcher._read
    read_sizes = []
    monkeypatch.setattr(
        searcher,
        "_read",
        lambda starts, sizes: read_sizes.extend(sizes)
        or original_read(searcher, starts, sizes),
    )
    hits, _ = searcher.search(np.arange(2), k=5, threshold=0)
    assert sorted(hits) == list(range(0, 10_000, 500)) and sum(read_sizes) == 20


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = spark.createDataFrame(
        [(2, "a b"), (2, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string"
    )
    index = bm25.build_index(docs_df.withColumn("terms", lit(0)))
    queries_df = docs_df.selectExpr("doc_id AS query_id", "text", "0 AS term").filter(
        "query_id IS DISTINCT FROM 1"
    )
    result_df = bm25.search(index, queries_df).withColumn("score", F.round("score", 6))
    score = round(2 * math.log(8 / 7), 6)
    expected = [
        dict(query_id=2, rank=rank, doc_id=doc_id, score=score)
        for rank, doc_id in enumerate([1, 2, 2], 1)
    ]
    assert_same_rows(collect_dicts(result_df), expected)


@pytest.mark.parametrize(
    "texts, asked", [([], ["a"]), ([None, ""], ["a"]), (["a"], [])]
)
def test_empty_index_or_no_queries_returns_empty_result(spark, texts, asked):
    result_df = bm25.search(
        bm25.build_index(documents(spark, texts)), make_queries_df(spark, asked)
    )
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "doc_id",
        "score",
    ]
