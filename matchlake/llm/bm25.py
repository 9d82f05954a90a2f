"""Exact BM25 top-k search over a sharded inverted index, with block-max WAND (Ding and Suel, 2011).

Each shard indexes the texts read by one task, so building the index needs no shuffle and posting list length is
bounded by shard size. Scores use the corpus-wide document count, mean length and document frequencies, so per-shard
results are comparable and can be merged exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    inline,
    log1p,
    size,
    struct,
)

from matchlake.llm.arrays import (
    lookup_sorted,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from matchlake.llm.text import (
    Words,
    rebatch_by_bytes,
    hash_strings,
    select_id_and_text,
    make_text_udf,
)
from matchlake.llm.top_k import RESULT_SCHEMA, TopKBuffer, search_in_blocks
from matchlake.operators.joins import attach
from matchlake.sources.scratch import materialize

SHARD_BYTES = 32 * 2**20
QUERY_BLOCK_TERMS = 1_000_000
BLOCK_DOCS = 256
# Maximum size of a shard's dense (posting list, document) score table. The longest lists that fit are its *long* lists.
MAX_SKIP_TABLE_SCORES = 2**22
# WAND can skip posting lists while their upper bounds sum to less than the threshold. Stopping at this fraction of the
# threshold leaves far fewer documents to look up in the skipped lists, which is faster with vectorized reads.
MAX_SKIPPED_FRACTION = 0.5
# Term scores are rounded to multiples of this, so sums are exact in any order and identical texts tie exactly.
SCORE_RESOLUTION = 2.0**-32

# One row per shard. ``terms`` holds sorted term hashes; ``docs`` and ``repeats`` hold the concatenated posting lists.
INDEX_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, list_sizes array<long>, "
    "docs array<int>, repeats array<int>"
)


def _compute_term_frequencies(
    words: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term hash, term frequency) for each text's distinct terms, ordered by text."""
    pairs = np.sort(offsets_to_segment_ids(words.offsets) << 32 | words.index)
    run_offsets = find_run_offsets(pairs)
    pairs = pairs[run_offsets[:-1]]
    terms = hash_strings(words.vocabulary).view(np.int64)[pairs & 0xFFFFFFFF]
    return (pairs >> 32).astype(np.int32), terms, np.diff(run_offsets).astype(np.int32)


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    text_indices, terms, _ = _compute_term_frequencies(Words.of(texts).normalized())
    return to_list_array(
        terms, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )


def _build_shard_index(shard: pa.RecordBatch) -> pa.RecordBatch:
    parts, doc_offset = [], 0
    for batch in rebatch_by_bytes([shard]):
        words = Words.of(batch["text"]).normalized()
        docs, terms, term_freqs = _compute_term_frequencies(words)
        parts.append((docs + doc_offset, terms, term_freqs, words.counts))
        doc_offset += len(batch)
    docs, terms, term_freqs, doc_lengths = map(np.concatenate, zip(*parts))
    order = np.argsort(terms, kind="stable")
    list_offsets = find_run_offsets(terms[order])
    columns = {
        "doc_ids": shard["doc_id"],
        "lengths": doc_lengths,
        "terms": terms[order[list_offsets[:-1]]],
        "list_sizes": np.diff(list_offsets),
        "docs": docs[order],
        "repeats": term_freqs[order],
    }
    return pa.record_batch(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an inverted index over (``doc_id``, ``text``), with one row and one file per shard.

    Terms are lowercased words without punctuation, hashed to 64 bits. Null text is treated as an empty document, rows
    with a null id are dropped, and duplicate rows are indexed separately.
    """
    texts = select_id_and_text(docs).dropna(subset="doc_id")
    shards = texts.mapInArrow(
        lambda batches: map(
            _build_shard_index, rebatch_by_bytes(batches, max_bytes=shard_bytes)
        ),
        INDEX_SCHEMA,
    )
    return materialize(shards, maxRecordsPerFile=1)


@dataclass(frozen=True)
class _QueryTermStats:
    """The sorted distinct terms of a query block, with corpus-wide statistics and BM25 parameters."""

    terms: np.ndarray
    idf: np.ndarray
    mean_length: float
    k1: float
    b: float


class _ShardSearcher:
    """Searches one shard's scored posting lists for the query terms, stored longest first.

    Nearly all postings that a query touches are in a few long lists. These are split into document blocks, each
    with a maximum score, so that blocks can be skipped. Short lists are cheaper to scan than to skip.
    """

    def __init__(self, row: pa.RecordBatch, stats: _QueryTermStats):
        self.doc_ids, doc_lengths, terms, list_sizes, docs, term_freqs = (
            column.flatten().to_numpy() for column in row.columns
        )
        sizes = lookup_sorted(terms, list_sizes, stats.terms)
        order = np.argsort(-sizes)
        self.list_of_term = np.argsort(order)
        self.sizes = sizes[order]
        self.starts = sizes_to_offsets(self.sizes)
        postings = concat_ranges(
            lookup_sorted(terms, sizes_to_offsets(list_sizes), stats.terms)[order],
            self.sizes,
        )
        self.docs = docs[postings].astype(np.intp)
        term_freqs = term_freqs[postings]
        length_norm = stats.k1 * (
            1 - stats.b + stats.b * doc_lengths / stats.mean_length
        )
        scores = (
            np.repeat(stats.idf[order] * (stats.k1 + 1), self.sizes)
            * term_freqs
            / (term_freqs + length_norm[self.docs])
        )
        self.scores = np.ceil(scores / SCORE_RESOLUTION) * SCORE_RESOLUTION

        self.block_count = -(-len(self.doc_ids) // BLOCK_DOCS)
        self.capacity = self.block_count * BLOCK_DOCS
        num_long_lists = min(MAX_SKIP_TABLE_SCORES // self.capacity, len(sizes))
        flat_indices = (
            offsets_to_segment_ids(self.starts[: num_long_lists + 1]) * self.capacity
            + self.docs[: self.starts[num_long_lists]]
        )
        self.skip_table = np.zeros((num_long_lists, self.block_count, BLOCK_DOCS))
        self.skip_table.put(flat_indices, self.scores[: len(flat_indices)])
        self.block_maxima, self.block_sizes = self.skip_table.max(
            axis=2
        ), np.count_nonzero(self.skip_table, axis=2)
        self.block_starts = sizes_to_offsets(self.block_sizes.ravel())[:-1].reshape(
            self.block_sizes.shape
        )

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sum the scores in the given posting ranges by document."""
        postings = concat_ranges(starts, sizes)
        return np.bincount(
            self.docs.take(postings), self.scores.take(postings), self.capacity
        )

    def _skip_to(self, lists: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Look up the score for each long list (row) and document (column) without scanning the lists."""
        return self.skip_table.take(lists[:, None] * self.capacity + docs)

    def search(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the shard's top ``k`` documents that score at least ``threshold``."""
        lists = np.sort(self.list_of_term[terms])
        lists = lists[self.sizes[lists] > 0]
        if not len(lists):
            return self.doc_ids[:0], self.scores[:0]
        long_lists, short_lists = np.split(
            lists, [np.searchsorted(lists[:-1], len(self.skip_table))]
        )

        # Seed the threshold with the top-scoring documents from the short lists.
        partial_scores = self._read(self.starts[short_lists], self.sizes[short_lists])
        seed_docs = np.flatnonzero(partial_scores > 0)
        if len(seed_docs) >= k:
            seed_docs = seed_docs[np.argpartition(partial_scores[seed_docs], -k)[-k:]]
            threshold = max(
                threshold,
                (
                    partial_scores[seed_docs]
                    + self._skip_to(long_lists, seed_docs).sum(axis=0)
                ).min(),
            )

        # block_bounds[i, j]: upper bound on the score that a document in block j gets from the i longest lists.
        block_bounds = np.zeros((len(long_lists) + 1, self.block_count))
        np.cumsum(self.block_maxima[long_lists], axis=0, out=block_bounds[1:])
        # Skip blocks whose upper bound is below the threshold. In the remaining blocks, the lists before the pivot
        # cannot reach the threshold on their own, so only the lists from the pivot onward generate candidates.
        is_live = (
            partial_scores.reshape(-1, BLOCK_DOCS).max(axis=1) + block_bounds[-1]
            >= threshold
        )
        pivots = (block_bounds[1:] < MAX_SKIPPED_FRACTION * threshold).sum(axis=0)
        is_essential = is_live & (np.arange(len(long_lists))[:, None] >= pivots)
        partial_scores += self._read(
            self.block_starts[long_lists][is_essential],
            self.block_sizes[long_lists][is_essential],
        )
        doc_bounds = partial_scores + np.repeat(
            np.where(
                is_live, block_bounds[pivots, np.arange(self.block_count)], -np.inf
            ),
            BLOCK_DOCS,
        )
        candidates = np.flatnonzero(doc_bounds >= max(threshold, SCORE_RESOLUTION))
        candidates = candidates[np.argsort(-doc_bounds[candidates])]

        # Fully score the candidates in descending order of upper bound. Each batch may raise the threshold.
        docs = candidates[:0]
        scores = partial_scores[:0]
        batch_size = 4 * k
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            is_skipped = np.arange(pivots.max())[:, None] < pivots[batch // BLOCK_DOCS]
            full_scores = partial_scores[batch] + (
                self._skip_to(long_lists[: len(is_skipped)], batch) * is_skipped
            ).sum(axis=0)
            docs = np.concatenate([docs, batch])
            scores = np.concatenate([scores, full_scores])
            if len(scores) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k])
            candidates = candidates[doc_bounds[candidates] >= threshold]
        return self.doc_ids[docs[scores >= threshold]], scores[scores >= threshold]


def _add_query_idf(
    index: DataFrame, queries: DataFrame, doc_count: int, k: int
) -> DataFrame:
    """Return each query's terms that occur in the corpus, with their inverse document frequencies."""
    doc_freqs = (
        index.select(inline(arrays_zip("terms", "list_sizes")))
        .groupBy(col("terms").alias("term"))
        .agg(F.sum("list_sizes").alias("frequency"))
    )
    terms = make_text_udf(_extract_distinct_terms, "array<long>")("text")
    query_terms = queries.dropna(subset="query_id").select(
        "query_id", explode_outer(terms).alias("term")
    )
    idf = log1p((doc_count - col("frequency") + 0.5) / (col("frequency") + 0.5))
    return (
        attach(query_terms, doc_freqs, ["term"], "inner")
        .groupBy("query_id")
        .agg(collect_set(struct("term", idf.alias("idf"))).alias("terms"))
        .select(
            "query_id", "terms.term", "terms.idf", (size("terms") + k).alias("size")
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = QUERY_BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents per (``query_id``, ``text``) as (``query_id``, ``rank``, ``doc_id``, ``score``).

    Query terms are deduplicated, and rows with the same id are merged into one query. Only documents that share a
    term with the query are returned, so a null or empty query, or one with a null id, has no results. Ties are broken
    by ascending ``doc_id``.
    """
    doc_count, mean_length = (
        index.select(explode("lengths").alias("n")).agg(count("n"), avg("n")).first()
    )

    def search_block(block: list[Row]) -> DataFrame:
        query_ids = np.array([query.query_id for query in block], np.int64)
        query_terms, idf = (
            np.concatenate([query[name] for query in block]) for name in ("term", "idf")
        )
        terms, first_indices, term_indices = np.unique(
            query_terms, return_index=True, return_inverse=True
        )
        stats = _QueryTermStats(terms, idf[first_indices], mean_length, k1, b)
        query_ends = np.cumsum([len(query.term) for query in block])

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKBuffer(query_ids, k)
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                searcher = _ShardSearcher(row, stats)
                for query_index, query_term_indices in enumerate(
                    np.split(term_indices, query_ends[:-1])
                ):
                    ids, scores = searcher.search(
                        query_term_indices, k, max(-top_k.worst[query_index], 0)
                    )
                    top_k.offer(np.full(len(ids), query_index), ids, -scores)
            yield top_k.rows()

        return index.filter(size("terms") > 0).mapInArrow(search_shards, RESULT_SCHEMA)

    results = search_in_blocks(
        _add_query_idf(index, queries, doc_count, k), search_block, k, block_terms
    )
    return results.select(
        "query_id", "rank", col("id").alias("doc_id"), (-col("cost")).alias("score")
    )
