"""TF-IDF vectors over word shingles, with exact corpus-wide document frequencies.

A corpus has nearly as many distinct shingles as words, so their frequencies are too expensive to broadcast or join row
by row. Instead, texts are partitioned into blocks of a few megabytes. Each block's distinct shingles are shuffled as
sorted arrays to hash-range buckets, and each bucket returns the global document frequencies in the same order. This
avoids skew: even a very common shingle costs only one array element per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchlake.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    mix_hash64,
    to_list_array,
)
from matchlake.llm.text import Words, hash_strings

BLOCKS_PER_BUCKET = 2


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of normalized word shingles, and per-text offsets. A too-short text forms one shingle."""
    words = Words.of(texts).normalized()
    # Pad between texts so that a shingle starting in a short text cannot extend into the next one.
    starts = sizes_to_offsets(words.counts + shingle_size)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.counts)] = hash_strings(
        words.vocabulary
    )[words.index]
    hashes = padded_hashes[:-shingle_size]
    for shift in range(1, shingle_size):
        hashes = mix_hash64(hashes) + padded_hashes[shift : shift - shingle_size]
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return hashes[concat_ranges(starts[:-1], shingle_counts)], sizes_to_offsets(
        shingle_counts
    )


@dataclass(frozen=True)
class _Occurrences:
    """Term frequency of each (shingle, text) pair in a block, sorted by shingle and then by text."""

    shingle: np.ndarray
    text: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(texts: pa.Array, shingle_size: int) -> "_Occurrences":
        hashes, offsets = hash_shingles(texts, shingle_size)
        distinct_shingles, shingle_idx = np.unique(hashes, return_inverse=True)
        pair_keys = np.sort(shingle_idx * len(texts) + offsets_to_segment_ids(offsets))
        run_offsets = find_run_offsets(pair_keys)
        shingle_idx, text_idx = np.divmod(pair_keys[run_offsets[:-1]], len(texts))
        return _Occurrences(
            distinct_shingles[shingle_idx], text_idx, np.diff(run_offsets)
        )


@dataclass(frozen=True)
class ShingleVectors:
    """Sparse TF-IDF vectors for a block of texts, each sorted by shingle hash.

    Shingles that occur in only one text can never match, so only their total weight per text is kept, in ``private``.
    """

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    private: np.ndarray


def tf_idf(term_freq: np.ndarray, doc_freq: np.ndarray, text_count: int) -> np.ndarray:
    """Return sublinear term frequency times an inverse document frequency (IDF) scaled to between 1 and 2.

    With the standard unbounded IDF, the shingles of a text duplicated thousands of times would have negligible weight
    relative to the edits in its copies, so the most duplicated texts would be the hardest to detect.
    """
    return (1 + np.log(term_freq)) * (2 - np.log(doc_freq) / math.log(text_count + 1))


def _deduplicate_texts(block: pa.Table) -> pa.Table:
    return block.take(pc.index_in(block["text_id"].unique(), block["text_id"]))


def map_vectors(
    texts: DataFrame,
    text_count: int,
    block_count: int,
    shingle_size: int,
    func: Callable[[pa.Table, ShingleVectors], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's deduplicated (``block``, ``text_id``, ``text``) rows and their TF-IDF vectors."""
    bucket_count = math.ceil(block_count / BLOCKS_PER_BUCKET)

    def count_block_doc_freqs(block: pa.Table) -> pa.Table:
        shingles = _Occurrences.of(
            _deduplicate_texts(block)["text"], shingle_size
        ).shingle
        shingle_offsets = find_run_offsets(shingles)
        distinct_shingles = shingles[shingle_offsets[:-1]]
        bucket_ids = (
            (distinct_shingles >> np.uint64(32)) * np.uint64(bucket_count)
            >> np.uint64(32)
        ).view(np.int64)
        bucket_offsets = find_run_offsets(bucket_ids)
        return pa.table(
            {
                "bucket": bucket_ids[bucket_offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
                "shingles": to_list_array(
                    distinct_shingles.view(np.int64), bucket_offsets
                ),
                "holders": to_list_array(
                    np.diff(shingle_offsets).astype(np.int32), bucket_offsets
                ),
            }
        )

    def sum_doc_freqs(partial_counts: pa.Table) -> pa.Table:
        shingles, offsets = from_list_array(partial_counts["shingles"])
        shingle_idx = np.unique(shingles, return_inverse=True)[1]
        totals = np.bincount(
            shingle_idx, from_list_array(partial_counts["holders"])[0]
        ).astype(np.float32)
        return partial_counts.select(["block", "bucket"]).append_column(
            "totals", to_list_array(totals[shingle_idx], offsets)
        )

    def vectorize_and_apply(block: pa.Table, total_counts: pa.Table) -> pa.Table:
        block = _deduplicate_texts(block)
        occurrences = _Occurrences.of(block["text"], shingle_size)
        doc_freq = np.repeat(
            from_list_array(total_counts.sort_by("bucket")["totals"])[0],
            np.diff(find_run_offsets(occurrences.shingle)),
        )
        weights = tf_idf(occurrences.repeats, doc_freq.astype(np.float64), text_count)
        singleton_weights = np.bincount(
            occurrences.text, weights * (doc_freq == 1), len(block)
        )
        shared_idx = np.flatnonzero(doc_freq > 1)
        shared_idx = shared_idx[np.argsort(occurrences.text[shared_idx], kind="stable")]
        offsets = sizes_to_offsets(
            np.bincount(occurrences.text[shared_idx], minlength=len(block))
        )
        return func(
            block,
            ShingleVectors(
                occurrences.shingle[shared_idx],
                weights[shared_idx],
                offsets,
                singleton_weights,
            ),
        )

    # Both passes group the same rows by the same key, so the texts are shuffled only once.
    by_block = texts.groupBy("block")
    partial_counts = by_block.applyInArrow(
        count_block_doc_freqs,
        "bucket long, block long, shingles array<long>, holders array<int>",
    )
    total_counts = partial_counts.groupBy("bucket").applyInArrow(
        sum_doc_freqs, "block long, bucket long, totals array<float>"
    )
    return by_block.cogroup(total_counts.groupBy("block")).applyInArrow(
        vectorize_and_apply, schema
    )
