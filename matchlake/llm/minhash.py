"""Weighted MinHash signatures and exact weighted Jaccard similarity, for the vectors of one task.

A *sketch* row holds a text's shared ``shingles``, their ``weights``, and the ``total`` of all its weights.
"""

import numpy as np
import pyarrow as pa

from matchlake.llm.arrays import (
    from_list_array,
    lookup_sorted,
    sizes_to_offsets,
    reduce_segments,
    concat_ranges,
    mix_hash64,
    to_list_array,
    as_contiguous_array,
)
from matchlake.llm.shingles import ShingleVectors
from matchlake.llm.text import hash_strings

SKETCH_SCHEMA = "text_id binary, shared_part double, bands array<long>, total double, shingles array<long>, weights array<float>"


def _hash_to_uniform(hashes: np.ndarray, field: int) -> np.ndarray:
    """A number strictly between 0 and 1 from one of the three 21-bit fields of each hash."""
    bits = (hashes >> np.uint64(21 * field)).astype(np.uint32) & np.uint32(2**21 - 1)
    return (bits.astype(np.float32) + 0.5) * 2.0**-21


def sample_consistent_weighted(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """``count`` samples of each non-empty vector by improved consistent weighted sampling (Ioffe, 2010).

    Two vectors agree in a sample with a probability equal to their weighted Jaccard similarity. The random
    numbers of a feature come from its hash, so all tasks draw the same ones.
    """
    distinct, number = np.unique(features, return_inverse=True)
    log_weights = np.log(weights).astype(np.float32)
    sizes = np.diff(offsets)
    samples = np.empty((count, len(sizes)), np.uint64)
    for sample, salt in zip(samples, mix_hash64(np.arange(count, dtype=np.uint64))):
        first = mix_hash64(distinct ^ salt)
        second = mix_hash64(first)
        step = -np.log(_hash_to_uniform(first, 0) * _hash_to_uniform(first, 1))[number]
        log_scale = np.log(
            -np.log(_hash_to_uniform(second, 0) * _hash_to_uniform(second, 1))
        )[number]
        phase = _hash_to_uniform(first, 2)[number]
        level = np.floor(log_weights / step + phase)
        keys = log_scale - step * (level - phase + 1)
        lowest = np.flatnonzero(
            keys == np.repeat(reduce_segments(keys, offsets, np.minimum), sizes)
        )
        winners = lowest[np.searchsorted(lowest, offsets[:-1])]
        sample[:] = first[number[winners]] + level[winners].astype(np.int64).view(
            np.uint64
        )
    return samples


def build_sketches(
    text_ids: pa.ChunkedArray,
    vectors: ShingleVectors,
    threshold: float,
    bands: int,
    band_rows: int,
) -> pa.Table:
    """The sketches and band hashes of the texts that could reach the threshold with another one.

    No similarity of a text exceeds the part of its weight that it shares with anyone, which rules out most texts.
    """
    weights = vectors.weights.astype(np.float32)
    shared = reduce_segments(weights.astype(np.float64), vectors.offsets)
    total = shared + vectors.private
    chosen = np.flatnonzero((shared > 0) & (shared >= threshold * total))
    text_ids = as_contiguous_array(text_ids).take(chosen)
    sizes = np.diff(vectors.offsets)[chosen]
    entries = concat_ranges(vectors.offsets[chosen], sizes)
    offsets = sizes_to_offsets(sizes)
    shingles = vectors.shingles[entries]
    weights = weights[entries]

    # One feature that nobody else has stands for all private shingles: the similarities stay the same.
    samples = sample_consistent_weighted(
        np.insert(shingles, offsets[1:], hash_strings(text_ids)),
        np.insert(weights, offsets[1:], np.maximum(vectors.private[chosen], 1e-20)),
        sizes_to_offsets(sizes + 1),
        bands * band_rows,
    )
    band_hashes = (
        mix_hash64(samples).reshape(bands, band_rows, len(chosen)).sum(axis=1).T.ravel()
    )
    return pa.table(
        {
            "text_id": text_ids,
            "shared_part": shared[chosen] / total[chosen],
            "bands": to_list_array(
                band_hashes.view(np.int64), np.arange(len(chosen) + 1) * bands
            ),
            "total": total[chosen],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
            "weights": to_list_array(weights, offsets),
        }
    )


class SketchBatch:
    """A column of structs (``total``, ``shingles``, ``weights``) as flat arrays."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        total, shingles, weights = as_contiguous_array(column).flatten()
        shingles, self.offsets = from_list_array(shingles)
        self.shingles = shingles.view(np.uint64)
        self.weights = from_list_array(weights)[0].astype(np.float64)
        self.total, self.shared = total.to_numpy(), reduce_segments(
            self.weights, self.offsets
        )

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[row], self.offsets[row + 1])
        return self.shingles[span], self.weights[span]


def _weighted_jaccard(overlap: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return overlap / (totals - overlap)


def similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    """The weighted Jaccard similarity of two columns of sketches, row by row."""
    ours = SketchBatch(left)
    theirs = SketchBatch(right)
    overlap = np.zeros(len(left))
    for row in range(len(left)):
        shingles, weights = ours[row]
        overlap[row] = np.minimum(weights, lookup_sorted(*theirs[row], shingles)).sum()
    return pa.array(_weighted_jaccard(overlap, ours.total + theirs.total))


def find_spanning_edges(
    left: SketchBatch, right: SketchBatch, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Pairs of labels that connect whatever the similar (left, right) pairs connect, without redundant ones.

    ``labels`` numbers the known groups of the left rows and then of the right rows.
    """
    distinct, number = np.unique(right.shingles, return_inverse=True)
    sizes = np.diff(right.offsets)
    spread_out = np.zeros(len(distinct) + 1)
    labels, links, slots = labels.copy(), [], np.arange(len(distinct))
    right_labels = labels[len(left.total) :]
    for row, total in enumerate(left.total):
        at_best = _weighted_jaccard(
            np.minimum(left.shared[row], right.shared), total + right.total
        )
        others = np.flatnonzero((right_labels != labels[row]) & (at_best >= threshold))
        shingles, weights = left[row]
        own = lookup_sorted(distinct, slots, shingles, missing=-1)
        spread_out[own] = weights
        entries = concat_ranges(right.offsets[others], sizes[others])
        common = np.minimum(spread_out[number[entries]], right.weights[entries])
        spread_out[own] = 0
        similar = (
            _weighted_jaccard(
                reduce_segments(common, sizes_to_offsets(sizes[others])),
                total + right.total[others],
            )
            >= threshold
        )
        reached = np.unique(right_labels[others[similar]])
        links += [(labels[row], label) for label in reached]
        labels[np.isin(labels, reached)] = labels[row]
    return np.array(links, np.int64).reshape(-1, 2)
