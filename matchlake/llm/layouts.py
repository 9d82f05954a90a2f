"""Sequence packing from a length histogram, using non-negative least squares (Krell et al., 2021).

A packing plan lists each *layout* (combination of sequence lengths) with its repeat count. Plan size and solve
time depend only on the window size, not on the number of sequences in the histogram.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from matchlake.llm.arrays import concat_ranges

# The least-squares step rounds lengths up into at most this many size buckets.
MAX_SIZE_BUCKETS = 256


@dataclass(frozen=True)
class Layout:
    """A packing pattern shared by ``repeats`` windows, with ``contents`` as ordered (length, copies) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def used(self) -> int:
        return sum(length * copies for length, copies in self.contents)


def enumerate_size_combinations(total: int, depth: int) -> np.ndarray:
    """Return all combinations of at most ``depth`` sizes that sum to ``total``, as ascending zero-padded rows."""
    rows = np.zeros((1, 1), np.int64)
    for remaining_parts in range(depth, 1, -1):
        num_choices = (total - rows.sum(axis=1)) // remaining_parts - rows[:, -1] + 1
        rows = np.column_stack(
            [
                np.repeat(rows, num_choices, axis=0),
                concat_ranges(rows[:, -1], num_choices),
            ]
        )
    return np.column_stack([rows[:, 1:], total - rows.sum(axis=1)])


def solve_repeat_counts(candidates: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the non-negative repeat count per combination that minimises squared error against the size histogram.

    Uses the Lawson-Hanson active-set method. The solution has no more combinations than there are sizes, which
    matters because each repeat count is rounded afterwards.
    """
    slots, active, repeats = (
        np.ascontiguousarray(candidates.T),
        np.zeros(0, np.int64),
        np.zeros(0),
    )
    columns, tolerance = np.zeros((0, len(histogram))), 1e-7 * histogram.max()
    error = np.inf
    while len(candidates):
        residual = histogram - repeats @ columns
        gains = sum(residual.take(slot) for slot in slots)
        best = gains.argmax()
        if gains[best] <= tolerance or residual @ residual >= error:
            break
        error = residual @ residual
        column = np.bincount(candidates[best], candidates[best] > 0, len(histogram))
        active, repeats, columns = (
            np.append(active, best),
            np.append(repeats, 0),
            np.vstack([columns, column]),
        )
        while (
            (unconstrained := np.linalg.solve(columns @ columns.T, columns @ histogram))
            < 0
        ).any():
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (repeats - unconstrained)[negative]
            repeats += step_sizes.min() * (unconstrained - repeats)
            drop_index = negative[step_sizes.argmin()]
            active, repeats, columns = (
                np.delete(array, drop_index, axis=0)
                for array in (active, repeats, columns)
            )
        repeats = unconstrained
    return np.bincount(active, repeats, len(candidates))


def _fill_windows(
    slots: list[list[int]], repeats: int, length_counts: Counter
) -> Iterator[Layout]:
    """Fill up to ``repeats`` windows with one length per slot, consuming ``length_counts`` until a slot runs out."""
    while repeats:
        contents = Counter()
        for lengths in slots:
            available = [
                length for length in lengths if length_counts[length] > contents[length]
            ]
            if not available:
                return
            contents[max(available)] += 1
        num_windows = min(
            repeats,
            *(length_counts[length] // copies for length, copies in contents.items()),
        )
        length_counts.subtract(
            {length: num_windows * copies for length, copies in contents.items()}
        )
        repeats -= num_windows
        yield Layout(tuple(sorted(contents.items(), reverse=True)), num_windows)


def _pack_best_fit(
    layouts: list[Layout], length_counts: Counter, window: int
) -> list[Layout]:
    """Pack ``length_counts`` into ``layouts`` with best-fit decreasing, opening new windows as needed."""

    def free_space(layout: Layout) -> int:
        return window - layout.used

    layouts = sorted([*layouts, Layout((), length_counts.total())], key=free_space)
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            best_fit = layouts.pop(bisect.bisect_left(layouts, length, key=free_space))
            copies = min(free_space(best_fit) // length, remaining)
            num_windows = min(best_fit.repeats, remaining // copies)
            bisect.insort(
                layouts,
                Layout((*best_fit.contents, (length, copies)), num_windows),
                key=free_space,
            )
            if num_windows < best_fit.repeats:
                bisect.insort(
                    layouts,
                    Layout(best_fit.contents, best_fit.repeats - num_windows),
                    key=free_space,
                )
            remaining -= num_windows * copies
    return [layout for layout in layouts if layout.contents]


def plan_layouts(histogram: Mapping[int, int], window: int, depth: int) -> list[Layout]:
    """Return layouts that pack exactly the lengths in ``histogram``, which must be between 1 and ``window``."""
    if not all(length is not None and 1 <= length <= window for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {window}")
    num_buckets = min(MAX_SIZE_BUCKETS, window)
    length_counts = Counter(histogram)
    lengths_by_bucket = [[] for _ in range(num_buckets + 1)]
    for length in length_counts:
        lengths_by_bucket[-(-length * num_buckets // window)].append(length)
    bucket_counts = np.array(
        [
            sum(length_counts[length] for length in lengths)
            for lengths in lengths_by_bucket
        ],
        float,
    )

    candidates = enumerate_size_combinations(num_buckets, depth)
    candidates = candidates[
        ((bucket_counts[candidates] > 0) | (candidates == 0)).all(axis=1)
    ]
    repeats = np.rint(solve_repeat_counts(candidates, bucket_counts)).astype(np.int64)
    layouts = []
    # Long sequences have the fewest packing options, so fill their combinations first.
    for index in sorted(np.flatnonzero(repeats), key=lambda row: -candidates[row, -1]):
        layouts += _fill_windows(
            [lengths_by_bucket[size] for size in candidates[index] if size],
            int(repeats[index]),
            length_counts,
        )
    return _pack_best_fit(layouts, length_counts, window)


def drop_underfilled_windows(
    layouts: list[Layout], window: int, max_padding: float
) -> tuple[list[Layout], Counter]:
    """Drop the emptiest windows until the overall padding fraction is at most ``max_padding``.

    Returns the retained layouts and a histogram of the dropped lengths.
    """
    padding_budget = 0.0
    retained_layouts = []
    dropped_counts = Counter()
    for layout in sorted(layouts, key=lambda layout: -layout.used):
        excess_padding = (1 - max_padding) * window - layout.used
        repeats = (
            layout.repeats
            if excess_padding <= 0
            else min(layout.repeats, max(int(padding_budget / excess_padding), 0))
        )
        padding_budget -= repeats * excess_padding
        retained_layouts += [Layout(layout.contents, repeats)] * (repeats > 0)
        for length, copies in layout.contents:
            dropped_counts[length] += copies * (layout.repeats - repeats)
    return retained_layouts, +dropped_counts
