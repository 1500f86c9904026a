"""Plan how to pack pieces into sequences, using only the histogram of piece lengths.

A pattern is a combination of up to three pieces that fills a sequence exactly. Pattern repeat
counts are fitted to the histogram by non-negative least squares (Krell et al., 2021) and then
rounded. The remaining pieces are packed with best-fit decreasing. The cost depends on the
sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_PATTERNS = 400_000

_FIT_ROUNDS = 4
_FIT_STEPS = 150


class Layout(NamedTuple):
    """``repeats`` sequences with the same ``contents``, given as (piece length, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Return layouts with a slot for every piece. ``histogram[n]`` counts the pieces of length n.

    The last index of the histogram is the sequence length.
    """
    remaining = histogram.copy()
    layouts = []
    # Rounding leaves a residual histogram, which is fitted again in the next round.
    for _ in range(_FIT_ROUNDS):
        patterns = exact_patterns(remaining)
        layouts += _allocate_patterns(
            patterns, _round_cumulative(fit_repeats(patterns, remaining)), remaining
        )
    return layouts + best_fit_decreasing(remaining)


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return descending triples of observed lengths that fill a sequence; 0 means no piece.

    For long sequences, the triples are evenly downsampled to about ``MAX_PATTERNS``.
    """
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    stride = capacity**2 // 12 // MAX_PATTERNS + 1
    patterns = [np.empty((0, 3), np.int64)]
    for longest in np.flatnonzero(histogram):
        free_space = capacity - longest
        middle = np.arange(min(longest, free_space), (free_space - 1) // 2, -stride)
        middle = middle[is_present[middle] & is_present[free_space - middle]]
        patterns.append(
            np.column_stack(
                [np.full(len(middle), longest), middle, free_space - middle]
            )
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts x >= 0 that minimise the weighted sum of squares of A x - histogram.

    A counts the pieces of each length in each pattern. The solver uses the multiplicative update
    of Daube-Witherspoon and Muehllehner (1986), which avoids materializing A. Longer pieces get
    more weight, since short leftovers are easy to place.
    """
    columns = np.ascontiguousarray(patterns.T)
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)

    def sum_by_pattern(length_counts: np.ndarray) -> np.ndarray:
        return sum((weights * length_counts).take(column) for column in columns)

    target = sum_by_pattern(histogram)
    repeats = np.ones(len(patterns))
    for _ in range(_FIT_STEPS):
        fitted_counts = sum(
            np.bincount(column, repeats, len(histogram)) for column in columns
        )
        repeats *= target / sum_by_pattern(fitted_counts)
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Put each piece, longest first, into the fullest sequence that has room for it.

    Sequences with identical contents are processed together, so large counts add no extra work.
    """
    capacity = len(histogram) - 1
    bins = [(capacity, Layout((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (contents, repeats) = bins.pop(bisect_left(bins, (length,)))
            count = min(free_space // length, remaining)
            filled = min(repeats, remaining // count)
            remaining -= count * filled
            insort(
                bins,
                (
                    free_space - count * length,
                    Layout((*contents, (length, count)), filled),
                ),
            )
            if filled < repeats:
                insort(bins, (free_space, Layout(contents, repeats - filled)))
    return [layout for _, layout in bins if layout.contents]


def _round_cumulative(repeats: np.ndarray) -> np.ndarray:
    """Round the running total, so that many small fractions still add up to whole sequences."""
    return np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)


def _allocate_patterns(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> list[Layout]:
    """Allocate each pattern's repeats as far as ``remaining`` allows, decrementing it in place."""
    layouts = []
    for pattern, requested in zip(
        patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        contents = tuple(Counter(filter(None, pattern)).items())
        if allocated := min(
            requested, *(int(remaining[length]) // count for length, count in contents)
        ):
            layouts.append(Layout(contents, allocated))
            for length, count in contents:
                remaining[length] -= count * allocated
    return layouts
