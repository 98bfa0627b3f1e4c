"""Plan sequence packing from a histogram of segment lengths.

Enumerates all patterns of up to three lengths that fill a sequence exactly, then fits their repeat
counts to the histogram by non-negative least squares (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The counts are rounded, and the remaining segments are packed
with best-fit decreasing. Cost is quadratic in the sequence length and independent of the number of
segments.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

_ACTIVE_SETS, _GRADIENT_STEPS = 30, 100
_TOLERANCE = 1e-3


class Layout(NamedTuple):
    """A packing layout as (segment length, count) pairs, and the number of sequences that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_layouts(histogram: np.ndarray) -> tuple[list[Layout], list[Layout]]:
    """Return the fitted and remainder layouts, which together cover every segment exactly once.

    ``histogram[n]`` is the number of segments of length n; the last index is the sequence length.
    """
    patterns = enumerate_patterns(histogram)
    fitted, remainder = _round_repeat_counts(
        patterns, fit_repeat_counts(patterns, histogram), histogram
    )
    return fitted, best_fit_decreasing(remainder)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly.

    Each column is one pattern, with lengths in descending order and 0 marking an unused slot.
    """
    capacity = len(histogram) - 1
    usable = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((3, 0), np.intp)]
    for longest in np.flatnonzero(usable):
        free_space = capacity - longest
        middle = np.arange((free_space + 1) // 2, min(longest, free_space) + 1)
        middle = middle[usable[middle] & usable[free_space - middle]]
        patterns.append(
            np.stack([np.full_like(middle, longest), middle, free_space - middle])
        )
    return np.hstack(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram by weighted least squares.

    Errors are weighted by segment length, since short leftovers are easy to pack. This is an
    active-set method: among patterns with the same longest length, the one with the steepest
    descent is added to the set, the set is solved by projected gradient descent, and patterns that
    reach zero are removed. This keeps the solution sparse, so rounding error is small.
    """
    weights = np.arange(len(histogram)) / (len(histogram) - 1)
    repeats = np.zeros(patterns.shape[1])
    if not len(repeats):
        return repeats
    _, group_starts, group_ids = np.unique(
        patterns[0], return_index=True, return_inverse=True
    )
    active = np.empty(0, np.intp)
    for _ in range(_ACTIVE_SETS):
        residual = weights * (
            histogram
            - _implied_histogram(patterns[:, active], repeats[active], histogram)
        )
        descent = residual[patterns].sum(axis=0)
        steepest = np.maximum(np.maximum.reduceat(descent, group_starts), _TOLERANCE)
        candidates = np.flatnonzero(descent >= steepest[group_ids])
        if not len(candidates):
            break
        active = np.union1d(
            active, candidates[np.unique(group_ids[candidates], return_index=True)[1]]
        )
        repeats[active] = _projected_gradient_descent(
            patterns[:, active], repeats[active], histogram, weights
        )
        active = active[repeats[active] > 0]
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Pack segments longest first into the tightest fit, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    bins = [(capacity, Layout((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, (runs, n_available) = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(n_available, n_remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    Layout((*runs, (length, per_sequence)), n_used),
                ),
            )
            if n_used < n_available:
                insort(bins, (free_space, Layout(runs, n_available - n_used)))
            n_remaining -= n_used * per_sequence
    return [layout for _, layout in bins if layout.runs]


def _implied_histogram(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the length histogram implied by the patterns and their repeat counts."""
    return np.bincount(
        patterns.ravel(), np.tile(repeats, len(patterns)), len(histogram)
    )


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, with step sizes from the Hessian's row sums."""
    curvature = (
        weights * _implied_histogram(patterns, np.ones(len(repeats)), histogram)
    )[patterns].sum(0)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        residual = weights * (
            histogram - _implied_histogram(patterns, lookahead, histogram)
        )
        updated = np.maximum(lookahead + residual[patterns].sum(axis=0) / curvature, 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Layout], np.ndarray]:
    """Round repeat counts down, capped by the available segments; return layouts and remainder."""
    layouts, remainder = [], histogram.copy()
    rounded = np.floor(repeats + _TOLERANCE).astype(np.int64)
    for pattern_idx in np.argsort(-rounded, kind="stable")[: np.count_nonzero(rounded)]:
        lengths = [length for length in patterns[:, pattern_idx].tolist() if length]
        runs = tuple(
            (length, lengths.count(length)) for length in dict.fromkeys(lengths)
        )
        n_sequences = int(
            min(
                rounded[pattern_idx],
                *(remainder[length] // count for length, count in runs)
            )
        )
        for length, count in runs:
            remainder[length] -= n_sequences * count
        if n_sequences:
            layouts.append(Layout(runs, n_sequences))
    return layouts, remainder
