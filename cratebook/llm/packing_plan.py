"""Plan which chunk lengths to pack into each context window, using only the length histogram.

Implements non-negative least squares histogram packing (Krell et al., 2021). Runtime and plan size
depend on the context length, not on the number of chunks.
"""

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many classes to keep the least squares problem small.
_NUM_LENGTH_CLASSES = 256


class Layout(NamedTuple):
    """A packing pattern shared by `windows` sequences; `runs` holds (length, repeats) pairs."""

    windows: int
    runs: tuple[tuple[int, int], ...]
    free: int


def plan_splits(
    histogram: np.ndarray, max_padding: float, max_depth: int = 3
) -> tuple[dict[int, list[int]], list[Layout]]:
    """Return the subchunk sizes for each length that needs splitting, and the resulting layouts.

    Nothing is split if the padding ratio is within `max_padding`, with a tolerance of one window.
    Otherwise the longest unaligned length in each underfilled layout is split into a unit fraction
    of the window, which packs well with itself, and a remainder. The plan is then recomputed, using
    the remainders to fill gaps.
    """
    window = len(histogram) - 1
    splits = {length: [length] for length in np.flatnonzero(histogram).tolist()}
    while True:
        counts = np.zeros(window + 1, np.int64)
        for length, sizes in splits.items():
            np.add.at(counts, sizes, histogram[length])
        layouts = plan_windows(counts, max_depth)
        allowed_padding = max_padding * window
        excess_padding = sum(
            layout.windows * (layout.free - allowed_padding) for layout in layouts
        )
        underfilled = (layout for layout in layouts if layout.free > allowed_padding)
        unaligned_lengths = {
            _longest_unaligned_length(layout, window) for layout in underfilled
        } - {0}
        if excess_padding < window or not unaligned_lengths:
            return {
                length: sizes for length, sizes in splits.items() if len(sizes) > 1
            }, layouts
        new_splits = {
            size: (
                _floor_to_window_fraction(size, window),
                size - _floor_to_window_fraction(size, window),
            )
            for size in unaligned_lengths
        }
        for length, sizes in splits.items():
            splits[length] = [
                part for size in sizes for part in new_splits.get(size, [size])
            ]


def plan_windows(histogram: np.ndarray, max_depth: int = 3) -> list[Layout]:
    """Return layouts with exactly `histogram[n]` slots of each length `n`.

    The window size is the last index of `histogram`. Combinations of up to `max_depth` lengths fill
    most windows, and the remaining chunks are packed greedily.
    """
    remaining = histogram.astype(np.int64)
    window = len(histogram) - 1
    class_width = -(-window // _NUM_LENGTH_CLASSES)
    num_classes = window // class_width
    class_counts = (
        remaining[1 : num_classes * class_width + 1]
        .reshape(num_classes, class_width)
        .sum(axis=1)
    )
    combinations = list(integer_partitions(num_classes, max_depth, num_classes))
    packing_matrix = np.array(
        [
            np.bincount(combination, minlength=num_classes + 1)[1:]
            for combination in combinations
        ]
    ).T
    # Weight each class by its length so the residual is measured in tokens rather than chunks.
    weights = np.arange(1, num_classes + 1) / num_classes
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], class_counts * weights
        )
    )

    layouts = []
    for index in np.flatnonzero(repeats):
        layouts += _allocate_lengths(
            combinations[index], int(repeats[index]), class_width, remaining
        )
    return _best_fit_decreasing(layouts, remaining)


def integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending tuples of up to `max_parts` integers in 1..`max_value` summing to `total`."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in integer_partitions(total - first, max_parts - 1, first):
            yield first, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the `x >= 0` that minimizes `||matrix @ x - target||` with the Lawson-Hanson method.

    The solution has at most as many nonzeros as `matrix` has rows, so rounding adds little error.
    """
    rows, columns = np.nonzero(matrix)
    normalized_entries = matrix[rows, columns] / np.linalg.norm(matrix, axis=0)[columns]
    tolerance = 1e-7 * np.linalg.norm(target)
    # Active column indices, their coefficients, and the inverse of their Gram matrix.
    active = np.empty(0, int)
    coeffs = np.empty(0)
    gram_inv = np.empty((0, 0))
    vectors = np.ascontiguousarray(matrix.T)
    squared_error = np.inf
    while True:
        residual = target - coeffs @ vectors[active]
        correlations = np.bincount(
            columns, normalized_entries * residual[rows], len(vectors)
        )
        correlations[active] = 0
        entering = correlations.argmax()
        if correlations[entering] <= tolerance or residual @ residual >= squared_error:
            return np.bincount(active, coeffs, len(vectors))
        squared_error = residual @ residual
        projection_coeffs = gram_inv @ (vectors[active] @ vectors[entering])
        orthogonal = vectors[entering] - projection_coeffs @ vectors[active]
        border = np.append(-projection_coeffs, 1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / (orthogonal @ orthogonal)
        )
        active = np.append(active, entering)
        coeffs = np.append(coeffs, 0)
        while True:
            active_vectors = vectors[active]
            direction = gram_inv @ (active_vectors @ (target - coeffs @ active_vectors))
            infeasible = np.flatnonzero(coeffs + direction < 0)
            if not len(infeasible):
                coeffs = coeffs + direction
                break
            step_sizes = coeffs[infeasible] / -direction[infeasible]
            leaving = infeasible[step_sizes.argmin()]
            keep_mask = np.ones(len(active), bool)
            keep_mask[leaving] = False
            gram_inv = gram_inv - np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            coeffs = np.maximum(coeffs + step_sizes.min() * direction, 0)
            active = active[keep_mask]
            coeffs = coeffs[keep_mask]
            gram_inv = gram_inv[keep_mask][:, keep_mask]


def _floor_to_window_fraction(length: int, window: int) -> int:
    """Return the largest `window // k`, for integer `k >= 1`, that does not exceed `length`."""
    return window // (window // (length + 1) + 1)


def _longest_unaligned_length(layout: Layout, window: int) -> int:
    return max(
        (
            length
            for length, _ in layout.runs
            if _floor_to_window_fraction(length, window) < length
        ),
        default=0,
    )


def _allocate_lengths(
    combination: tuple[int, ...],
    num_windows: int,
    class_width: int,
    remaining: np.ndarray,
) -> Iterator[Layout]:
    """Fill up to `num_windows` windows with an actual length per class, decrementing `remaining`."""
    while num_windows:
        runs: dict[int, int] = {}
        for length_class in combination:
            lengths = range(
                length_class * class_width, (length_class - 1) * class_width, -1
            )
            length = next(
                (size for size in lengths if remaining[size] > runs.get(size, 0)), None
            )
            if length is None:
                return
            runs[length] = runs.get(length, 0) + 1
        count = min(
            num_windows,
            *(int(remaining[size]) // repeats for size, repeats in runs.items()),
        )
        for length, repeats in runs.items():
            remaining[length] -= count * repeats
        num_windows -= count
        used_tokens = sum(length * repeats for length, repeats in runs.items())
        yield Layout(count, tuple(runs.items()), len(remaining) - 1 - used_tokens)


def _best_fit_decreasing(layouts: list[Layout], remaining: np.ndarray) -> list[Layout]:
    """Pack the `remaining` lengths, longest first, into the fullest windows with enough capacity."""
    layouts = sorted(layouts, key=_free_capacity)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_chunks = int(remaining[length])
        while num_chunks:
            index = bisect.bisect_left(layouts, length, key=_free_capacity)
            is_new = index == len(layouts)
            best_fit = (
                Layout(num_chunks, (), len(remaining) - 1)
                if is_new
                else layouts.pop(index)
            )
            repeats = min(num_chunks, best_fit.free // length)
            count = min(best_fit.windows, num_chunks // repeats)
            num_chunks -= count * repeats
            updated_layout = Layout(
                count,
                (*best_fit.runs, (length, repeats)),
                best_fit.free - length * repeats,
            )
            bisect.insort(layouts, updated_layout, key=_free_capacity)
            if count < best_fit.windows and not is_new:
                bisect.insort(
                    layouts,
                    best_fit._replace(windows=best_fit.windows - count),
                    key=_free_capacity,
                )
    return layouts


def _free_capacity(layout: Layout) -> int:
    return layout.free
