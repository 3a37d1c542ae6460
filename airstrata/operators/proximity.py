"""Exact Euclidean comparisons between two bounded blocks of points, inside one task.

Blocks are matrices with one row per feature. Bounding boxes prune most pairs, a matrix product filters
the rest, and any pair within rounding error of the threshold is checked with the exact distance.
"""

from collections.abc import Iterator

import numpy as np

from airstrata.functions.metrics import EUCLIDEAN

NEAREST, FARTHEST = 1, -1

_ROUNDING_TOLERANCE = 1e-12
_VALUES_PER_BATCH = 65_536
_INITIAL_CANDIDATE_COUNT = 384
_MIN_PAIRS_TO_SPLIT = 150_000
# Integer sums in float32 are exact up to this value.
_FLOAT32_MAX_EXACT_INT = 2**24


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the exact distances between corresponding points of ``a`` and ``b``."""
    return EUCLIDEAN.between(a.T, b.T)


def pair_distances(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the exact distances between points ``i`` of ``a`` and ``j`` of ``b``, batched to limit memory use."""
    result = np.empty(len(i))
    batch_size = max(_VALUES_PER_BATCH // len(a), 1)
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        result[batch] = distances(a.take(i[batch], axis=1), b.take(j[batch], axis=1))
    return result


def bounding_box(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper corners of the points' bounding box."""
    return x.min(axis=1, keepdims=True), x.max(axis=1, keepdims=True)


def gap(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on distances between two boxes. A point is a box with equal corners."""
    return _column_norms(
        np.maximum(np.maximum(low - other_high, other_low - high), 0)
    ) * (1 - _ROUNDING_TOLERANCE)


def max_box_distance(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return an upper bound on distances between two boxes."""
    return _column_norms(np.maximum(high - other_low, other_high - low)) * (
        1 + _ROUNDING_TOLERANCE
    )


def score_lower_bound(sign: int, *boxes: np.ndarray) -> np.ndarray:
    """Return a lower bound on ``sign * distance`` between two boxes."""
    return gap(*boxes) if sign == NEAREST else -max_box_distance(*boxes)


def _column_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", vectors, vectors))


def partition_spatially(x: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield the indices of compact chunks of at most ``size`` points by repeatedly bisecting the widest axis."""
    stack = [np.arange(x.shape[1])] if x.size else []
    while stack:
        indices = stack.pop()
        if len(indices) <= size:
            yield indices
        else:
            stack += _bisect_widest_axis(indices, x.take(indices, axis=1))


def _bisect_widest_axis(points: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
    half_low, half_high = (corner[:, 0] / 2 for corner in bounding_box(x))
    axis = np.argmax(half_high - half_low)
    is_upper = x[axis] > half_low[axis] + half_high[axis]
    if is_upper.all() or not is_upper.any():
        is_upper = np.arange(len(points)) >= len(points) // 2
    return [points[is_upper], points[~is_upper]]


def _max_chunk_size(x: np.ndarray) -> int:
    # Bounding boxes prune less in higher dimensions, so use larger chunks for the matrix product.
    return min(max(128, 16 * len(x)), 512)


def approx_squared_distances(
    a: np.ndarray, b: np.ndarray, dtype: type = np.float32
) -> tuple[np.ndarray, float]:
    """Return the pairwise squared distances between ``a`` and ``b``, and a bound on their rounding error."""
    left, right = (_augment_with_squared_norms(x - a[:, :1], dtype) for x in (a, b))
    max_norm_sum = float(left[0].max()) + float(right[0].max())
    float_info = np.finfo(dtype)
    error = 4 * (len(a) + 4) * float(float_info.eps) * max_norm_sum + float(
        float_info.tiny
    )
    # |a - b|^2 is the dot product of (1, |a|^2, -2a) and (|b|^2, 1, b).
    left[1], left[0] = left[0], 1
    left[2:] *= -2
    return left.T @ right, error if 4 * max_norm_sum < float(float_info.max) else np.inf


def _augment_with_squared_norms(x: np.ndarray, dtype: type) -> np.ndarray:
    """Prepend a row of squared norms and a row of ones to ``x``."""
    augmented = np.ones((len(x) + 2, x.shape[1]), dtype=dtype)
    augmented[0], augmented[2:] = np.einsum("ij,ij->j", x, x), x
    return augmented


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _closer_than(a: np.ndarray, b: np.ndarray, cutoff: float) -> np.ndarray:
    sq_distances, error = approx_squared_distances(a, b)
    is_close = sq_distances < cutoff * cutoff - error
    is_far = sq_distances > cutoff * cutoff + error
    i, j = _nonzero_indices(is_close == is_far)
    is_close[i, j] = pair_distances(a, b, i, j) < cutoff
    return is_close


def _iter_radius_chunks(
    a: np.ndarray, b: np.ndarray, cutoff: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Like ``iter_neighbor_masks``, but the mask is None when all pairs are known to be within ``cutoff``."""
    stack = [(np.arange(a.shape[1]), np.arange(b.shape[1]), b)]
    while stack:
        a_idx, b_idx, candidates = stack.pop()
        chunk = a.take(a_idx, axis=1)
        close_to_all, undecided = _prune_by_bounding_ball(chunk, candidates, cutoff)
        if close_to_all.size:
            yield a_idx, b_idx[close_to_all], None
        b_idx, candidates = b_idx[undecided], candidates.take(undecided, axis=1)
        if (
            len(a_idx) > _max_chunk_size(a)
            and len(a_idx) * len(b_idx) > _MIN_PAIRS_TO_SPLIT
        ):
            stack += [
                (half, b_idx, candidates) for half in _bisect_widest_axis(a_idx, chunk)
            ]
        elif b_idx.size:
            yield a_idx, b_idx, _closer_than(chunk, candidates, cutoff)


def _prune_by_bounding_ball(
    chunk: np.ndarray, candidates: np.ndarray, cutoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``candidates`` known to be close to all of ``chunk``, and of those still to be checked.

    For a compact chunk, the bounding ball gives both bounds from one distance. For a wide chunk, the
    bounding box prunes better.
    """
    low, high = bounding_box(chunk)
    center = low / 2 + high / 2
    radius = _column_norms(chunk - center).max()
    if not radius < cutoff:
        return np.arange(0), np.flatnonzero(
            _column_norms(candidates - np.clip(candidates, low, high))
            * (1 - _ROUNDING_TOLERANCE)
            < cutoff
        )
    center_dist = _column_norms(candidates - center)
    close_to_all = center_dist < cutoff * (1 - _ROUNDING_TOLERANCE) - radius
    return np.flatnonzero(close_to_all), np.flatnonzero(
        (center_dist < cutoff * (1 + _ROUNDING_TOLERANCE) + radius) & ~close_to_all
    )


def _weighted_row_sums(mask: np.ndarray | None, weight: np.ndarray) -> np.ndarray:
    """Compute ``mask @ weight``, optimized for weights that are mostly 1."""
    if mask is None:
        return weight.sum()
    bit_counts = (
        np.bitwise_count(np.packbits(mask, axis=1)) if mask.flags.c_contiguous else mask
    )
    non_unit_idx = np.flatnonzero(weight != 1)
    return bit_counts.sum(axis=1, dtype=np.int32) + mask[:, non_unit_idx] @ (
        weight[non_unit_idx] - 1
    )


def sum_weights_within(
    a: np.ndarray, b: np.ndarray, weight: np.ndarray, cutoff: float
) -> np.ndarray:
    """For each point of ``a``, sum the weights of the points of ``b`` strictly closer than ``cutoff``."""
    total = np.zeros(a.shape[1], dtype=np.int64)
    for a_idx, b_idx, mask in _iter_radius_chunks(a, b, cutoff):
        total[a_idx] += _weighted_row_sums(mask, weight[b_idx])
    return total


def sum_weights_bidirectional(
    a: np.ndarray,
    b: np.ndarray,
    a_weight: np.ndarray,
    b_weight: np.ndarray,
    cutoff: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``sum_weights_within`` from ``a`` to ``b`` and from ``b`` to ``a``, comparing each pair once."""
    a_total = np.zeros(a.shape[1], dtype=np.int64)
    b_total = np.zeros(b.shape[1], dtype=np.int64)
    # Dense groups have many duplicates (weights above 1), and matrix products are only fast for floats.
    dtype = (
        np.float32
        if max(a_weight.sum(), b_weight.sum()) <= _FLOAT32_MAX_EXACT_INT
        else np.int64
    )
    for a_idx, b_idx, mask in _iter_radius_chunks(a, b, cutoff):
        if mask is None:
            a_total[a_idx] += b_weight[b_idx].sum()
            b_total[b_idx] += a_weight[a_idx].sum()
        else:
            adjacency = mask.view(np.uint8).astype(dtype)
            a_total[a_idx] += (adjacency @ b_weight[b_idx].astype(dtype)).astype(
                np.int64
            )
            b_total[b_idx] += (a_weight[a_idx].astype(dtype) @ adjacency).astype(
                np.int64
            )
    return a_total, b_total


def count_within(a: np.ndarray, b: np.ndarray, cutoff: float) -> np.ndarray:
    """For each point of ``a``, count the points of ``b`` strictly closer than ``cutoff``."""
    return sum_weights_within(a, b, np.ones(b.shape[1], dtype=np.int64), cutoff)


def iter_neighbor_masks(
    a: np.ndarray, b: np.ndarray, cutoff: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk, yield indices into ``a`` and ``b`` and a mask of the pairs strictly closer than ``cutoff``."""
    for a_idx in partition_spatially(a, _max_chunk_size(a)):
        chunk = a.take(a_idx, axis=1)
        b_idx = np.flatnonzero(gap(*bounding_box(chunk), b, b) < cutoff)
        if b_idx.size:
            yield a_idx, b_idx, _closer_than(chunk, b.take(b_idx, axis=1), cutoff)


def pairs_within(
    a: np.ndarray, b: np.ndarray, cutoff: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices ``(i, j)`` of the points of ``a`` and ``b`` strictly closer than ``cutoff``."""
    for a_idx, b_idx, mask in iter_neighbor_masks(a, b, cutoff):
        i, j = _nonzero_indices(mask)
        yield a_idx[i], b_idx[j]


def find_best_neighbors(
    a: np.ndarray,
    b: np.ndarray,
    sign: int,
    tag_threshold: np.ndarray,
    tag: np.ndarray,
    max_score: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """For each point of ``a``, find the nearest or farthest point of ``b`` whose ``tag`` exceeds its ``tag_threshold``.

    Returns the neighbor's index and the score ``sign * distance``, or -1 and ``max_score`` if no
    neighbor scores ``max_score`` or less. Ties go to the lowest index.
    """
    neighbor_idx = np.full(a.shape[1], -1)
    score = np.full(a.shape[1], max_score, dtype=float)
    original_idx = np.argsort(tag)
    if sign == FARTHEST and a.size and tag.min() > tag_threshold.max():
        original_idx = original_idx[_prune_farthest_candidates(a, b)[original_idx]]
    b, tag = b.take(original_idx, axis=1), tag[original_idx]

    def update_best_neighbors(a_idx: np.ndarray, b_idx: np.ndarray) -> None:
        i, j = _find_candidate_pairs(
            a.take(a_idx, axis=1),
            b.take(b_idx, axis=1),
            sign,
            tag_threshold[a_idx],
            tag[b_idx],
        )
        i, j = a_idx[i], b_idx[j]
        exact_scores = sign * pair_distances(a, b, i, j)
        order = np.lexsort((original_idx[j], exact_scores, i))
        best = order[
            (np.diff(i[order], prepend=-1) > 0) & (exact_scores <= score[i])[order]
        ]
        neighbor_idx[i[best]], score[i[best]] = (
            original_idx[j[best]],
            exact_scores[best],
        )

    # For each chunk, try the candidates with the lowest bounds first and widen the search only for unresolved points.
    for a_idx in partition_spatially(
        a, max(2 * _max_chunk_size(a), _MIN_PAIRS_TO_SPLIT // len(original_idx))
    ):
        lower_bounds = score_lower_bound(
            sign, *bounding_box(a.take(a_idx, axis=1)), b, b
        )
        count = _INITIAL_CANDIDATE_COUNT
        while a_idx.size:
            b_idx = np.flatnonzero(
                (tag > tag_threshold[a_idx].min())
                & (lower_bounds <= score[a_idx].max())
            )
            search_bound = (
                np.partition(lower_bounds[b_idx], count)[count]
                if len(b_idx) > count
                else np.inf
            )
            if b_idx.size:
                update_best_neighbors(a_idx, b_idx[lower_bounds[b_idx] <= search_bound])
            a_idx, count = a_idx[score[a_idx] > search_bound], count * 8
    return neighbor_idx, score


def _prune_farthest_candidates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask excluding points of ``b`` that are closer than a distant pivot to all of ``a``'s bounding box.

    The difference of two squared distances is linear in the query point, so it is enough to check
    the corner where the candidate is farthest relative to the pivot.
    """
    low, high = bounding_box(a)
    max_distances = max_box_distance(low, high, b, b)
    pivot = b[:, [max_distances.argmax()]]
    corner = np.where(b > pivot, low, high)
    margin = distances(corner, pivot) ** 2 - distances(corner, b) ** 2
    return ~(
        margin > _ROUNDING_TOLERANCE * max_distances.max() ** 2 + np.finfo(float).tiny
    )


def _find_candidate_pairs(
    a: np.ndarray, b: np.ndarray, sign: int, tag_threshold: np.ndarray, tag: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eligible pairs within rounding error of the best score for each point of ``a``.

    ``tag`` must be sorted in ascending order.
    """
    approx_scores, error = approx_squared_distances(a, b)
    approx_scores *= sign
    excluded = (
        np.arange(len(tag), dtype=np.int32)
        < np.searchsorted(tag, tag_threshold, side="right").astype(np.int32)[:, None]
    )
    np.copyto(approx_scores, np.inf, where=excluded)
    return _nonzero_indices(
        ~(
            excluded
            | (approx_scores > approx_scores.min(axis=1, keepdims=True) + 2 * error)
        )
    )
