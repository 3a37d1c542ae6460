"""Tests that task-local proximity functions exactly match brute-force pairwise comparison."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.operators import proximity


@pytest.fixture(scope="module", autouse=True)
def overflow_as_in_a_task():
    with np.errstate(all="ignore"):
        yield


@st.composite
def blocks(draw):
    """Generate two sets of lattice points, scaled and offset to trigger rounding errors, and a lattice-aligned cutoff."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    dimensions = draw(st.sampled_from([1, 2, 4, 17]))
    width = draw(st.sampled_from([1, 3, 40]))
    step = draw(st.sampled_from([1.0, 0.1, 1e-9, 1e-22, 3e17, 1e140]))
    offset = draw(st.sampled_from([0, 1e7]))
    a, b = (
        (rng.integers(width, size=(dimensions, draw(st.integers(1, 400)))) + offset)
        * step
        for _ in "ab"
    )
    if draw(st.booleans()):
        a[:, 0] = b[:, -1] = 1e12 * step
    return a, b, 5 * step, rng


def pairwise_distances(a, b):
    return proximity.distances(a[:, None, :], b[:, :, None])


hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(blocks())
def test_neighbor_cutoff_is_exclusive(case):
    a, b, cutoff, rng = case
    within_cutoff = pairwise_distances(a, b) < cutoff
    weights = rng.integers(1, 10**9, b.shape[1])
    assert (
        proximity.sum_weights_within(a, b, weights, cutoff).tolist()
        == (within_cutoff @ weights).tolist()
    )
    pairs = [
        pair for batch in proximity.pairs_within(a, b, cutoff) for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(zip(*np.nonzero(within_cutoff)))


@hypothesis_settings
@given(blocks(), st.sampled_from([proximity.NEAREST, proximity.FARTHEST]))
def test_best_neighbor_breaks_ties_by_lowest_index(case, sign):
    a, b, _, rng = case
    tag_thresholds = rng.integers(-1, 9, a.shape[1])
    tags = rng.integers(9, size=b.shape[1])
    scores = np.where(
        tags > tag_thresholds[:, None], sign * pairwise_distances(a, b), np.inf
    )
    best_indices, best_scores = proximity.find_best_neighbors(
        a, b, sign, tag_thresholds, tags
    )
    assert best_scores.tolist() == scores.min(axis=1).tolist()
    assert (
        best_indices.tolist()
        == np.where(np.isinf(best_scores), -1, scores.argmin(axis=1)).tolist()
    )


@hypothesis_settings
@given(blocks(), st.sampled_from([3, 80_000, 10**9]))
def test_bidirectional_sums_are_exact_for_small_and_large_weights(case, max_weight):
    a, b, cutoff, rng = case
    within_cutoff = pairwise_distances(a, b) < cutoff
    a_weights, b_weights = (rng.integers(max_weight, size=x.shape[1]) for x in (a, b))
    totals = proximity.sum_weights_bidirectional(a, b, a_weights, b_weights, cutoff)
    assert [total.tolist() for total in totals] == [
        (within_cutoff @ b_weights).tolist(),
        (a_weights @ within_cutoff).tolist(),
    ]


def test_bounding_sphere_avoids_pairwise_comparison_when_bounding_box_is_inconclusive(
    monkeypatch,
):
    monkeypatch.setattr(
        proximity, "_closer_than", lambda *_: pytest.fail("pairs were compared")
    )
    sphere_points = np.hstack([np.eye(4), -np.eye(4)])
    candidates = np.full((4, 2), [1.9, 3.1])
    assert proximity.count_within(sphere_points, candidates, 5).tolist() == [1] * 8
