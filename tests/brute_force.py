"""Brute-force reference implementations and edge-case point sets for tests."""

import math
import random
from fractions import Fraction
from itertools import combinations


def _ordered_sum(terms):
    total = 0.0
    for term in terms:
        total += term
    return total


def euclidean(a, b):
    return math.sqrt(_ordered_sum((x - y) * (x - y) for x, y in zip(a, b)))


def cityblock(a, b):
    return _ordered_sum(abs(x - y) for x, y in zip(a, b))


def chebyshev(a, b):
    return max(abs(x - y) for x, y in zip(a, b))


def cosine(a, b):
    norm_product = math.sqrt(_ordered_sum(x * x for x in a)) * math.sqrt(
        _ordered_sum(y * y for y in b)
    )
    return (
        1 - _ordered_sum(x * y for x, y in zip(a, b)) / norm_product
        if norm_product
        else None
    )


METRICS = {
    metric.__name__: metric for metric in (euclidean, cityblock, cosine, chebyshev)
}


def make_edge_case_points(seed, count=240, dimensions=3):
    """Generate Gaussian blobs on an integer grid to force ties, plus duplicates, a zero vector and outliers."""
    rng = random.Random(seed)
    centers = [[rng.randrange(-30, 30) for _ in range(dimensions)] for _ in range(5)]
    vectors = [
        [value + round(rng.gauss(0, 3)) for value in rng.choice(centers)]
        for _ in range(count * 2 // 3)
    ]
    vectors += [[0] * dimensions, [1e9] * dimensions, [-500] * dimensions]
    vectors += [centers[0]] * (count - len(vectors))
    ids = rng.sample(range(-(2**61), 2**61), len(vectors))
    return {
        point: [float(value) for value in vector] for point, vector in zip(ids, vectors)
    }


def pairs_within_cutoff(points, cutoff):
    pairs = (
        (a, b, euclidean(points[a], points[b]))
        for a in points
        for b in points
        if a != b
    )
    return [pair for pair in pairs if pair[2] < cutoff]


def farthest_point(points, point):
    """Return ``(id, distance)`` for the farthest other point."""
    candidates = [
        (-euclidean(points[point], points[other]), other)
        for other in points
        if other != point
    ]
    neg_distance, other = min(candidates, default=(0.0, None))
    return other, abs(neg_distance)


def density_peaks(points, cutoff, clusters, count_self=False, farthest_delta=False):
    """Run density peaks clustering and return ``id -> (rho, parent_id, delta, is_center, cluster)``."""
    rho = dict.fromkeys(points, int(count_self))
    for point, _, _ in pairs_within_cutoff(points, cutoff):
        rho[point] += 1
    return density_peaks_from_rho(points, rho, clusters, farthest_delta)


def density_peaks_from_rho(points, rho, clusters, farthest_delta=False):
    """Like ``density_peaks``, but use precomputed densities."""
    parent, delta = {}, {}
    for point in points:
        denser = [
            (euclidean(points[point], points[other]), other)
            for other in points
            if rho[other] > rho[point]
        ]
        delta[point], parent[point] = min(denser, default=(None, None))
        if farthest_delta or not denser:
            delta[point] = farthest_point(points, point)[1]
    centers = sorted(points, key=lambda point: (-rho[point] * delta[point], point))[
        :clusters
    ]

    def find_cluster(point):
        while point is not None and point not in centers:
            point = parent[point]
        return None if point is None else centers.index(point) + 1

    return {
        point: (
            rho[point],
            parent[point],
            delta[point],
            point in centers,
            find_cluster(point),
        )
        for point in points
    }


def nearest_center(vector, centers, metric=euclidean):
    """Return the nearest centre's ``(distance, 1-based index)``, or ``(None, None)`` if no distance is defined."""
    distances = (
        (metric(vector, center), cluster_no)
        for cluster_no, center in enumerate(centers, start=1)
    )
    return min(
        (pair for pair in distances if pair[0] is not None), default=(None, None)
    )


def kmeans(
    vectors, start, metric=euclidean, max_updates=300, moving=None, sequential=False
):
    """Run k-means and return ``(centers, cluster_sizes, updates, converged)``."""
    centers = [list(map(float, center)) for center in start]

    def assign_labels():
        return [nearest_center(vector, centers, metric)[1] for vector in vectors]

    labels, updates, converged = assign_labels(), 0, False
    while not converged and updates < max_updates:
        for cluster_no, center in enumerate(centers, start=1):
            members = [
                vector
                for vector, label in zip(
                    vectors, assign_labels() if sequential else labels
                )
                if label == cluster_no
            ]
            for dim in (moving or range(len(center))) if members else ():
                center[dim] = _ordered_sum(member[dim] for member in members) / len(
                    members
                )
        previous_labels, labels, updates = labels, assign_labels(), updates + 1
        converged = labels == previous_labels
    return (
        centers,
        [labels.count(cluster_no) for cluster_no in range(1, len(centers) + 1)],
        updates,
        converged,
    )


def adjusted_rand_index(left, right):
    pairs = [(a == c, b == d) for (a, b), (c, d) in combinations(zip(left, right), 2)]
    total = len(pairs)
    same_both = sum(map(all, pairs))
    same_left = sum(a for a, _ in pairs)
    same_right = sum(b for _, b in pairs)
    denominator = total * (same_left + same_right) - 2 * same_left * same_right
    return (
        float(Fraction(2 * (total * same_both - same_left * same_right), denominator))
        if denominator
        else 1.0
    )
