"""Centre initialization for k-means."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate, array, elements, text

# Maps a cluster number and a feature name to a SQL expression for a non-negative pseudorandom integer.
RandomExprBuilder = Callable[[int, str], str]


def feature_ranges(
    points: DataFrame, keys: Sequence[str], dimensions: int
) -> DataFrame:
    """Return per-group min/max arrays ``smallest``/``largest``, also rounded half away from zero as ``lo``/``hi``."""
    feature_exprs = elements("features", dimensions)
    return aggregate(
        points,
        keys,
        f"{array(f'min({expr})' for expr in feature_exprs)} AS smallest",
        f"{array(f'max({expr})' for expr in feature_exprs)} AS largest",
    ).selectExpr(
        "*",
        "transform(smallest, value -> round(value)) AS lo",
        "transform(largest, value -> round(value)) AS hi",
    )


def make_shared_rng(seed: int) -> RandomExprBuilder:
    """Return an RNG with the same values for every group: the first eight MD5 hex digits of 'seed:cluster:feature'."""

    def build_random_expr(cluster: int, feature: str) -> str:
        digest = hashlib.md5(
            f"{seed}:{cluster}:{feature}".encode(), usedforsecurity=False
        ).hexdigest()
        return f"{int(digest[:8], 16)}L"

    return build_random_expr


def make_independent_rng(seed: int, columns: Sequence[str]) -> RandomExprBuilder:
    """Return a deterministic RNG whose values are independent for every combination of ``columns``."""
    hash_args = ", ".join([str(seed), *columns])
    return (
        lambda cluster, feature: f"shiftrightunsigned(xxhash64({hash_args}, {cluster}, {text(feature)}), 11)"
    )


def random_centers_expr(
    num_clusters: int, features: Sequence[str], rng: RandomExprBuilder
) -> str:
    """Build a nested SQL array of random centres for a row of ``feature_ranges``.

    Each coordinate is an integer drawn uniformly from ``lo`` to ``hi - 1``, or ``lo`` if ``lo`` equals ``hi``.
    """
    if num_clusters < 1:
        raise ValueError(f"at least one cluster is needed, not {num_clusters}")
    random_values = array(
        array(rng(cluster, feature) for feature in features)
        for cluster in range(1, num_clusters + 1)
    )
    coordinate_expr = "lo[place] + coalesce(try_mod(drawn, hi[place] - lo[place]), 0)"
    return f"transform({random_values}, center -> transform(center, (drawn, place) -> {coordinate_expr}))"


def collect_first_vectors(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Collect the feature vectors of the first ``num_clusters`` points, ordered by id."""
    return [
        row.features
        for row in points.select("id", "features")
        .orderBy("id")
        .limit(num_clusters)
        .collect()
    ]
