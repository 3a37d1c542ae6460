"""Distance metrics for feature vectors.

Metrics are evaluated both in Spark expressions over rows and in NumPy over blocks of points.
Both implementations of each named metric sum their terms in feature order, so their results are
bitwise identical and they break ties the same way.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from airstrata.functions.sql import double

ArrayFormula = Callable[[np.ndarray, np.ndarray], np.ndarray]
SqlFormula = Callable[[Sequence[str], Sequence[str]], str]


@dataclass(frozen=True)
class Metric:
    """A distance function between two vectors.

    Attributes:
        name: identifies the metric in results.
        between: computes the distance between two broadcastable arrays with features on the last axis.
            Returns NaN where the distance is undefined.
        sql: builds the equivalent expression from two lists of SQL coordinates, null where undefined.
            If omitted, ``between`` runs as an Arrow UDF.
        triangle: a monotonic transform that makes distances satisfy the triangle inequality. If
            provided, k-means can run several updates per pass over a large table.
    """

    name: str
    between: ArrayFormula
    sql: SqlFormula | None = None
    triangle: Callable[[np.ndarray], np.ndarray] | None = None


def reduce_features(
    a: np.ndarray, b: np.ndarray, term_fn: ArrayFormula, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Apply ``term_fn`` to ``a`` and ``b``, then reduce over the last axis strictly in feature order."""
    terms = term_fn(a, b)
    return reduce(reducer, terms.transpose(-1, *range(terms.ndim - 1)))


def unchanged(distance: np.ndarray) -> np.ndarray:
    """Return ``distance`` as is: the ``triangle`` transform for metrics that satisfy the triangle inequality."""
    return distance


def _abs_difference(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.abs(x - y)


def _abs_difference_sql(a: Sequence[str], b: Sequence[str]) -> list[str]:
    return [f"abs({x} - {y})" for x, y in zip(a, b)]


def _dot_sql(a: Sequence[str], b: Sequence[str]) -> str:
    return " + ".join(f"{x} * {y}" for x, y in zip(a, b))


def _norm_sql(vector: Sequence[str]) -> str:
    return f"sqrt({_dot_sql(vector, vector)})"


def _cosine_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    norm_product = np.sqrt(reduce_features(a, a, np.multiply)) * np.sqrt(
        reduce_features(b, b, np.multiply)
    )
    return 1 - reduce_features(a, b, np.multiply) / np.where(
        norm_product == 0, np.nan, norm_product
    )


def _chord_distance(cosine_distance: np.ndarray) -> np.ndarray:
    return np.sqrt(2 * np.maximum(cosine_distance, 0))


EUCLIDEAN = Metric(
    "euclidean",
    between=lambda a, b: np.sqrt(reduce_features(a, b, lambda x, y: np.square(x - y))),
    sql=lambda a, b: _norm_sql([f"({x} - {y})" for x, y in zip(a, b)]),
    triangle=unchanged,
)
CITYBLOCK = Metric(
    "cityblock",
    between=lambda a, b: reduce_features(a, b, _abs_difference),
    sql=lambda a, b: f"({' + '.join(_abs_difference_sql(a, b))})",
    triangle=unchanged,
)
COSINE = Metric(
    "cosine",
    between=_cosine_distance,
    sql=lambda a, b: f"(1 - try_divide({_dot_sql(a, b)}, {_norm_sql(a)} * {_norm_sql(b)}))",
    triangle=_chord_distance,
)
CHEBYSHEV = Metric(
    "chebyshev",
    between=lambda a, b: reduce_features(a, b, _abs_difference, np.maximum),
    sql=lambda a, b: f"greatest({', '.join(_abs_difference_sql(a, b))}, NULL)",
    triangle=unchanged,
)
NAMED_METRICS = {
    metric.name: metric for metric in (EUCLIDEAN, CITYBLOCK, COSINE, CHEBYSHEV)
}

MetricLike = Metric | str | Callable[[np.ndarray, np.ndarray], float]


def as_metric(metric: MetricLike) -> Metric:
    """Resolve a ``Metric`` instance, a metric name or a function of two vectors to a ``Metric``.

    A plain function is called once per pair. For large tables, vectorise it and pass a ``Metric``.
    """
    if isinstance(metric, Metric):
        return metric
    if callable(metric):
        pairwise_fn = np.vectorize(metric, signature="(d),(d)->()", otypes=[float])
        return Metric(getattr(metric, "__name__", "custom"), pairwise_fn)
    if metric not in NAMED_METRICS:
        raise ValueError(
            f"unknown metric {metric!r}; the named ones are {', '.join(NAMED_METRICS)}"
        )
    return NAMED_METRICS[metric]


def scaled_euclidean(scales: Sequence[float]) -> Metric:
    """Build a Euclidean metric that divides each difference by its feature's scale.

    Features with a scale of 0 are ignored.
    """
    divisors = np.array([scale or np.inf for scale in scales], dtype=float)

    def compute_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        terms = (
            np.square((a[..., i] - b[..., i]) / divisor)
            for i, divisor in enumerate(divisors)
        )
        return np.sqrt(sum(terms))

    def build_distance_sql(a: Sequence[str], b: Sequence[str]) -> str:
        return _norm_sql(
            [
                f"(({x} - {y}) / {double(divisor)})"
                for x, y, divisor in zip(a, b, divisors)
            ]
        )

    return Metric("scaled_euclidean", compute_distance, build_distance_sql, unchanged)
