"""Deterministic fixed-size samples. They depend on ids and a seed, never on partitioning or row order."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airstrata.functions.metrics import EUCLIDEAN
from airstrata.functions.sql import array, double, elements
from airstrata.operators.blocks import to_coordinate_matrix
from airstrata.operators.proximity import partition_spatially

_POINTS_PER_STRATUM = 12


def draw(
    points_df: DataFrame, num_points: int, size: int, seed: int, importance: str = "1"
) -> DataFrame:
    """Sample the ``size`` points with the lowest sampling key ``lot``.

    The key is a uniform random number divided by ``importance``, which must be at least 1.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}, id), 11) + 1) / {double(2**53)}"
    )
    keyed_df = points_df.selectExpr(
        "id",
        "features",
        f"{importance} AS importance",
        f"{uniform_expr} / ({importance}) AS lot",
    )
    # Prefilter so that few extra rows leave each task. Enough rows pass, by a margin of ten standard deviations.
    threshold = (size + 10 * math.sqrt(size) + 100) / max(num_points, 1)
    return (
        keyed_df.where(f"lot <= {double(threshold)}").orderBy("lot", "id").limit(size)
    )


def uniform_sample(
    points_df: DataFrame, num_points: int, size: int, seed: int
) -> pa.Table:
    """Return ``(id, features)`` for ``size`` of the ``num_points`` points (or all, if fewer), in random order."""
    return draw(points_df, num_points, size, seed).toArrow().select(["id", "features"])


def stratified_sample(
    points_df: DataFrame, num_points: int, size: int, seed: int
) -> pa.Table:
    """Like ``uniform_sample``, but sorted by id and with every region proportionally represented.

    A larger sample is sorted spatially and subsampled at regular intervals, which removes most of the
    sampling variance from the mean of any quantity that varies smoothly in space.
    """
    sample = uniform_sample(points_df, num_points, size * _POINTS_PER_STRATUM, seed)
    if sample.num_rows > size:
        order = np.concatenate(
            list(
                partition_spatially(
                    to_coordinate_matrix(sample["features"]), 4 * _POINTS_PER_STRATUM
                )
            )
        )
        sample = sample.take(
            order[(2 * np.arange(size) + 1) * sample.num_rows // (2 * size)]
        )
    return sample.sort_by("id")


def build_coreset(
    points_df: DataFrame, dimensions: int, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``size`` weighted points that approximate the full table's clustering cost for any centres.

    Points far from the mean get a higher sampling probability and a lower weight (Bachem, Lucic and Krause, 2018),
    so rare outliers are not missed. Priority sampling (Duffield, Lund and Thorup, 2007) fixes the size.
    Returns the coordinates, with one row per feature, and the weights.
    """
    feature_exprs = elements("features", dimensions)
    num_points, mean, variance = points_df.selectExpr(
        "count(1)",
        array(f"avg({expr})" for expr in feature_exprs),
        " + ".join(f"var_pop({expr})" for expr in feature_exprs),
    ).first()
    if not num_points:
        return np.empty((dimensions, 0)), np.empty(0)
    scaled_sq_distance = f"try_divide(pow({EUCLIDEAN.sql(feature_exprs, [double(value) for value in mean])}, 2), {double(variance)})"
    candidates = draw(
        points_df,
        num_points,
        size + 1,
        seed,
        f"1 + coalesce(nanvl({scaled_sq_distance}, 0), 0)",
    ).toArrow()
    threshold = (
        candidates["lot"][size].as_py() if candidates.num_rows > size else np.inf
    )
    sample = candidates.slice(0, size)
    return to_coordinate_matrix(sample["features"]), 1 / np.minimum(
        sample["importance"].to_numpy() * threshold, 1
    )
