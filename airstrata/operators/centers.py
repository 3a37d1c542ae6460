"""Point-to-centre distances, nearest-centre assignment and single k-means iterations.

A centres DataFrame has a ``cluster`` column, a ``center`` array column, and ``set_keys`` columns
that identify each centre set.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata.functions.metrics import EUCLIDEAN, Metric, MetricLike, as_metric
from airstrata.functions.sql import aggregate, array, elements, matrix, struct
from airstrata.limits import COLLECTED_ROWS
from airstrata.operators.blocks import to_coordinate_matrix, build_schema
from airstrata.operators.joins import null_safe_join, explode_literal_rows, cross_join
from airstrata.operators.lloyd import argmin_ignoring_nan, nearest_centers
from airstrata.operators.neighbors import nearest_neighbors
from airstrata.storage.checkpoints import checkpoint

# Beyond this many centre coordinates the generated code gets so long that an Arrow UDF is faster.
_MAX_INLINED_COORDINATES = 40
_DISTANCES_PER_BATCH = 1 << 20
_NEAREST_TYPE = "struct<distance: double, place: int>"
_SET_COLUMNS = "_set int, _centers array<array<double>>"


class ColumnMetric(NamedTuple):
    """A distance metric over two array columns. Supported in joins, but not in k-means, which requires NumPy."""

    between: Callable[[Column, Column], Column]


def distance(
    left_col: str,
    right_col: str,
    dimensions: int,
    metric: MetricLike | ColumnMetric = EUCLIDEAN,
) -> Column:
    """Return the distance between two array columns, or null where it is undefined."""
    if isinstance(metric, ColumnMetric):
        return metric.between(F.col(left_col), F.col(right_col))
    metric = as_metric(metric)
    if metric.sql and dimensions <= _MAX_INLINED_COORDINATES:
        return F.expr(
            metric.sql(elements(left_col, dimensions), elements(right_col, dimensions))
        )

    def compute_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            metric.between(to_coordinate_matrix(left).T, to_coordinate_matrix(right).T),
            from_pandas=True,
        )

    return F.arrow_udf(compute_distance, "double")(left_col, right_col)


def distance_join(
    points: DataFrame,
    centers: DataFrame,
    dimensions: int,
    metrics: Mapping[str, MetricLike | ColumnMetric],
) -> DataFrame:
    """Cross join points with centres and add one distance column for each entry of ``metrics``."""
    distances = {
        name: distance("features", "center", dimensions, metric)
        for name, metric in metrics.items()
    }
    return cross_join(points, centers).withColumns(distances)


def nearest_cluster(
    centers_sql: str, clusters: int, dimensions: int, metric: Metric = EUCLIDEAN
) -> Column:
    """Return the 1-based index of the centre nearest to ``features`` in a SQL array of ``clusters`` centres.

    Ties are broken by the lowest index. The result is null if no distance is defined.
    """
    if _fits_inline(metric, clusters, dimensions):
        return F.expr(
            f"{_nearest_sql(centers_sql, clusters, dimensions, metric)}.place + 1"
        )

    def find_nearest(features: pa.Array, flat_centers: pa.Array) -> pa.Array:
        row_centers = (
            to_coordinate_matrix(flat_centers)
            .reshape(clusters, dimensions, -1)
            .transpose(0, 2, 1)
        )
        labels = argmin_ignoring_nan(
            metric.between(to_coordinate_matrix(features).T[None], row_centers)
        )
        return pa.array(labels + 1, pa.int32(), mask=labels == clusters)

    return F.arrow_udf(find_nearest, "int")(
        "features", F.expr(f"flatten({centers_sql})")
    )


def nearest_fixed_cluster(
    centers: Sequence[Sequence[float]], metric: Metric = EUCLIDEAN
) -> Column:
    """Compute ``nearest_cluster`` for centres that are constant across all rows."""
    clusters, dimensions = np.shape(centers)
    if _fits_inline(metric, clusters, dimensions):
        return nearest_cluster(matrix(centers), clusters, dimensions, metric)
    return _nearest_udf([np.array(centers)], metric, F.lit(0))["place"] + 1


def _fits_inline(metric: Metric, clusters: int, dimensions: int) -> bool:
    return metric.sql is not None and clusters * dimensions <= _MAX_INLINED_COORDINATES


def _nearest_sql(
    centers_sql: str, clusters: int, dimensions: int, metric: Metric
) -> str:
    # Referencing each distance twice makes it a common subexpression, which Spark compiles into its own
    # method. Otherwise, they would all be inlined into one method that is too large for the JIT compiler.
    point = elements("features", dimensions)
    distances = [
        metric.sql(point, elements(f"get({centers_sql}, {index})", dimensions))
        for index in range(clusters)
    ]
    min_distance = f"nanvl(least({', '.join(distances)}, NULL), NULL)"
    return f"struct({min_distance} AS distance, int(array_position({array(distances)}, {min_distance})) - 1 AS place)"


def _nearest_udf(
    center_sets: Sequence[np.ndarray], metric: Metric, set_id_col: Column
) -> Column:
    def find_nearest(features: pa.Array, set_id_array: pa.Array) -> pa.Array:
        x = to_coordinate_matrix(features)
        set_ids = set_id_array.to_numpy()
        min_distances = np.empty(len(set_ids))
        labels = np.empty(len(set_ids), dtype=np.int32)
        for set_id in np.unique(set_ids):
            row_indices = np.flatnonzero(set_ids == set_id)
            centers = center_sets[set_id]
            for batch in np.array_split(
                row_indices, len(row_indices) * len(centers) // _DISTANCES_PER_BATCH + 1
            ):
                labels[batch], distances = nearest_centers(
                    x.take(batch, axis=1), centers, metric
                )
                min_distances[batch] = np.fmin.reduce(distances)
        null_mask = np.isnan(min_distances)
        fields = {
            "distance": pa.array(min_distances, mask=null_mask),
            "place": pa.array(labels, mask=null_mask),
        }
        return pa.record_batch(fields).to_struct_array()

    return F.arrow_udf(find_nearest, _NEAREST_TYPE)("features", set_id_col)


class CenterSet(NamedTuple):
    """A centre set: its keys as JSON values, its cluster ids in ascending order, and one centre row per cluster."""

    key: dict
    clusters: list[int]
    centers: np.ndarray


def _with_set_key(centers: DataFrame, set_keys: Sequence[str]) -> DataFrame:
    return centers.selectExpr(
        f"to_json({struct(set_keys)}) AS key", "cluster", "center"
    )


def _iter_center_sets(sorted_rows: Iterable[Row]) -> Iterator[CenterSet]:
    for key, rows in groupby(sorted_rows, lambda row: row.key):
        _, clusters, centers = zip(*rows)
        yield CenterSet(json.loads(key), list(clusters), np.array(centers))


def collect_center_sets(
    centers: DataFrame, set_keys: Sequence[str]
) -> list[CenterSet] | None:
    """Collect the centre sets to the driver, or return None if the row count exceeds ``COLLECTED_ROWS``."""
    max_rows = COLLECTED_ROWS.of(centers)
    rows = _with_set_key(centers, set_keys).limit(max_rows + 1).collect()
    return list(_iter_center_sets(sorted(rows))) if len(rows) <= max_rows else None


def map_center_set_batches(
    centers: DataFrame,
    set_keys: Sequence[str],
    func: Callable[[Sequence[CenterSet]], DataFrame],
) -> DataFrame:
    """Apply ``func`` to batches of centre sets and union the results.

    Each batch holds at most ``COLLECTED_ROWS`` centres, or a single set that exceeds that limit.
    """
    if (center_sets := collect_center_sets(centers, set_keys)) is not None:
        return func(center_sets)
    results = []
    batch = []
    remaining_capacity = COLLECTED_ROWS.of(centers)
    for center_set in _iter_center_sets(
        _with_set_key(centers, set_keys).orderBy("key", "cluster").toLocalIterator()
    ):
        if batch and len(center_set.clusters) > remaining_capacity:
            results.append(checkpoint(func(batch)))
            batch = []
            remaining_capacity = COLLECTED_ROWS.of(centers)
        batch.append(center_set)
        remaining_capacity -= len(center_set.clusters)
    return reduce(DataFrame.union, results, func(batch))


def assign_nearest(
    points: DataFrame,
    centers: DataFrame,
    dimensions: int,
    set_keys: Sequence[str] = (),
    metrics: Mapping[str, MetricLike] | None = None,
) -> DataFrame:
    """Return one row per point and centre set, with the set's nearest centre under each of ``metrics``.

    Each entry of ``metrics`` adds a ``struct<cluster, distance>`` column; the default is ``nearest``,
    using Euclidean distance. Ties are broken by the lowest cluster id, and both fields are null if no
    distance is defined. Centres that fit within the collect limit are embedded in the query plan, which
    avoids a shuffle. Above it, Euclidean distance uses a tiled search; other metrics require a cross join.
    """
    resolved_metrics = {
        name: as_metric(metric)
        for name, metric in (metrics or {"nearest": EUCLIDEAN}).items()
    }
    center_sets = collect_center_sets(centers, set_keys)
    if center_sets is not None:
        return _nearest_by_literal(
            points,
            center_sets,
            dimensions,
            build_schema(centers, set_keys, _SET_COLUMNS),
            resolved_metrics,
        )
    if list(resolved_metrics.values()) == [EUCLIDEAN]:
        return _nearest_by_search(points, centers, set_keys, *resolved_metrics)
    return _nearest_by_join(points, centers, dimensions, set_keys, resolved_metrics)


def _nearest_by_literal(
    points: DataFrame,
    center_sets: Sequence[CenterSet],
    dimensions: int,
    set_schema: StructType,
    metrics: Mapping[str, Metric],
) -> DataFrame:
    max_clusters = max(
        (len(center_set.clusters) for center_set in center_sets), default=1
    )
    inlined = {
        name
        for name, metric in metrics.items()
        if _fits_inline(metric, max_clusters, dimensions)
    }
    json_rows = [
        json.dumps(
            {
                **center_set.key,
                "_set": set_id,
                "_centers": center_set.centers.tolist() if inlined else None,
            }
        )
        for set_id, center_set in enumerate(center_sets)
    ]
    result = points.select("*", explode_literal_rows(json_rows, set_schema))
    cluster_ids = f"CAST({array(array(center_set.clusters) for center_set in center_sets)} AS array<array<int>>)[_set]"
    for name, metric in metrics.items():
        if name in inlined:
            nearest = F.expr(_nearest_sql("_centers", max_clusters, dimensions, metric))
        else:
            nearest = _nearest_udf(
                [center_set.centers for center_set in center_sets],
                metric,
                F.col("_set"),
            )
        result = result.withColumn("_found", nearest).selectExpr(
            "* EXCEPT (_found)",
            f"struct({cluster_ids}[_found.place] AS cluster, _found.distance) AS {name}",
        )
    return result.drop("_set", "_centers")


def _nearest_by_search(
    points: DataFrame, centers: DataFrame, set_keys: Sequence[str], output_col: str
) -> DataFrame:
    queries = (
        cross_join(points, centers.select(*set_keys).distinct()) if set_keys else points
    )
    matches = nearest_neighbors(
        queries,
        centers.selectExpr(*set_keys, "cluster AS id", "center AS features"),
        set_keys,
    )
    nearest = matches.selectExpr(
        *set_keys, "id", f"struct(int(nearest_id) AS cluster, distance) AS {output_col}"
    )
    return null_safe_join(queries, nearest, [*set_keys, "id"])


def _nearest_by_join(
    points: DataFrame,
    centers: DataFrame,
    dimensions: int,
    set_keys: Sequence[str],
    metrics: Mapping[str, Metric],
) -> DataFrame:
    group_cols = [*points.columns, *set_keys]
    pairs = distance_join(points, centers, dimensions, metrics)
    aggs = (
        f"min(struct({name} AS distance, cluster)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in metrics
    )
    return aggregate(pairs, group_cols, *aggs).selectExpr(
        *group_cols,
        *(f"struct({name}.cluster, {name}.distance) AS {name}" for name in metrics),
    )


def mean_vector(dimensions: int) -> str:
    """Return a SQL aggregate expression for the element-wise mean of ``features``."""
    return array(
        f"sum({element}) / count(1)" for element in elements("features", dimensions)
    )


def update_centers(
    points: DataFrame,
    centers: DataFrame,
    dimensions: int,
    set_keys: Sequence[str] = (),
    metric: MetricLike = EUCLIDEAN,
) -> DataFrame:
    """Run one k-means iteration, adding ``members`` and ``moved_to`` to the centres.

    Empty clusters keep their current centre.
    """
    assigned = assign_nearest(
        points.selectExpr("id", "features"),
        centers,
        dimensions,
        set_keys,
        {"nearest": metric},
    )
    means = aggregate(
        assigned,
        [*set_keys, "nearest.cluster AS cluster"],
        "count(1) AS found",
        f"{mean_vector(dimensions)} AS mean",
    )
    return null_safe_join(centers, means, [*set_keys, "cluster"], "left").selectExpr(
        *centers.columns,
        "coalesce(found, 0) AS members",
        "coalesce(mean, center) AS moved_to",
    )
