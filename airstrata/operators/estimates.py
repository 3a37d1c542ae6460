"""Sample-based estimates for computations whose exact cost is quadratic in the row count.

Each compares the table with a fixed-size sample, so its cost is linear in the table size. Results
are exact when the table is no larger than the sample.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airstrata.functions.metrics import EUCLIDEAN
from airstrata.functions.sql import aggregate, array, double, unpivot
from airstrata.limits import TASK_ROWS, task_count
from airstrata.operators.blocks import (
    Record,
    to_coordinate_matrix,
    map_blocks,
    map_chunks,
    row_indices_by_group,
    unpack,
)
from airstrata.operators.centers import distance
from airstrata.operators.density_peaks import cut_by_rank, build_graph_from_tiles
from airstrata.operators.joins import join_lookup, measure
from airstrata.operators.lloyd import Block, KMeansRun, nearest_centers
from airstrata.operators.neighbors import (
    validate_cutoff,
    expand_to_duplicates,
    clear_singleton_vectors,
    select_tagged_points,
    tile_unique_points,
)
from airstrata.operators.proximity import count_within, approx_squared_distances
from airstrata.operators.sampling import (
    build_coreset,
    draw,
    stratified_sample,
    uniform_sample,
)
from airstrata.operators.tiles import PointCloud, serialize_tile
from airstrata.session import run_concurrently
from airstrata.storage.checkpoints import checkpoint

_POINTS_PER_PRODUCT = 64
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 100_000
# Fixed-point scale for estimated densities, and the hash multiplier that spreads nearby ids across that range.
_STEPS, _SCRAMBLE = 1 << 20, 648_061


def _repartition_points(points: DataFrame, num_points: int) -> DataFrame:
    """Select ``(id, features)`` and repartition across cores. Large tables already have enough partitions."""
    projected = points.selectExpr("id", "features")
    num_tasks = task_count(points, num_points)
    return (
        projected.repartition(num_tasks, "id")
        if num_tasks <= points.sparkSession.sparkContext.defaultParallelism
        else projected
    )


def distance_percentiles(
    points: DataFrame,
    percents: Sequence[int],
    seed: int,
    sample_size: int = 30_000,
    target_pairs: int = 3_000_000,
) -> DataFrame:
    """Estimate percentiles of the pairwise distances, returning ``(percent, points, distance)``.

    A sample is hashed into buckets sized so that a self-join on the bucket yields about ``target_pairs`` pairs;
    a table with at most that many pairs uses a single bucket. With the defaults, the fraction of pairs below the
    first percentile has a relative error near 1%. The distance is null with fewer than two points.
    """
    num_points, dimensions = points.selectExpr(
        "count(1)", "coalesce(max(size(features)), 1)"
    ).first()
    num_buckets = max(
        1, math.ceil(math.comb(min(num_points, sample_size), 2) / target_pairs)
    )
    bucket_sql = f"pmod(xxhash64(id, {seed}), {num_buckets}) AS bucket"
    sample = draw(points, num_points, sample_size, seed).selectExpr(
        bucket_sql, "id", "features"
    )
    sample = measure(
        sample.repartition(task_count(points, min(num_points, sample_size)))
    )
    other_points = sample.select("bucket", "id AS other_id", "features AS other")
    pairs = join_lookup(sample.rows, other_points, ["bucket"]).where("id < other_id")
    probabilities = array(double(percent / 100) for percent in percents)
    percentiles = pairs.select(
        distance("features", "other", dimensions).alias("apart")
    ).selectExpr(
        f"percentile_approx(apart, {probabilities}, {_PERCENTILE_ACCURACY}) AS found"
    )
    unpivot_sql = unpivot(
        [f"{percent} AS percent", f"get(found, {i}) AS distance"]
        for i, percent in enumerate(percents)
    )
    return percentiles.selectExpr(unpivot_sql).selectExpr(
        "percent", f"bigint({num_points}) AS points", "distance"
    )


def _scaled_density(
    ids: np.ndarray,
    x: np.ndarray,
    sample_ids: np.ndarray,
    sample_x: np.ndarray,
    cutoff: float,
    num_points: int,
) -> np.ndarray:
    """Count each point's neighbours in the sample and scale the count to a table of ``num_points`` points."""
    in_sample = np.isin(ids, sample_ids)
    neighbor_counts = count_within(x, sample_x, cutoff) - in_sample
    return np.rint(
        neighbor_counts / np.maximum(len(sample_ids) - in_sample, 1) * (num_points - 1)
    ).astype(np.int64)


def estimate_density(
    points: DataFrame, cutoff: float, seed: int, sample_size: int = 8192
) -> DataFrame:
    """Estimate each point's density from a sample, returning ``(id, rho_estimate)``.

    With a fraction p of n points within the cutoff, the error is about n * sqrt(p / sample_size).
    """
    validate_cutoff(cutoff)
    num_points = points.count()
    sample = uniform_sample(points, num_points, sample_size, seed)

    def estimate_partition(tables: Iterator[pa.Table]) -> Iterator[Record]:
        for ids, x in map(_to_arrays, tables):
            yield {
                "id": ids,
                "rho_estimate": _scaled_density(
                    ids, x, *_to_arrays(sample), cutoff, num_points
                ),
            }

    schema = StructType.fromDDL("id bigint, rho_estimate bigint")
    return map_chunks(
        _repartition_points(points, num_points),
        TASK_ROWS.of(points),
        estimate_partition,
        schema,
    )


def _to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), to_coordinate_matrix(table["features"])


def estimate_density_peaks(
    points: DataFrame, cutoff: float, clusters: int, seed: int, sample_size: int = 8192
) -> DataFrame:
    """Cluster by estimated density, returning ``(id, rho_estimate, parent_id, delta, is_center, cluster)`` per point.

    Only the densities are estimated, from each point's neighbours in a sample. Given these densities, parents,
    deltas, centres and labels are exact over all points. The estimates are so coarse that the points around one
    peak would tie and supply every centre, so seeded jitter below 1 is added to break ties. Among duplicate
    vectors, only the one with the lowest id is jittered, which makes it the parent of the others.
    """
    validate_cutoff(cutoff)
    num_points = points.count()
    sample, tiles = run_concurrently(
        points.sparkSession,
        lambda: uniform_sample(points, num_points, sample_size, seed),
        lambda: tile_unique_points(select_tagged_points(points, []), []),
    )

    def tag_with_density(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            cloud = PointCloud(*unpack(record["cloud"]))
            neighbor_ratio = (
                count_within(cloud.x, to_coordinate_matrix(sample["features"]), cutoff)
                / sample.num_rows
            )
            rho = np.maximum(
                np.rint(neighbor_ratio * num_points).astype(np.int64) - 1, 0
            )
            jitter = (cloud.ids + seed) % (_STEPS - 1) * _SCRAMBLE % (_STEPS - 1) + 1
            yield record | serialize_tile(cloud._replace(tag=rho * _STEPS + jitter))

    tagged = replace(
        tiles,
        table=measure(
            map_blocks(tiles.table.rows, tag_with_density, tiles.table.rows.schema)
        ),
    )
    unique_points = cut_by_rank(
        checkpoint(clear_singleton_vectors(build_graph_from_tiles(tagged))), clusters
    ).selectExpr("*", "id AS site_id")
    return expand_to_duplicates(unique_points, points, []).selectExpr(
        "id",
        f"if(id = site_id, rho / {_STEPS}, rho DIV {_STEPS}) AS rho_estimate",
        "if(id = site_id, parent_id, site_id) AS parent_id",
        "if(id = site_id, delta, 0) AS delta",
        "id = site_id AND is_center AS is_center",
        "cluster",
    )


def estimate_centers(
    points: DataFrame,
    initial_centers: Sequence[Sequence[float]],
    seed: int,
    sample_size: int = 20_000,
    num_runs: int = 8,
) -> list[list[float]]:
    """Estimate k-means centres in two table scans, taking the lowest-cost of several runs on a coreset.

    The first run starts from ``initial_centers``; the others use k-means++ (Arthur and Vassilvitskii, 2007).
    """
    x, weights = build_coreset(points, len(initial_centers[0]), sample_size, seed)
    if not weights.size:
        return [list(center) for center in initial_centers]

    def run_kmeans(records: Iterator[Record]) -> Iterator[Record]:
        for run_id in (record["id"] for record in records):
            rng = np.random.default_rng([abs(seed), run_id])
            run = KMeansRun(
                _kmeans_plus_plus_init(x, weights, len(initial_centers), rng)
                if run_id
                else initial_centers
            )
            run.finish_on(Block.unweighted(x)._replace(weight=weights))
            cost = (
                weights @ nearest_centers(x, run.centers, EUCLIDEAN)[1].min(axis=0) ** 2
            )
            yield {"cost": float(cost), "centers": run.centers.tolist()}

    run_ids = points.sparkSession.range(num_runs, numPartitions=num_runs)
    results = map_blocks(
        run_ids,
        run_kmeans,
        StructType.fromDDL("cost double, centers array<array<double>>"),
    )
    return min(results.collect()).centers


def _kmeans_plus_plus_init(
    x: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    center_indices, sampling_weights = [], weights
    for _ in range(clusters):
        sampling_weights = (
            sampling_weights if 0 < sampling_weights.sum() < np.inf else weights
        )
        center_indices.append(
            rng.choice(
                len(sampling_weights), p=sampling_weights / sampling_weights.sum()
            )
        )
        sampling_weights = (
            weights
            * nearest_centers(x, x.T[center_indices], EUCLIDEAN)[1].min(axis=0) ** 2
        )
    return x.T[center_indices]


def estimate_silhouettes(
    points: DataFrame,
    center_sets: Sequence[np.ndarray],
    seed: int,
    sample_size: int = 2500,
) -> DataFrame:
    """Estimate each centre set's silhouette score (Rousseeuw, 1987), returning ``(set_no, clusters, silhouette)``.

    Each sampled point's silhouette is computed exactly against the whole table. The estimate is their
    mean, which is typically accurate to within 0.005. Distances are computed once and reused for all sets.
    """
    num_points = points.count()
    sample = stratified_sample(points, num_points, sample_size, seed)

    def sum_distances(tables: Iterator[pa.Table]) -> Iterator[Record]:
        for table in tables:
            yield from _distance_sums(
                to_coordinate_matrix(table["features"]),
                to_coordinate_matrix(sample["features"]),
                center_sets,
            )

    ddl = "set_no int, place int, probe int, own boolean, members bigint, total double"
    partial_sums = map_chunks(
        _repartition_points(points, num_points),
        TASK_ROWS.of(points),
        sum_distances,
        StructType.fromDDL(ddl),
    )
    sums = aggregate(
        partial_sums,
        ["set_no", "probe", "place", "own"],
        "sum(members) AS members",
        "sum(total) AS total",
    )
    mean_distances = aggregate(
        sums,
        ["set_no", "probe"],
        "int(count(1)) AS clusters",
        "max(try_divide(total, members - 1)) FILTER (WHERE own) AS within",
        "min(total / members) FILTER (WHERE NOT own) AS beyond",
    )
    silhouette = "coalesce(try_divide(beyond - within, greatest(within, beyond)), 0)"
    return aggregate(
        mean_distances,
        ["set_no", "clusters"],
        f"avg({silhouette}) FILTER (WHERE clusters > 1) AS silhouette",
    )


def _distance_sums(
    x: np.ndarray, sample_x: np.ndarray, center_sets: Sequence[np.ndarray]
) -> Iterator[Record]:
    """For each centre set and cluster, sum the distances from each sampled point to the cluster's members in ``x``."""
    labels = [nearest_centers(x, centers, EUCLIDEAN)[0] for centers in center_sets]
    totals = [np.zeros((len(centers), sample_x.shape[1])) for centers in center_sets]
    for group_indices in row_indices_by_group(
        [pa.array(set_labels) for set_labels in labels], x.shape[1]
    ):
        group_total = np.zeros(sample_x.shape[1])
        for batch in np.array_split(
            group_indices, math.ceil(len(group_indices) / _POINTS_PER_PRODUCT)
        ):
            squared_distances, _ = approx_squared_distances(
                x.take(batch, axis=1), sample_x, np.float64
            )
            group_total += np.sqrt(
                np.abs(squared_distances, out=squared_distances), out=squared_distances
            ).sum(axis=0)
        for set_labels, set_totals in zip(labels, totals):
            set_totals[set_labels[group_indices[0]]] += group_total
    for set_id, centers in enumerate(center_sets):
        sample_labels = nearest_centers(sample_x, centers, EUCLIDEAN)[0]
        for cluster_index, member_count in zip(
            *np.unique(labels[set_id], return_counts=True)
        ):
            yield {
                "set_no": set_id,
                "place": int(cluster_index),
                "probe": np.arange(sample_x.shape[1]),
                "own": sample_labels == cluster_index,
                "members": int(member_count),
                "total": totals[set_id][cluster_index],
            }
