"""Density peaks clustering (Rodriguez and Laio, 2014) with the cutoff kernel.

Every point has a density ``rho``, a parent (the nearest point of strictly greater density) and a
distance ``delta`` to that parent. A point without a parent is a *root*; its ``delta`` is the distance to
the farthest point. The points with the largest ``gamma = rho * delta`` are the centres, and every other
point inherits the cluster of the first centre on its parent chain.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata.functions.sql import aggregate, array, double
from airstrata.limits import PEAKS_GROUP_POINTS, TASK_ROWS
from airstrata.operators.blocks import (
    Record,
    to_coordinate_matrix,
    build_schema,
    to_batch,
)
from airstrata.operators.chains import propagate_labels
from airstrata.operators.groups import size_groups
from airstrata.operators.joins import Lookup, join_lookup, null_safe_join, measure
from airstrata.operators.neighbors import (
    UNIQUE_POINT_COLUMNS,
    validate_cutoff,
    count_neighbors,
    expand_to_duplicates,
    search_unique_point_neighbors,
    to_unique_point_record,
    select_tagged_points,
    tile_unique_points,
)
from airstrata.operators.ordering import add_row_number, top_n_per_group
from airstrata.operators.proximity import (
    FARTHEST,
    NEAREST,
    find_best_neighbors,
    count_within,
)
from airstrata.operators.search import (
    ANY_TAG,
    RadiusCountQuery,
    BestNeighborQuery,
    all_points,
    at_top,
    below_top,
    run_search,
)
from airstrata.operators.tiles import PointCloud, Tiles, serialize_tile
from airstrata.storage.checkpoints import checkpoint

_RESULT_COLUMNS = "rho bigint, parent_id bigint, delta double, gamma double, is_center boolean, cluster int"
_RERUN_COLUMNS = (
    f"{_RESULT_COLUMNS}, fold int, full_is_center boolean, full_cluster int"
)


@dataclass(frozen=True)
class PeakRules:
    """Options for computing the decision graph.

    Attributes:
        count_self: Include the point itself in ``rho``.
        farthest_delta: Use the distance to the farthest point as ``delta`` for all points, not only roots.
    """

    count_self: bool = False
    farthest_delta: bool = False


STANDARD_PEAKS = PeakRules()


def _gamma_sort_order() -> list[Column | str]:
    return [F.desc("gamma"), "id"]


def _density_tiles(
    points: DataFrame, cutoffs: Sequence[float], keys: Sequence[str], count_self: bool
) -> Tiles:
    """Build tiles tagged with point densities for each cutoff, adding ``cutoff`` to the group keys."""
    queries = [
        RadiusCountQuery(validate_cutoff(cutoff)) for cutoff in dict.fromkeys(cutoffs)
    ]
    tiles = tile_unique_points(select_tagged_points(points, keys), keys)

    def tag_with_density(cloud: PointCloud, densities: list) -> Iterator[Record]:
        for query, rho in zip(queries, densities):
            yield {
                "cutoff": query.cutoff,
                **serialize_tile(cloud._replace(tag=rho + count_self)),
            }

    tagged = run_search(
        tiles,
        queries,
        tag_with_density,
        "cutoff double, tile bigint, cloud binary, box binary",
    )
    keyed = tagged.selectExpr(
        "struct(group_key.*, cutoff) AS group_key", "tile", "cloud", "box"
    )
    cutoffs_per_lane = max(
        1, TASK_ROWS.of(points) * tiles.partitions // max(tiles.points, 1)
    )
    lane_sql = f"(array_position({array(double(query.cutoff) for query in queries)}, group_key.cutoff) - 1) DIV {cutoffs_per_lane}"
    num_lanes = math.ceil(len(queries) / cutoffs_per_lane)
    return replace(
        tiles,
        table=measure(keyed),
        keys=[*keys, "cutoff"],
        lanes=num_lanes,
        lane=lane_sql,
    )


def build_decision_graphs(
    points: DataFrame,
    cutoffs: Sequence[float],
    keys: Sequence[str] = (),
    rules: PeakRules = STANDARD_PEAKS,
    all_vectors: bool = True,
) -> DataFrame:
    """Build the decision graph for each cutoff, with one row per distinct vector.

    Returns ``(keys, cutoff, id, weight, features, rho, parent_id, delta, gamma)``, where ``weight`` is the
    number of points sharing the vector and ``id`` is their lowest id. If ``all_vectors`` is false, the
    features are NaN for rows with weight 1.
    """
    return build_graph_from_tiles(
        _density_tiles(points, cutoffs, keys, rules.count_self),
        rules.farthest_delta,
        all_vectors,
    )


def build_graph_from_tiles(
    tiles: Tiles, farthest_delta: bool = False, all_vectors: bool = True
) -> DataFrame:
    """Build the graph described in ``build_decision_graphs`` from tiles already tagged with densities."""
    queries = [
        BestNeighborQuery(NEAREST, below_top),
        BestNeighborQuery(FARTHEST, all_points if farthest_delta else at_top),
    ]

    def to_graph_records(cloud: PointCloud, neighbors: list) -> Iterator[Record]:
        (parent_id, nearest), (_, farthest) = neighbors
        yield {
            **to_unique_point_record(cloud),
            "parent_id": parent_id,
            "delta": np.where(farthest.mask, nearest, farthest),
        }

    unique_points = run_search(
        tiles,
        queries,
        to_graph_records,
        f"{UNIQUE_POINT_COLUMNS}, parent_id bigint, delta double",
        all_vectors,
    )
    return tiles.with_keys(unique_points).selectExpr(
        *tiles.keys,
        "id",
        "weight",
        "features",
        "tag AS rho",
        "parent_id",
        "delta",
        "nanvl(tag * delta, 0) AS gamma",
    )


def decision_graphs(
    points: DataFrame,
    cutoffs: Sequence[float],
    keys: Sequence[str] = (),
    rules: PeakRules = STANDARD_PEAKS,
) -> DataFrame:
    """Return ``(keys, cutoff, id, rho, parent_id, delta, gamma)`` for each cutoff, tiling the points only once."""
    return expand_to_duplicates(
        build_decision_graphs(points, cutoffs, keys, rules, all_vectors=False),
        points,
        keys,
    )


def decision_graph(
    points: DataFrame,
    cutoff: float,
    keys: Sequence[str] = (),
    rules: PeakRules = STANDARD_PEAKS,
) -> DataFrame:
    """Return ``(keys, id, rho, parent_id, delta, gamma)`` for every point."""
    return decision_graphs(points, [cutoff], keys, rules).drop("cutoff")


def find_approximate_parents(
    points: DataFrame, cutoff: float, tolerance: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(keys, id, rho, parent_id, delta)`` with exact densities, and exact parents within the cutoff.

    Beyond the cutoff, a parent is at most ``tolerance`` times as far as the exact one. Roots have null
    ``parent_id`` and ``delta``.
    """
    if tolerance < 1:
        raise ValueError(f"the tolerance must be at least 1, not {tolerance}")
    tiles = _density_tiles(points, [cutoff], keys, count_self=False)
    unique_points = search_unique_point_neighbors(
        tiles, BestNeighborQuery(NEAREST, below_top, tolerance, exact_within=cutoff)
    )
    expanded = expand_to_duplicates(unique_points, points, keys)
    return expanded.selectExpr(
        *keys, "id", "tag AS rho", "partner_id AS parent_id", "distance AS delta"
    )


def select_top_peaks(
    graph: DataFrame, clusters: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the top ``clusters`` points by gamma in each group, with their rank as ``cluster``."""
    return top_n_per_group(
        graph, keys, _gamma_sort_order(), _validate_cluster_count(clusters), "cluster"
    )


def _validate_cluster_count(clusters: int) -> int:
    if clusters < 1:
        raise ValueError(f"at least one cluster is needed, not {clusters}")
    return clusters


def select_peaks_by_zscore(graph: DataFrame, z_threshold: float) -> DataFrame:
    """Return ``(id, cluster)``, numbered by rank, for points whose gamma is more than ``z_threshold`` population
    standard deviations above the mean. Falls back to the top-ranked point if none qualify.
    """
    # Floating-point rounding can put the mean of identical values just below their minimum.
    mean = "greatest(avg(gamma), min(gamma))"
    threshold, max_gamma = graph.selectExpr(
        f"{mean} + {double(z_threshold)} * stddev_pop(gamma)", "max(gamma)"
    ).first()
    if max_gamma is None or not max_gamma > threshold:
        return select_top_peaks(graph, 1).selectExpr("id", "cluster")
    peaks = graph.where(F.col("gamma") > threshold).selectExpr("id", "gamma")
    return add_row_number(peaks, [], _gamma_sort_order(), "place").selectExpr(
        "id", "int(place) AS cluster"
    )


def assign_to_peaks(
    graph: DataFrame, peaks: Lookup, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_center``, ``center_id``, ``cluster`` and ``hops``, given the centres ``(keys, id, cluster)``.

    The last three are null for a point whose parent chain contains no centre.
    """
    centers = peaks.select(*keys, "id", "struct(id AS center_id, cluster) AS center")
    flagged = join_lookup(graph, centers, [*keys, "id"], "left").selectExpr(
        "*", "center IS NOT NULL AS is_center"
    )
    return propagate_labels(flagged, "center", keys).selectExpr(
        "* EXCEPT (center)", "center.*"
    )


def cut_by_rank(graph: DataFrame, clusters: int, keys: Sequence[str] = ()) -> DataFrame:
    """Run ``assign_to_peaks`` with the top ``clusters`` points by gamma as centres."""
    return assign_to_peaks(
        graph,
        measure(
            select_top_peaks(graph.selectExpr(*keys, "id", "gamma"), clusters, keys)
        ),
        keys,
    )


def cut_by_thresholds(graph: DataFrame, min_rho: int, min_delta: float) -> DataFrame:
    """Add ``role`` and ``center_id``, treating every point that meets both thresholds as a centre.

    A point that meets ``min_delta`` but not ``min_rho`` is an 'outlier'.
    """
    is_far = f"delta >= {double(min_delta)}"
    is_dense = f"rho >= {double(min_rho)}"
    classified = graph.selectExpr(
        "*",
        f"CASE WHEN {is_far} AND {is_dense} THEN 'center' WHEN {is_far} THEN 'outlier' ELSE 'member' END AS role",
        f"if({is_far} AND {is_dense}, id, NULL) AS center_id",
    )
    return propagate_labels(classified, "center_id").drop("hops")


def cut_for_each_count(
    graph: DataFrame,
    counts: Sequence[int],
    enrich: Callable[[DataFrame], DataFrame] = lambda labels: labels,
) -> DataFrame:
    """Return the ``cut_by_rank`` assignments as ``(k, id, cluster)`` for each cluster count in ``counts``.

    Parent chains are traversed once, for the largest count. For smaller counts, the cluster of a dropped
    centre is merged into the cluster of that centre's parent. ``enrich`` may join additional columns to the
    ``(id, cluster)`` rows before they are replicated for each count.
    """
    labeled = cut_by_rank(graph.selectExpr("id", "parent_id", "gamma"), max(counts))
    centers = labeled.where("is_center").selectExpr(
        "cluster AS child", "parent_id AS id"
    )
    parent_clusters = dict(
        labeled.join(F.broadcast(centers), "id").select("child", "cluster").collect()
    )

    def resolve_cluster_sql(cluster: int | None, k: int) -> str:
        while cluster is not None and cluster > k:
            cluster = parent_clusters.get(cluster)
        return f"int({cluster or 'NULL'})"

    cluster_mappings = array(
        f"struct({k} AS k, {array(resolve_cluster_sql(label, k) for label in range(1, max(counts) + 1))} AS renamed)"
        for k in counts
    )
    exploded = enrich(labeled.select("id", "cluster")).selectExpr(
        "*", f"inline({cluster_mappings})"
    )
    return exploded.selectExpr(
        "k", "* EXCEPT (k, cluster, renamed)", "renamed[cluster - 1] AS cluster"
    )


def mark_halo(labeled: DataFrame, points: DataFrame, cutoff: float) -> DataFrame:
    """Add ``is_border`` and ``is_halo`` to points with ``rho`` and ``center_id``.

    A border point lies within the cutoff of another cluster. A cluster's halo consists of the points
    that are no denser than its densest border point. Unassigned points are also flagged as halo.
    """
    clustered = checkpoint(
        labeled.where("center_id IS NOT NULL")
        .select("id", "center_id")
        .join(points, "id")
    )
    border_points = count_neighbors(
        clustered, cutoff, tag="center_id", counts=np.not_equal
    ).where("neighbors > 0")
    flagged = checkpoint(
        labeled.join(border_points, "id", "left").selectExpr(
            "* EXCEPT (neighbors)", "neighbors IS NOT NULL AS is_border"
        )
    )
    border_densities = measure(
        aggregate(flagged.where("is_border"), ["center_id"], "max(rho) AS border_rho")
    )
    return join_lookup(flagged, border_densities, ["center_id"], "left").selectExpr(
        "* EXCEPT (border_rho)",
        "center_id IS NULL OR (rho <= border_rho) IS TRUE AS is_halo",
    )


def density_peaks(
    points: DataFrame,
    cutoff: float,
    clusters: int,
    keys: Sequence[str] = (),
    rules: PeakRules = STANDARD_PEAKS,
    folds: int = 0,
) -> DataFrame:
    """Cluster each group. Adds ``rho``, ``parent_id``, ``delta``, ``gamma``, ``is_center`` and ``cluster``.

    Small groups are clustered with one shuffle, each within a single task. Larger groups and
    ungrouped input are tiled. ``points`` is scanned several times, so persist it first if it
    is expensive to compute.

    If ``folds`` is set, each group is reclustered with each fold held out in turn; a point's fold is its id
    modulo ``folds``. The result then contains these reruns, identified by the held-out ``fold``, with every
    point's ``full_is_center`` and ``full_cluster`` from the run over the whole group.
    """
    cluster_large = (
        partial(_cluster_folds_separately, folds=folds) if folds else _cluster_tiled
    )
    if not keys:
        return cluster_large(points, cutoff, clusters, keys, rules)
    sizes = size_groups(points, keys, PEAKS_GROUP_POINTS.of(points))
    small_results = _cluster_in_tasks(
        sizes.in_small_groups(points, max(folds, 1)),
        cutoff,
        clusters,
        keys,
        rules,
        folds,
    )
    if not sizes.large.count:
        return small_results
    return small_results.unionByName(
        cluster_large(
            checkpoint(sizes.in_large_groups(points)), cutoff, clusters, keys, rules
        )
    )


def _cluster_tiled(
    points: DataFrame,
    cutoff: float,
    clusters: int,
    keys: Sequence[str],
    rules: PeakRules,
) -> DataFrame:
    labeled = cut_by_rank(decision_graph(points, cutoff, keys, rules), clusters, keys)
    return null_safe_join(points, labeled.drop("center_id", "hops"), [*keys, "id"])


def _cluster_folds_separately(
    points: DataFrame,
    cutoff: float,
    clusters: int,
    keys: Sequence[str],
    rules: PeakRules,
    folds: int,
) -> DataFrame:
    """Cluster each leave-one-fold-out subset as a separate group, for groups too large for one task."""
    # The extra fold with index ``folds`` holds out no points, so the full run is computed along with the reruns.
    runs = points.selectExpr("*", f"explode(sequence(0, {folds})) AS fold").where(
        f"pmod(id, {folds}) != fold"
    )
    labeled = density_peaks(runs, cutoff, clusters, [*keys, "fold"], rules)
    window = f"OVER (PARTITION BY {', '.join([*keys, 'id'])})"
    full_run_cols = [
        f"max(if(fold = {folds}, {name}, NULL)) {window} AS full_{name}"
        for name in ("is_center", "cluster")
    ]
    return labeled.selectExpr("*", *full_run_cols).where(f"fold < {folds}")


def _cluster_in_tasks(
    points: DataFrame,
    cutoff: float,
    clusters: int,
    keys: Sequence[str],
    rules: PeakRules,
    folds: int,
) -> DataFrame:
    cutoff, clusters = validate_cutoff(cutoff), _validate_cluster_count(clusters)
    result_ddl = _RERUN_COLUMNS if folds else _RESULT_COLUMNS
    result_schema = to_arrow_schema(StructType.fromDDL(result_ddl))

    def cluster_table(table: pa.Table) -> Record:
        ids = table["id"].to_numpy()
        x = to_coordinate_matrix(table["features"])
        with np.errstate(all="ignore"):
            rho = count_within(x, x, cutoff) - 1 + rules.count_self
            return _cluster_block(ids, x, rho, clusters, rules.farthest_delta)

    def append_result_columns(table: pa.Table, result: Record) -> list[pa.RecordBatch]:
        names = [*table.column_names, *result_schema.names]
        return pa.table(
            [*table.columns, *to_batch(result, result_schema).columns], names
        ).to_batches()

    def cluster_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).sort_by("id")
        full_run = cluster_table(group)
        if not folds:
            yield from append_result_columns(group, full_run)
        for fold in range(folds):
            indices = np.flatnonzero(group["id"].to_numpy() % folds != fold)
            if indices.size:
                subset = group.take(indices)
                full_run_cols = {
                    "full_is_center": full_run["is_center"][indices],
                    "full_cluster": full_run["cluster"][indices],
                }
                yield from append_result_columns(
                    subset, {**cluster_table(subset), "fold": fold, **full_run_cols}
                )

    return points.groupBy(*keys).applyInArrow(
        cluster_group, build_schema(points, points.columns, result_ddl)
    )


def _cluster_block(
    ids: np.ndarray,
    x: np.ndarray,
    rho: np.ndarray,
    clusters: int,
    farthest_delta: bool = False,
) -> Record:
    """Compute the ``density_peaks`` output columns for a bounded block with ascending ids and known densities."""
    unique_indices = np.sort(np.unique(x, axis=1, return_index=True)[1])
    unique_x = x.take(unique_indices, axis=1)
    nearest, delta = find_best_neighbors(x, unique_x, NEAREST, rho, rho[unique_indices])
    is_root = nearest < 0
    query_indices = np.flatnonzero(is_root | farthest_delta)
    _, farthest = find_best_neighbors(
        x.take(query_indices, axis=1),
        unique_x,
        FARTHEST,
        np.full(len(query_indices), ANY_TAG),
        rho[unique_indices],
    )
    delta[query_indices] = np.abs(farthest)

    gamma = np.where(rho == 0, 0, rho * delta)
    center_indices = np.argsort(-gamma, kind="stable")[:clusters]
    labels = np.zeros(len(ids), dtype=np.int32)
    labels[center_indices] = np.arange(1, len(center_indices) + 1)
    ancestor = np.where(
        is_root | (labels > 0), np.arange(len(ids)), unique_indices[nearest]
    )
    for _ in range(len(ids).bit_length()):
        ancestor = ancestor[ancestor]
    return {
        "rho": rho,
        "parent_id": np.ma.array(ids[unique_indices[nearest]], mask=is_root),
        "delta": delta,
        "gamma": gamma,
        "is_center": labels > 0,
        "cluster": np.ma.array(labels[ancestor], mask=labels[ancestor] == 0),
    }
