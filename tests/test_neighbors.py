"""Tests for neighbor queries against brute force. Tiny limits force many tiles, a multi-level index and salted joins."""

import math
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from airstrata import limits
from airstrata.operators import neighbors
from airstrata.operators.blocks import unpack
from airstrata.operators.proximity import NEAREST
from airstrata.operators.search import (
    RadiusCountQuery,
    RadiusPairsQuery,
    BestNeighborQuery,
    below_top,
    search,
)
from airstrata.operators.tiles import PointCloud, build_spatial_index
from airstrata.storage.checkpoints import shared_folder
from tests import brute_force
from tests.tables import assert_same_rows, make_df, make_points_df

POINTS = brute_force.make_edge_case_points(seed=5)
CUTOFF = 5


def test_radius_join_returns_each_pair_in_both_directions(spark, either_limits):
    assert_same_rows(
        neighbors.radius_join(make_points_df(spark, POINTS), CUTOFF),
        brute_force.pairs_within_cutoff(POINTS, CUTOFF),
    )


@pytest.mark.parametrize("cutoff", [CUTOFF, 60])
def test_neighbor_counts_exclude_self(spark, tiny_limits, cutoff):
    counts = Counter(
        point_id for point_id, _, _ in brute_force.pairs_within_cutoff(POINTS, cutoff)
    )
    assert_same_rows(
        neighbors.count_neighbors(make_points_df(spark, POINTS), cutoff),
        [(i, counts[i]) for i in POINTS],
    )


def test_neighbor_counts_are_filtered_by_tag_predicate(spark, either_limits):
    expected = Counter(
        a for a, b, _ in brute_force.pairs_within_cutoff(POINTS, 20) if a % 3 != b % 3
    )
    counts_df = neighbors.count_neighbors(
        make_points_df(spark, POINTS), 20, tag="pmod(id, 3)", counts=np.not_equal
    )
    assert_same_rows(counts_df, [(point_id, expected[point_id]) for point_id in POINTS])


@pytest.mark.parametrize("counts", [np.not_equal, np.logical_or])
def test_single_tag_tiles_are_fully_counted_or_pruned(spark, set_limits, counts):
    set_limits({limits.TILE_POINTS: 8, limits.FANOUT: 8})
    pairs = brute_force.pairs_within_cutoff(POINTS, 40)
    expected = Counter(
        a for a, b, _ in pairs if counts(POINTS[a][0] > 10, POINTS[b][0] > 10)
    )
    counts_df = neighbors.count_neighbors(
        make_points_df(spark, POINTS), 40, tag="features[0] > 10", counts=counts
    )
    assert_same_rows(counts_df, [(point_id, expected[point_id]) for point_id in POINTS])


def test_nearest_neighbor_is_found_at_any_distance(spark, either_limits):
    targets = {
        point_id: vector
        for point_id, vector in POINTS.items()
        if point_id % 2 and vector[0] < 10
    }
    queries = {
        point_id: vector
        for point_id, vector in POINTS.items()
        if point_id not in targets
    }
    expected = [
        (
            point_id,
            *reversed(
                min(
                    (brute_force.euclidean(vector, targets[target]), target)
                    for target in targets
                )
            ),
        )
        for point_id, vector in queries.items()
    ]
    assert_same_rows(
        neighbors.nearest_neighbors(
            make_points_df(spark, queries), make_points_df(spark, targets)
        ),
        expected,
    )


def test_farthest_neighbor_is_in_same_group_and_excludes_self(spark, either_limits):
    groups = {
        "large": POINTS,
        "lone": {1: [1.0, 2.0, 3.0]},
        None: dict.fromkeys([9, 4, 6], [0.0, 0.0, 0.0]),
    }
    rows = [
        (name, *point) for name, points in groups.items() for point in points.items()
    ]
    farthest_df = neighbors.farthest_neighbors(
        make_df(spark, rows, "name string, id bigint, features array<double>"), ["name"]
    )
    assert_same_rows(
        farthest_df,
        [
            (name, i, *brute_force.farthest_point(groups[name], i))
            for name, i, _ in rows
        ],
    )


def test_tiles_and_index_nodes_respect_size_limits(spark, tiny_limits):
    tiles = neighbors.tile_unique_points(
        neighbors.select_tagged_points(make_points_df(spark, POINTS), []), []
    )
    clouds = [PointCloud(*unpack(row.cloud)) for row in tiles.table.rows.collect()]
    assert max(len(cloud.ids) for cloud in clouds) <= limits.TILE_POINTS.of(
        tiles.table.rows
    )
    assert sum(len(cloud.ids) for cloud in clouds) == len(
        set(map(tuple, POINTS.values()))
    )
    assert sum(cloud.weight.sum() for cloud in clouds) == len(POINTS)
    levels = build_spatial_index(tiles)
    assert len(levels) > 1
    fanouts = [
        len(node.entries) for level in levels for node in level.nodes.rows.collect()
    ]
    assert max(fanouts) <= limits.FANOUT.of(tiles.table.rows)


def test_average_search_results_per_tile_are_bounded(spark, set_limits):
    set_limits({limits.TILE_POINTS: 64})
    lattice_df = spark.range(128 * 128).selectExpr(
        "id", "array(double(id % 128), double(id DIV 128)) AS features"
    )
    tiles = neighbors.tile_unique_points(
        neighbors.select_tagged_points(lattice_df, [], tag="xxhash64(id) % 1000"), []
    )
    assert tiles.table.count >= 256
    result_counts = (
        search(tiles, [RadiusCountQuery(1.5), BestNeighborQuery(NEAREST, below_top)])
        .groupBy("goal")
        .count()
        .collect()
    )
    assert all(row["count"] < 12 * tiles.table.count for row in result_counts)


def test_farthest_neighbor_search_replicates_hot_outer_tiles(spark, set_limits):
    set_limits(
        {
            limits.TILE_POINTS: 16,
            limits.BROADCAST_BYTES: 50_000,
            limits.SLICE_BYTES: 10_000,
        }
    )
    side = 63
    lattice_df = spark.range(side**2).selectExpr(
        "id", f"array(double(id % {side}), double(id DIV {side})) AS features"
    )
    corners = {
        point_id: divmod(point_id, side)
        for point_id in (0, side - 1, side**2 - side, side**2 - 1)
    }
    expected = [
        (i, *brute_force.farthest_point(corners | {i: divmod(i, side)}, i))
        for i in range(side**2)
    ]
    assert_same_rows(neighbors.farthest_neighbors(lattice_df), expected)


def test_each_pair_of_tiles_is_compared_once(spark, tiny_limits):
    class TilePairsQuery(RadiusPairsQuery):
        def exchange(self, probe, cloud):
            yield (probe.names[:1], cloud.ids[:1]), (cloud.ids[:0],)

    line_df = spark.range(500).selectExpr("id", "array(double(id)) AS features")
    tiles = neighbors.tile_unique_points(
        neighbors.select_tagged_points(line_df, []), []
    )
    results = (
        unpack(row.payload) for row in search(tiles, [TilePairsQuery(1000)]).collect()
    )
    tile_pairs = [
        frozenset(np.concatenate(result)) for result in results if len(result) == 2
    ]
    assert len(tile_pairs) == len(set(tile_pairs)) == math.comb(tiles.table.count, 2)


def test_checkpoint_size_scales_linearly_when_bounding_boxes_prune_nothing(
    spark, set_limits, monkeypatch
):
    # Spark's ContextCleaner may delete unreferenced checkpoints, so keep references until their size is measured.
    checkpoints = []
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    set_limits(
        {limits.TILE_POINTS: 50, limits.BROADCAST_BYTES: 0, limits.SLICE_BYTES: 100_000}
    )
    checkpoint_dir = Path(shared_folder(spark).removeprefix("file:"))
    sizes = []
    for count in (500, 2000):
        existing, vectors = set(checkpoint_dir.rglob("rdd-*")), np.random.default_rng(
            1
        ).normal(size=(count, 64))
        counts_df = neighbors.count_neighbors(
            make_points_df(spark, dict(enumerate(vectors.tolist()))), 10
        )
        assert counts_df.count() == count
        sizes.append(
            sum(
                file.stat().st_size
                for rdd in set(checkpoint_dir.rglob("rdd-*")) - existing
                for file in rdd.iterdir()
            )
        )
    assert sizes[1] < 5 * sizes[0]


def test_cutoff_must_be_positive(spark):
    with pytest.raises(ValueError, match="cutoff"):
        neighbors.radius_join(make_points_df(spark, POINTS), 0)


def test_radius_pairs_memory_scales_with_pair_count_not_dimensionality():
    ids, query = np.arange(400), RadiusPairsQuery(100)
    cloud = PointCloud(
        ids,
        np.ones_like(ids),
        np.zeros_like(ids),
        np.random.default_rng(1).normal(size=(64, len(ids))),
    )
    tracemalloc.start()
    try:
        num_pairs = sum(
            len(source_ids)
            for source_ids, _, _ in query.visit(query.ask(cloud, 0), cloud)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_pairs == len(ids) ** 2
    assert peak_bytes < 128 * num_pairs
