"""Tests for how neighbor search partitions probes across tasks."""

import math

import pytest

from airstrata import limits
from airstrata.operators import neighbors, search
from airstrata.operators.density_peaks import build_decision_graphs
from airstrata.operators.proximity import NEAREST
from airstrata.operators.search import RadiusCountQuery, BestNeighborQuery, all_points
from tests.tables import max_partition_size, make_points_df


def make_lattice_tiles(spark, side):
    lattice_df = spark.range(side**2).selectExpr(
        "id", f"array(double(id % {side}), double(id DIV {side})) AS features"
    )
    return neighbors.tile_unique_points(
        neighbors.select_tagged_points(lattice_df, []), []
    )


def test_each_full_slice_of_skewed_tile_group_gets_its_own_partition(
    spark, set_limits, monkeypatch
):
    set_limits({limits.TILE_POINTS: 64, limits.SLICE_BYTES: 40_000})
    monkeypatch.setattr(search, "_SHARED_TASK_BYTES", 40_000, raising=False)
    tiles = make_lattice_tiles(spark, 32)
    colocated_df = search._colocate_tiles_and_probes(
        tiles, [RadiusCountQuery(2), RadiusCountQuery(3)]
    ).selectExpr("spark_partition_id() AS task", "node", "slice")
    partition_ids = [row.task for row in set(colocated_df.collect()) if row.slice]
    assert len(partition_ids) > 2 * tiles.tasks
    assert len(set(partition_ids)) == len(partition_ids)


def test_partition_size_stays_bounded_with_many_cutoffs_on_small_table(
    spark, set_limits, monkeypatch
):
    tiles = make_lattice_tiles(spark, 30)
    set_limits({limits.SLICE_BYTES: tiles.table.size})
    monkeypatch.setattr(search, "_SHARED_TASK_BYTES", tiles.table.size, raising=False)
    colocated_df = search._colocate_tiles_and_probes(
        tiles, [RadiusCountQuery(cutoff) for cutoff in range(1, 13)]
    )
    assert (
        max_partition_size(colocated_df, "if(goal < 0, 0, length(payload))")
        <= 2 * tiles.table.size
    )


@pytest.mark.parametrize(
    "goals",
    [
        [RadiusCountQuery(2), RadiusCountQuery(3)],
        [BestNeighborQuery(NEAREST, all_points)],
    ],
    ids=["counts", "nearest"],
)
def test_points_are_not_resent_to_their_own_tile_group(spark, goals):
    tiles = make_lattice_tiles(spark, 40)
    local_probes_df = search._colocate_tiles_and_probes(tiles, goals).where(
        f"goal >= 0 AND (node < 0 OR node = home DIV {tiles.span})"
    )
    assert (
        sum(len(row.payload) for row in local_probes_df.collect())
        < tiles.table.size / 4
    )


def test_decision_graph_can_keep_vectors_only_for_duplicate_points(spark):
    points_df = make_points_df(spark, {1: [0.0], 2: [0.0], 3: [1.0]})
    features = dict(
        build_decision_graphs(points_df, [2], all_vectors=False)
        .selectExpr("id", "features[0]")
        .collect()
    )
    assert features[1] == 0 and math.isnan(features[3])
