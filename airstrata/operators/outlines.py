"""Approximate farthest-neighbour search using a fixed-size set of extreme points per group.

This set, the *outline*, holds the extreme point along each of a set of directions with bounded angular
gaps. From any point, one of those directions is close to that of its farthest neighbour, so the extreme
point in that direction is almost as far away. Per-block outlines can be merged into the outline of the
group, which makes the cost linear in the group size.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate, struct
from airstrata.limits import FANOUT, TASK_ROWS, task_count
from airstrata.operators.blocks import (
    Record,
    concat_blocks,
    to_coordinate_matrix,
    map_blocks,
    map_chunks,
    pack,
    row_indices_by_group,
    build_schema,
    take,
    unpack,
)
from airstrata.operators.joins import join_lookup, measure
from airstrata.operators.proximity import distances, approx_squared_distances
from airstrata.storage.checkpoints import checkpoint_with_metrics

_RESULT_COLUMNS = "id bigint, farthest_id bigint, distance double"
_MAX_DIRECTIONS = 50_000
_MATMUL_BATCH_SIZE = 512


class Points(NamedTuple):
    """Point ids and coordinates. ``x`` has one row per feature."""

    ids: np.ndarray
    x: np.ndarray


def approx_farthest_neighbors(
    points: DataFrame, dimensions: int, accuracy: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(keys, id, farthest_id, distance)``, matching each point to another in its group at least
    ``accuracy`` times as far as the true farthest. A single-point group gets a null ``farthest_id`` and distance 0.
    """
    axes = _build_projection_axes(dimensions, accuracy)
    fanout = FANOUT.of(points)
    keyed_df = points.selectExpr(
        f"{struct(keys or ['0'])} AS group_key", "id", "features"
    )
    num_tasks = task_count(points, points.count())
    sorted_df = keyed_df.repartitionByRange(
        num_tasks, "group_key", "id"
    ).sortWithinPartitions("group_key", "id")
    schema = build_schema(
        keyed_df, ["group_key"], "nth bigint, block binary, outline binary"
    )
    packed_df = map_chunks(
        sorted_df, TASK_ROWS.of(points), partial(_split_into_blocks, axes), schema
    )
    blocks, stats = checkpoint_with_metrics(
        packed_df.selectExpr("*", "spark_partition_id() AS part"),
        partitions="coalesce(max(part), 0) + 1",
        stride="coalesce(max(nth), 0) + 1",
    )
    outlines = blocks.selectExpr(
        "group_key", f"part * {stats['stride']}L + nth AS nth", "outline"
    )
    num_chunks = stats["partitions"] * stats["stride"]
    while num_chunks > 1:
        grouped_df = aggregate(
            outlines,
            ["group_key", f"nth DIV {fanout} AS nth"],
            "collect_list(outline) AS outlines",
        )
        outlines = map_blocks(grouped_df, partial(_merge, axes), outlines.schema)
        num_chunks = math.ceil(num_chunks / fanout)

    joined_df = join_lookup(
        blocks.select("group_key", "block"), measure(outlines), ["group_key"]
    )
    neighbors = map_blocks(
        joined_df,
        _find_farthest_in_blocks,
        build_schema(keyed_df, ["group_key"], _RESULT_COLUMNS),
    )
    return neighbors.selectExpr(
        *(f"group_key.{key}" for key in keys), "* EXCEPT (group_key)"
    )


def _build_projection_axes(dimensions: int, accuracy: float) -> np.ndarray:
    """Build axes through the cell centres of a grid on a cube's faces. The grid is fine enough that
    every direction has an absolute cosine similarity of at least ``accuracy`` with some axis.
    """
    if not 0 < accuracy < 1:
        raise ValueError(f"the accuracy must lie between 0 and 1, not {accuracy}")
    grid_size = max(math.ceil(math.sqrt((dimensions - 1) / (1 - accuracy**2))), 1)
    if dimensions * grid_size ** (dimensions - 1) > _MAX_DIRECTIONS:
        raise ValueError(
            "an outline this accurate would be too large; use farthest_neighbors"
        )
    face_cells = list(
        itertools.product(
            (2 * np.arange(grid_size) + 1) / grid_size - 1, repeat=dimensions - 1
        )
    )
    return np.array(
        [
            (*cell[:dim], 1.0, *cell[dim:])
            for dim in range(dimensions)
            for cell in face_cells
        ]
    )


def _batch_indices(points: Points) -> list[np.ndarray]:
    return np.array_split(
        np.arange(len(points.ids)), math.ceil(len(points.ids) / _MATMUL_BATCH_SIZE)
    )


def _find_extreme_points(points: Points, axes: np.ndarray) -> Points:
    """Return both extremes along every axis, plus the two lowest ids in case all points coincide, sorted by id."""
    axis_indices = np.arange(len(axes))
    extremes = np.zeros((2, len(axes)), dtype=np.int64)
    extent = np.full((2, len(axes)), -np.inf)
    for batch in _batch_indices(points):
        projections = axes @ (points.x[:, batch] - points.x[:, :1])
        batch_extremes = np.array(
            [projections.argmax(axis=1), projections.argmin(axis=1)]
        )
        batch_extent = projections[axis_indices, batch_extremes] * [[1], [-1]]
        extremes = np.where(batch_extent > extent, batch[batch_extremes], extremes)
        extent = np.fmax(batch_extent, extent)
    selected_indices = np.union1d(extremes, np.argsort(points.ids)[:2])
    return take(points, selected_indices[np.argsort(points.ids[selected_indices])])


def _split_into_blocks(
    axes: np.ndarray, tables: Iterator[pa.Table]
) -> Iterator[Record]:
    for chunk_index, table in enumerate(tables):
        chunk = Points(table["id"].to_numpy(), to_coordinate_matrix(table["features"]))
        for group_rows in row_indices_by_group(
            table["group_key"].flatten(), table.num_rows
        ):
            block = take(chunk, group_rows)
            key = table["group_key"][group_rows[0]].as_py()
            yield {
                "group_key": key,
                "nth": chunk_index,
                "block": pack(block),
                "outline": pack(_find_extreme_points(block, axes)),
            }


def _merge(axes: np.ndarray, records: Iterator[Record]) -> Iterator[Record]:
    for record in records:
        combined = concat_blocks(
            [Points(*unpack(outline)) for outline in record["outlines"]]
        )
        yield {
            **record,
            "outline": pack(
                _find_extreme_points(take(combined, np.argsort(combined.ids)), axes)
            ),
        }


def _find_farthest_in_blocks(records: Iterator[Record]) -> Iterator[Record]:
    for record in records:
        block, outline = Points(*unpack(record["block"])), Points(
            *unpack(record["outline"])
        )
        squared_distances = (
            approx_squared_distances(block.x[:, batch], outline.x, np.float64)[0]
            for batch in _batch_indices(block)
        )
        farthest_indices = np.concatenate(
            [batch_distances.argmax(axis=1) for batch_distances in squared_distances]
        )
        neighbors = take(
            outline,
            (farthest_indices + (outline.ids[farthest_indices] == block.ids))
            % len(outline.ids),
        )
        yield {
            "group_key": record["group_key"],
            "id": block.ids,
            "farthest_id": np.ma.array(neighbors.ids, mask=neighbors.ids == block.ids),
            "distance": distances(block.x, neighbors.x),
        }
