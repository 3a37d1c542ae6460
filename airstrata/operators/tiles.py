"""Spatial partitioning: sort points along a Z-order curve and split them into compact tiles.

A tile holds a bounded number of points from one group, regardless of region density or group size.
Dense regions get more and smaller tiles.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.sql import aggregate, struct
from airstrata.limits import FANOUT, SLICE_BYTES, TASK_ROWS, TILE_POINTS, task_count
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
from airstrata.operators.joins import Lookup, measure, checkpoint_and_measure_subset
from airstrata.operators.proximity import partition_spatially, bounding_box
from airstrata.storage.checkpoints import checkpoint_with_metrics

_CURVE_FEATURES = 4
_CURVE_STEPS_PER_UNIT = 2**12
_CURVE_BYTES = 6
# Offset the origin by a third of the grid so that no coarse cell boundary splits data near zero.
_CURVE_ORIGIN = 2 ** (8 * _CURVE_BYTES) // 3


class PointCloud(NamedTuple):
    """The points of one tile, sorted by ascending id. ``tag`` is an integer attribute such as a point's density."""

    ids: np.ndarray
    weight: np.ndarray
    tag: np.ndarray
    x: np.ndarray


class Boxes(NamedTuple):
    """Bounding boxes and statistics of tiles or tile ranges. ``mark`` is a data point with the maximum ``tag``."""

    weight: np.ndarray
    least_tag: np.ndarray
    tag: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mark: np.ndarray

    def enclosed(self) -> "Boxes":
        """Merge all boxes into a single enclosing box."""
        max_tag_box = take(self, self.tag.argmax(keepdims=True))
        low = bounding_box(self.low)[0]
        high = bounding_box(self.high)[1]
        return Boxes(
            self.weight.sum(keepdims=True),
            self.least_tag.min(keepdims=True),
            max_tag_box.tag,
            low,
            high,
            max_tag_box.mark,
        )


@dataclass(frozen=True)
class Tiles:
    """A checkpointed table ``(group_key, tile, cloud, box)``.

    Tile ids follow the Z-order curve and start at ``p * stride`` in partition ``p``. Each range of ``span``
    consecutive ids is a *bundle*, whose tiles fit in one task's memory.

    A table that replicates its ``points`` under several keys distributes each partition over ``lanes``
    tasks. ``lane`` is a SQL expression on ``group_key`` that selects one of them.
    """

    table: Lookup
    keys: Sequence[str]
    partitions: int
    stride: int
    span: int
    points: int
    lanes: int = 1
    lane: str = "0"

    @property
    def tasks(self) -> int:
        """The number of tasks the tiles are distributed over."""
        return self.partitions * self.lanes

    def task_of(self, tile_expr: str) -> str:
        """Return a SQL expression for the index of the task that holds the given tile of the row's group."""
        return f"int(({tile_expr}) DIV {self.stride} * {self.lanes} + {self.lane})"

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Flatten ``group_key`` into the key columns in a DataFrame derived from these tiles."""
        return df.selectExpr(
            *(f"group_key.{key}" for key in self.keys), "* EXCEPT (group_key)"
        )


def summarize_tile(cloud: PointCloud) -> Boxes:
    """Compute the bounding box and statistics of one tile."""
    return Boxes(
        cloud.weight, cloud.tag, cloud.tag, cloud.x, cloud.x, cloud.x
    ).enclosed()


def serialize_tile(cloud: PointCloud) -> Record:
    """Serialize a tile into its ``cloud`` and ``box`` columns."""
    return {"cloud": pack(cloud), "box": pack(summarize_tile(cloud))}


def _z_order_key(features: pa.Array) -> pa.Array:
    """Interleave the bits of the leading features into sort keys. Ordering affects performance, not correctness."""
    x = to_coordinate_matrix(features)[:_CURVE_FEATURES].T
    extent = _CURVE_ORIGIN / _CURVE_STEPS_PER_UNIT
    cells = (
        np.floor(np.clip(x, -extent, extent) * _CURVE_STEPS_PER_UNIT) + _CURVE_ORIGIN
    )
    cell_bytes = (
        np.ascontiguousarray(cells, dtype=">u8")
        .view(np.uint8)
        .reshape(*x.shape, 8)[..., -_CURVE_BYTES:]
    )
    interleaved = np.packbits(
        np.unpackbits(cell_bytes, axis=2).transpose(0, 2, 1).ravel()
    )
    key_type = pa.binary(_CURVE_BYTES * x.shape[1])
    return pa.Array.from_buffers(
        key_type, len(x), [None, pa.py_buffer(interleaved)]
    ).cast(pa.binary())


def make_tiles(points: DataFrame, keys: Sequence[str]) -> Tiles:
    """Partition a table ``(keys, id, weight, tag, features)`` into spatial tiles."""
    z_order_col = F.arrow_udf(_z_order_key, "binary")("features")
    keyed_df = points.selectExpr(
        f"{struct(keys or ['0'])} AS group_key", "id", "weight", "tag", "features"
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        keyed_df.withColumn("position", z_order_col), count="count(1)"
    )
    num_points = metrics["count"]
    num_partitions = task_count(points, num_points)
    tile_size = TILE_POINTS.of(points)
    sort_columns = ["group_key", "position", "features", "id"]
    sorted_df = checkpointed_df.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)

    def split_partition(tables: Iterator[pa.Table]) -> Iterator[Record]:
        tiles = (
            tile for table in tables for tile in _split_into_tiles(table, tile_size)
        )
        return ({**tile, "nth": tile_idx} for tile_idx, tile in enumerate(tiles))

    schema = build_schema(
        keyed_df, ["group_key"], "nth bigint, cloud binary, box binary"
    )
    serialized_df = map_chunks(
        sorted_df.drop("position"), TASK_ROWS.of(points), split_partition, schema
    )
    with_partition_id_df = serialized_df.selectExpr(
        "*", "bigint(spark_partition_id()) AS part"
    )
    _, checkpointed_tiles, metrics = checkpoint_and_measure_subset(
        with_partition_id_df,
        "true",
        most="coalesce(max(nth), 0) + 1",
        largest="coalesce(max(length(cloud)), 1)",
    )
    span = max(1, min(metrics["most"], SLICE_BYTES.of(points) // metrics["largest"]))
    stride = math.ceil(metrics["most"] / span) * span
    tile_table = checkpointed_tiles.select(
        "group_key", f"part * {stride} + nth AS tile", "cloud", "box"
    )
    return Tiles(tile_table, keys, num_partitions, stride, span, num_points)


def _split_into_tiles(table: pa.Table, tile_size: int) -> Iterator[Record]:
    cloud = PointCloud(
        *(table[name].to_numpy() for name in ("id", "weight", "tag")),
        to_coordinate_matrix(table["features"]),
    )
    for row_indices in row_indices_by_group(
        table["group_key"].flatten(), table.num_rows
    ):
        group = take(cloud, row_indices)
        key = table["group_key"][row_indices[0]].as_py()
        for point_indices in partition_spatially(group.x, tile_size):
            yield {
                "group_key": key,
                **serialize_tile(
                    take(group, point_indices[np.argsort(group.ids[point_indices])])
                ),
            }


class IndexLevel(NamedTuple):
    """Spatial index nodes ``(group_key, node, entries)``. Entry ``e`` covers tiles ``t`` with ``t // span == e``."""

    nodes: Lookup
    span: int


def read_index_entries(entries: Sequence[Record]) -> tuple[np.ndarray, Boxes]:
    """Return the entry ids and boxes of one index node, merging boxes that share an entry id."""
    boxes_by_entry = defaultdict(list)
    for entry in sorted(entries, key=lambda entry: (entry["entry"], entry["box"])):
        boxes_by_entry[entry["entry"]].append(Boxes(*unpack(entry["box"])))
    return np.array(list(boxes_by_entry)), concat_blocks(
        [concat_blocks(boxes).enclosed() for boxes in boxes_by_entry.values()]
    )


def build_spatial_index(tiles: Tiles) -> list[IndexLevel]:
    """Build a bounding box hierarchy over the bundles, root level first. Each group has a single root, node 0.

    No node has more entries than the fanout; larger tables get more levels instead.
    """
    fanout = FANOUT.of(tiles.table.rows)
    boxes_df = tiles.table.rows.selectExpr(
        "group_key", f"tile DIV {tiles.span} AS entry", "box"
    )
    if (
        min(tiles.table.count, tiles.partitions * tiles.stride) <= fanout
        and tiles.table.fits_broadcast
    ):
        return [
            IndexLevel(
                Lookup(
                    _group_into_nodes(boxes_df, "bigint(0)"),
                    tiles.table.count,
                    tiles.table.size,
                ),
                tiles.span,
            )
        ]
    levels, span = [], tiles.span
    while True:
        entries_df = map_blocks(
            _group_into_nodes(boxes_df, "entry"), _build_parent_entries, boxes_df.schema
        )
        if (
            min(tiles.table.count, math.ceil(tiles.partitions * tiles.stride / span))
            <= fanout
        ):
            return [
                IndexLevel(measure(_group_into_nodes(entries_df, "bigint(0)")), span),
                *levels,
            ]
        levels.insert(
            0,
            IndexLevel(
                measure(_group_into_nodes(entries_df, f"entry DIV {fanout}")), span
            ),
        )
        boxes_df = levels[0].nodes.rows.selectExpr(
            "group_key", "node AS entry", "explode(entries.box) AS box"
        )
        span *= fanout


def _group_into_nodes(entries_df: DataFrame, node_expr: str) -> DataFrame:
    return aggregate(
        entries_df,
        ["group_key", f"{node_expr} AS node"],
        "collect_list(struct(entry, box)) AS entries",
    )


def _build_parent_entries(nodes: Iterator[Record]) -> Iterator[Record]:
    for node in nodes:
        _, boxes = read_index_entries(node["entries"])
        yield {
            "group_key": node["group_key"],
            "entry": node["node"],
            "box": pack(boxes),
        }
