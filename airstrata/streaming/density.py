"""Incremental local density updates for a stream of survey points."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstrata.defaults import CUTOFF
from airstrata.functions.numbers import bin_index
from airstrata.functions.sql import double, unpack_vector, unpivot
from airstrata.limits import COLLECTED_ROWS
from airstrata.operators.joins import join_lookup, measure
from airstrata.operators.neighbors import count_neighbors
from airstrata.sources.vectors import SURVEY_POINTS
from airstrata.storage.checkpoints import checkpoint
from airstrata.storage.folders import Location
from airstrata.storage.tables import KeyedTable
from airstrata.streaming.feeds import for_each_batch

# The first two features are the point's map coordinates.
_MAP_AXES = ("east", "north")
# Grid cells are slightly wider than twice the cutoff, so a neighbourhood overlaps at most four cells.
_CELL_WIDTH_IN_CUTOFFS = 2.125
# The density table is partitioned by region, each covering 128 by 128 grid cells.
_REGION_EXPR = "concat_ws('_', 'r', shiftright(east_square, 7), shiftright(north_square, 7)) AS region"


def open_density_table(folder: Location) -> KeyedTable:
    """Return the output table of ``keep_local_density``. Density never decreases, so it is the version column."""
    schema = "id bigint, features array<double>, east double, north double, region string, rho bigint"
    return KeyedTable(
        folder / "densities",
        schema,
        keys=["id"],
        version=["rho"],
        partition_by=["region"],
    )


def keep_local_density(
    feed: DataFrame,
    folder: Location,
    *,
    cutoff: float = CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each point's count of other points strictly within ``cutoff``, across all batches.

    Each batch reads only the affected region partitions and is compared only with stored points in neighbouring
    grid cells. Only pairs that include a new point are counted, and only changed densities are upserted.
    """
    table = open_density_table(folder.claim(cutoff=cutoff))

    def upsert_densities(batch_id: int, batch_df: DataFrame) -> None:
        if batch_id < table.next_batch():
            return
        new = measure(
            _add_map_coordinates(
                SURVEY_POINTS.to_points(batch_df).select("id", "features"), cutoff
            )
        )
        if not new.count:
            return
        # Map coordinates are derived from the features, so drop them here and recompute them before writing.
        existing = table.winners(
            _filter_to_neighboring_cells(new.rows, table.versions(), cutoff).select(
                "id", "features", "rho"
            )
        )
        combined = checkpoint(
            existing.unionByName(
                new.rows.select("id", "features"), allowMissingColumns=True
            )
        )
        increments = count_neighbors(
            combined, cutoff, tag="rho IS NULL", counts=np.logical_or
        )
        updates = _add_map_coordinates(
            combined.join(increments, "id").where("rho IS NULL OR neighbors > 0"),
            cutoff,
        )
        table.upsert(
            batch_id,
            updates.selectExpr(
                *new.rows.columns, "coalesce(rho, 0) + neighbors AS rho"
            ),
        )

    return for_each_batch(feed, folder, upsert_densities, interval)


def _add_map_coordinates(points: DataFrame, cutoff: float) -> DataFrame:
    """Add each point's map coordinates and ``region``."""
    with_coords = points.selectExpr("*", *unpack_vector("features", _MAP_AXES))
    return with_coords.selectExpr("*", *_grid_cell_exprs(cutoff)).selectExpr(
        *with_coords.columns, _REGION_EXPR
    )


def _grid_cell_exprs(cutoff: float, offsets: tuple[float, float] = (0, 0)) -> list[str]:
    return [
        f"{bin_index(f'({axis} + {double(offset)})', _CELL_WIDTH_IN_CUTOFFS * cutoff)} AS {axis}_square"
        for axis, offset in zip(_MAP_AXES, offsets)
    ]


def _filter_to_neighboring_cells(
    new_df: DataFrame, stored_df: DataFrame, cutoff: float
) -> DataFrame:
    """Filter stored rows to the grid cells that overlap the neighbourhood of any new point."""
    corners_expr = unpivot(
        _grid_cell_exprs(cutoff, offsets)
        for offsets in product((-cutoff, cutoff), repeat=2)
    )
    cells = measure(new_df.selectExpr(corners_expr).distinct())
    max_rows = COLLECTED_ROWS.of(new_df)
    regions = [
        region
        for (region,) in cells.rows.selectExpr(_REGION_EXPR)
        .distinct()
        .limit(max_rows + 1)
        .collect()
    ]
    candidates = (
        stored_df.where(stored_df["region"].isin(regions))
        if len(regions) <= max_rows
        else stored_df
    )
    join_keys = cells.rows.columns
    return join_lookup(
        candidates.selectExpr("*", *_grid_cell_exprs(cutoff)),
        cells,
        join_keys,
        "left_semi",
    ).drop(*join_keys)
