"""Exact Euclidean neighbour queries on tables of points.

Points with identical vectors are deduplicated into one weighted *unique point* before the search, so
a million duplicate readings from a stuck sensor cost the same as a single point.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate
from airstrata.limits import TASK_ROWS
from airstrata.operators.blocks import Record
from airstrata.operators.joins import (
    join_lookup,
    null_safe_join,
    measure,
    checkpoint_and_measure_subset,
)
from airstrata.operators.proximity import FARTHEST, NEAREST
from airstrata.operators.search import (
    RadiusCountQuery,
    RadiusPairsQuery,
    BestNeighborQuery,
    all_points,
    below_top,
    run_search,
    search_pairs,
)
from airstrata.operators.tiles import PointCloud, Tiles, make_tiles

UNIQUE_POINT_COLUMNS = "id bigint, weight bigint, tag bigint, features array<double>"


def validate_cutoff(cutoff: float) -> float:
    """Check that ``cutoff`` is positive and finite, and return it as a float."""
    if not 0 < cutoff < float("inf"):
        raise ValueError(f"a cutoff must be a positive number, not {cutoff}")
    return float(cutoff)


def tile_unique_points(points: DataFrame, keys: Sequence[str]) -> Tiles:
    """Deduplicate each group on ``(tag, features)``, keeping the lowest id, and tile the result."""
    return make_tiles(
        aggregate(
            points, [*keys, "tag", "features"], "min(id) AS id", "count(1) AS weight"
        ),
        keys,
    )


def select_tagged_points(
    points: DataFrame, keys: Sequence[str], tag: str = "0"
) -> DataFrame:
    """Select the columns required for a search, deriving ``tag`` from a SQL expression."""
    return points.selectExpr(*keys, "id", f"bigint({tag}) AS tag", "features")


def to_unique_point_record(cloud: PointCloud) -> Record:
    """Convert a tile's points to a record matching ``UNIQUE_POINT_COLUMNS``."""
    return {
        "id": cloud.ids,
        "weight": cloud.weight,
        "tag": cloud.tag,
        "features": cloud.x,
    }


def clear_singleton_vectors(unique_points: DataFrame) -> DataFrame:
    """Set ``features`` to null for points without duplicates, as ``expand_to_duplicates`` does not need them."""
    return unique_points.selectExpr(
        "* EXCEPT (features)", "if(weight > 1, features, NULL) AS features"
    )


def expand_to_duplicates(
    unique_points: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Expand results per unique point to all original points. Only points with duplicates are joined."""
    checkpointed_df, duplicated, stats = checkpoint_and_measure_subset(
        clear_singleton_vectors(unique_points), "weight > 1", heaviest="max(weight)"
    )
    unique_results = checkpointed_df.drop("weight", "features")
    if not duplicated.count:
        return unique_results
    lookup = duplicated.select("id AS first_id", "* EXCEPT (id)")
    vectors = points.selectExpr(*keys, "id", "features")
    join_keys = [*keys, "features"]
    if lookup.fits_broadcast or stats["heaviest"] > TASK_ROWS.of(points):
        duplicates = join_lookup(vectors, lookup, join_keys)
    else:
        # The weights rule out hot keys. Sorting by a hash first avoids most vector comparisons in the merge join.
        hashed_dfs = (
            df.selectExpr("*", "xxhash64(features) AS _hash")
            for df in (vectors, lookup.rows.hint("merge"))
        )
        duplicates = null_safe_join(*hashed_dfs, ["_hash", *join_keys])
    return unique_results.union(
        duplicates.where("id != first_id").selectExpr(*unique_results.columns)
    )


def radius_join(
    points: DataFrame, cutoff: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(keys, id, neighbor_id, distance)`` for each ordered pair of points strictly closer than ``cutoff``."""
    query = RadiusPairsQuery(validate_cutoff(cutoff))
    tiles = make_tiles(
        select_tagged_points(points, keys).selectExpr("*", "bigint(1) AS weight"), keys
    )
    return tiles.with_keys(search_pairs(tiles, query)).where("id != neighbor_id")


def count_neighbors(
    points: DataFrame,
    cutoff: float,
    keys: Sequence[str] = (),
    *,
    tag: str = "0",
    counts: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Count the other points strictly closer than ``cutoff`` to each point, returning ``(keys, id, neighbors)``.

    Pairs are never materialized. To filter the neighbours counted, pass an integer SQL expression ``tag``
    and a NumPy predicate ``counts`` on the point's tag and the neighbour's, such as ``np.not_equal``.
    """
    query = RadiusCountQuery(validate_cutoff(cutoff), counts)
    points = select_tagged_points(points, keys, tag)
    tiles = tile_unique_points(points, keys)

    def to_records(cloud: PointCloud, results: list) -> Iterator[Record]:
        yield {**to_unique_point_record(cloud), "neighbors": results[0]}

    unique_points = tiles.with_keys(
        run_search(
            tiles,
            [query],
            to_records,
            f"{UNIQUE_POINT_COLUMNS}, neighbors bigint",
            all_vectors=False,
        )
    )
    return expand_to_duplicates(unique_points, points, [*keys, "tag"]).drop("tag")


def search_unique_point_neighbors(tiles: Tiles, query: BestNeighborQuery) -> DataFrame:
    """Run ``query`` per unique point. Return the keys, ``UNIQUE_POINT_COLUMNS``, ``partner_id`` and ``distance``."""

    def to_records(cloud: PointCloud, results: list) -> Iterator[Record]:
        neighbor_id, distance = results[0]
        yield {
            **to_unique_point_record(cloud),
            "partner_id": neighbor_id,
            "distance": distance,
        }

    return tiles.with_keys(
        run_search(
            tiles,
            [query],
            to_records,
            f"{UNIQUE_POINT_COLUMNS}, partner_id bigint, distance double",
        )
    )


def _search_neighbors(
    points: DataFrame, keys: Sequence[str], query: BestNeighborQuery
) -> DataFrame:
    return expand_to_duplicates(
        search_unique_point_neighbors(tile_unique_points(points, keys), query),
        points,
        [*keys, "tag"],
    )


def nearest_neighbors(
    points: DataFrame, targets: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Find each point's nearest target at any distance, returning ``(keys, id, nearest_id, distance)``.

    Ties go to the lowest id. ``nearest_id`` and ``distance`` are null in groups without targets.
    """
    combined_df = select_tagged_points(points, keys, "0").union(
        select_tagged_points(targets, keys, "1")
    )
    neighbors = _search_neighbors(
        combined_df, keys, BestNeighborQuery(NEAREST, below_top)
    )
    return neighbors.where("tag = 0").selectExpr(
        *keys, "id", "partner_id AS nearest_id", "distance"
    )


def farthest_neighbors(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Find each point's farthest neighbour, returning ``(keys, id, farthest_id, distance)``.

    Ties go to the lowest id. A single-point group gets a null ``farthest_id`` and distance 0.
    """
    neighbors = _search_neighbors(
        select_tagged_points(points, keys),
        keys,
        BestNeighborQuery(FARTHEST, all_points),
    )
    # If all points in a group are identical, the lowest id matches itself and must fall back to the second lowest.
    fallback_ids = aggregate(
        neighbors.where("distance = 0 AND id != partner_id"),
        [*keys, "tag"],
        "min(id) AS second_id",
    )
    return join_lookup(
        neighbors, measure(fallback_ids), [*keys, "tag"], "left"
    ).selectExpr(
        *keys,
        "id",
        "if(partner_id = id, second_id, partner_id) AS farthest_id",
        "distance",
    )
