"""Exact neighbour searches over tiles, implemented as equi-joins and two shuffles.

Each tile's points are batched into *probes*, which are joined against each level of the spatial index to find
candidate bundles. The first shuffle co-locates each bundle with its probes, so a point is shuffled once per bundle
and a tile once per task. The second returns the partial results to their home (source) tile. Intermediate results
are not persisted, and every row holds at most one tile's worth of points.

A bundle already has its own tiles' points, so most searches send it a compact *probe reference* instead of the probe.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import ClassVar, NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.sql import aggregate, array
from airstrata.limits import SLICE_BYTES
from airstrata.operators.blocks import (
    Record,
    concat_blocks,
    map_blocks,
    pack,
    build_schema,
    take,
    unpack,
)
from airstrata.operators.joins import join_lookup, checkpoint_and_measure_subset
from airstrata.operators.proximity import (
    NEAREST,
    score_lower_bound,
    find_best_neighbors,
    bounding_box,
    distances,
    gap,
    pair_distances,
    pairs_within,
    max_box_distance,
    sum_weights_within,
    sum_weights_bidirectional,
)
from airstrata.operators.tiles import (
    Boxes,
    PointCloud,
    IndexLevel,
    Tiles,
    summarize_tile,
    build_spatial_index,
    read_index_entries,
)

SearchResult = tuple[np.ndarray, ...]

ANY_TAG = np.iinfo(np.int64).min
_MESSAGE_COLUMNS = "home bigint, node bigint, goal int, payload binary"
_ROUTING_KEYS = ["group_key", "node"]
_HOME_TILE_MARKER = -1
# Sentinel in Probe.names for a point that represents an aggregate of others. Its results are discarded.
_NO_NEIGHBOR = -1
# Sampling stride used to estimate the probe volume of each bundle.
_SKEW_SAMPLE_STRIDE = 16
# Small slices share tasks once they would add more than this many tasks per tile partition.
_TASKS_PER_PARTITION = 2
# Maximum combined probe size, in bytes, of slices that share a task.
_SHARED_TASK_BYTES = 64 << 20


class Probe(NamedTuple):
    """A batch of query points, each matching only neighbours whose score is at most its ``bound``.

    ``names`` identifies the points in the results and defaults to their indices in the home tile.
    """

    names: np.ndarray
    weight: np.ndarray
    tag: np.ndarray
    bound: np.ndarray
    x: np.ndarray

    @staticmethod
    def of(cloud: PointCloud) -> "Probe":
        """Build a probe from all points of a tile."""
        count = len(cloud.ids)
        return Probe(
            np.arange(count, dtype=np.int32),
            cloud.weight,
            cloud.tag,
            np.full(count, np.inf),
            cloud.x,
        )


class SearchQuery(Protocol):
    """Interface for a neighbour search query.

    A ``mutual`` query also implements ``exchange(probe, cloud)``, which yields results for both sides, so each pair
    of tiles is compared only once. Other queries search their home tile before routing, to tighten their bounds.
    """

    mutual: ClassVar[bool]
    # Whether every point searches its home bundle, and can do so without bounds from other bundles.
    resident: bool
    # Merges two partial results. None if the results cannot be aggregated.
    merge: Callable[[SearchResult, SearchResult], SearchResult] | None

    def ask(self, cloud: PointCloud, top_tag: int) -> Probe:
        """Select a tile's query points, given the maximum tag of their group."""

    def route(
        self, probe: Probe, boxes: Boxes, own: np.ndarray
    ) -> Iterator[tuple[int | None, Probe | SearchResult]]:
        """Yield ``(box, probe)`` for points to forward, or ``(None, result)`` where the box summaries suffice.

        ``own`` is a mask selecting the box that contains the probe's home tile.
        """

    def visit(self, probe: Probe, cloud: PointCloud) -> Iterator[SearchResult]:
        """Search one tile and yield the partial results."""


@dataclass(frozen=True)
class RadiusPairsQuery:
    """Find all pairs of points strictly closer than ``cutoff``. Results are ``(id, neighbor_id, distance)``."""

    cutoff: float

    mutual: ClassVar[bool] = True
    resident: ClassVar[bool] = True
    merge: ClassVar[None] = None

    def ask(self, cloud: PointCloud, top_tag: int) -> Probe:
        return Probe.of(cloud)._replace(names=cloud.ids)

    def route(
        self, probe: Probe, boxes: Boxes, own: np.ndarray
    ) -> Iterator[tuple[int, Probe]]:
        return _route_within_cutoff(probe, boxes, self.cutoff)

    def visit(self, probe: Probe, cloud: PointCloud) -> Iterator[SearchResult]:
        for i, j in pairs_within(probe.x, cloud.x, self.cutoff):
            yield probe.names[i], cloud.ids[j], pair_distances(probe.x, cloud.x, i, j)

    def exchange(
        self, probe: Probe, cloud: PointCloud
    ) -> Iterator[tuple[SearchResult, SearchResult]]:
        return (
            ((ids, neighbor_ids, dists), (neighbor_ids, ids, dists))
            for ids, neighbor_ids, dists in self.visit(probe, cloud)
        )


@dataclass(frozen=True)
class RadiusCountQuery:
    """Sum, for each point, the weights of the other points strictly closer than ``cutoff``.

    The optional predicate ``counts(own_tag, tags)`` selects which neighbours are counted; by default all are. Pairs
    excluded in both directions are not compared, and a box entirely within the cutoff is counted from its summary.
    """

    cutoff: float
    counts: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None

    mutual: ClassVar[bool] = True
    resident: ClassVar[bool] = True

    def ask(self, cloud: PointCloud, top_tag: int) -> Probe:
        return Probe.of(cloud)

    def route(
        self, probe: Probe, boxes: Boxes, own: np.ndarray
    ) -> Iterator[tuple[int | None, Probe | SearchResult]]:
        for box, candidates in _route_within_cutoff(probe, boxes, self.cutoff):
            if boxes.least_tag[box] == boxes.tag[box] and not own[box]:
                tag = np.full_like(candidates.tag, boxes.tag[box])
                counts_for_probe, counts_for_box = self._counted(
                    candidates.tag, tag
                ), self._counted(tag, candidates.tag)
                covers_box = (
                    max_box_distance(
                        candidates.x,
                        candidates.x,
                        boxes.low[:, [box]],
                        boxes.high[:, [box]],
                    )
                    < self.cutoff
                )
                yield None, (
                    candidates.names[covers_box & counts_for_probe],
                    np.full((covers_box & counts_for_probe).sum(), boxes.weight[box]),
                )
                resolved, unresolved = (
                    take(candidates, np.flatnonzero(mask))
                    for mask in (
                        covers_box & counts_for_box,
                        ~covers_box & (counts_for_probe | counts_for_box),
                    )
                )
                candidates = concat_blocks(
                    [unresolved, _aggregate_probe_by_tag(resolved)]
                )
            yield box, candidates

    def visit(self, probe: Probe, cloud: PointCloud) -> Iterator[SearchResult]:
        if self.counts is None:
            yield probe.names, sum_weights_within(
                probe.x, cloud.x, cloud.weight, self.cutoff
            )
        else:
            yield from (probe_result for probe_result, _ in self.exchange(probe, cloud))

    def exchange(
        self, probe: Probe, cloud: PointCloud
    ) -> Iterator[tuple[SearchResult, SearchResult]]:
        probe_totals = np.zeros_like(probe.weight)
        cloud_totals = np.zeros_like(cloud.weight)
        for tag in np.unique(probe.tag):
            probe_idx = np.flatnonzero(probe.tag == tag)
            tags = np.full_like(cloud.tag, tag)
            counts_for_probe = self._counted(tags, cloud.tag)
            counts_for_cloud = self._counted(cloud.tag, tags)
            cloud_idx = np.flatnonzero(counts_for_probe | counts_for_cloud)
            a = take(probe, probe_idx)
            b = take(cloud, cloud_idx)
            probe_totals[probe_idx], cloud_sums = sum_weights_bidirectional(
                a.x, b.x, a.weight, b.weight * counts_for_probe[cloud_idx], self.cutoff
            )
            cloud_totals[cloud_idx] += cloud_sums * counts_for_cloud[cloud_idx]
        yield (probe.names, probe_totals), (
            np.flatnonzero(cloud_totals),
            cloud_totals[cloud_totals > 0],
        )

    def merge(self, first: SearchResult, second: SearchResult) -> SearchResult:
        indices, partial_counts = map(np.concatenate, zip(first, second))
        total = np.zeros(indices.max() + 2, dtype=np.int64)
        np.add.at(total, indices, partial_counts)
        nonzero_idx = np.flatnonzero(total[:_NO_NEIGHBOR])
        return nonzero_idx.astype(np.int32), total[nonzero_idx]

    def combine(self, cloud: PointCloud, results: Iterable[SearchResult]) -> np.ndarray:
        """Return the neighbour count of every point in the home tile, excluding the point itself."""
        total = np.zeros(len(cloud.ids) + 1, dtype=np.int64)
        for indices, partial_counts in results:
            total[indices] += partial_counts
        return total[:_NO_NEIGHBOR] - self._counted(cloud.tag, cloud.tag)

    def _counted(self, own_tag: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return (
            np.ones(len(tag), dtype=bool)
            if self.counts is None
            else self.counts(own_tag, tag)
        )


def _aggregate_probe_by_tag(probe: Probe) -> Probe:
    """Return one representative point per tag, weighted by that tag's total weight."""
    _, first_idx, tag_idx = np.unique(probe.tag, return_index=True, return_inverse=True)
    weight = np.bincount(tag_idx, probe.weight).astype(np.int64)
    return take(probe, first_idx)._replace(
        names=np.full(len(first_idx), _NO_NEIGHBOR, dtype=np.int32), weight=weight
    )


def _route_within_cutoff(
    probe: Probe, boxes: Boxes, cutoff: float
) -> Iterator[tuple[int, Probe]]:
    for box in np.flatnonzero(
        gap(*bounding_box(probe.x), boxes.low, boxes.high) < cutoff
    ):
        within_cutoff = (
            gap(probe.x, probe.x, boxes.low[:, [box]], boxes.high[:, [box]]) < cutoff
        )
        yield box, take(probe, np.flatnonzero(within_cutoff))


def below_top(cloud: PointCloud, top_tag: int) -> Probe:
    """Build a probe that matches each point below the maximum tag against points with a greater tag."""
    return take(Probe.of(cloud), np.flatnonzero(cloud.tag < top_tag))


def all_points(cloud: PointCloud, top_tag: int) -> Probe:
    """Build a probe that matches every point against all points, regardless of tag."""
    return Probe.of(cloud)._replace(tag=np.full(len(cloud.ids), ANY_TAG))


def at_top(cloud: PointCloud, top_tag: int) -> Probe:
    """Build a probe that matches the points with the maximum tag against all points."""
    return take(all_points(cloud, top_tag), np.flatnonzero(cloud.tag == top_tag))


@dataclass(frozen=True)
class BestNeighborQuery:
    """Find the nearest or farthest neighbour, depending on ``sign``, breaking ties by lowest id.

    ``ask`` selects the query points and the tag that a neighbour must exceed. The search uses
    branch and bound: every data point encountered tightens the probe's bound in place, and a box
    is pruned unless it could contain a point that satisfies the bound.

    With a ``tolerance`` above 1, a nearest neighbour at distance ``exact_within`` or more may be replaced
    by one up to ``tolerance`` times as far, which prunes most distant tiles.
    """

    sign: int
    ask: Callable[[PointCloud, int], Probe]
    tolerance: float = 1.0
    exact_within: float = 0.0

    mutual: ClassVar[bool] = False

    @property
    def resident(self) -> bool:
        return self.sign == NEAREST and self.tolerance == 1

    def route(
        self, probe: Probe, boxes: Boxes, own: np.ndarray
    ) -> Iterator[tuple[int, Probe]]:
        box_lower_bounds = score_lower_bound(
            self.sign, *bounding_box(probe.x), boxes.low, boxes.high
        )
        candidates = []
        for box in np.argsort(box_lower_bounds):
            active_idx = np.flatnonzero(
                (box_lower_bounds[box] <= probe.bound) & (probe.tag < boxes.tag[box])
            )
            if active_idx.size:
                x = probe.x.take(active_idx, axis=1)
                upper_bound = self.sign * distances(x, boxes.mark[:, [box]])
                probe.bound[active_idx] = np.minimum(
                    probe.bound[active_idx], upper_bound
                )
                lower_bound = score_lower_bound(
                    self.sign, x, x, boxes.low[:, [box]], boxes.high[:, [box]]
                )
                lower_bound[lower_bound >= self.exact_within] *= self.tolerance
                candidates.append(
                    (box, active_idx, np.minimum(lower_bound, upper_bound))
                )
        return (
            (box, take(probe, active_idx[min_score <= probe.bound[active_idx]]))
            for box, active_idx, min_score in candidates
        )

    def visit(self, probe: Probe, cloud: PointCloud) -> Iterator[SearchResult]:
        neighbor_idx = self.choose(probe, cloud)
        matched = neighbor_idx >= 0
        yield probe.names[matched], cloud.ids[neighbor_idx[matched]], probe.bound[
            matched
        ]

    def choose(self, probe: Probe, cloud: PointCloud) -> np.ndarray:
        """Return the index of each point's best neighbour in a tile, or -1. Updates ``probe.bound`` to its score."""
        neighbor_idx, score = find_best_neighbors(
            probe.x, cloud.x, self.sign, probe.tag, cloud.tag, probe.bound
        )
        probe.bound[:] = score
        return neighbor_idx

    def recall(
        self, probe: Probe, cloud: PointCloud, neighbor_idx: np.ndarray
    ) -> SearchResult:
        """Restore the bounds in place and rebuild the result of ``visit`` from precomputed neighbour indices."""
        matched_idx = np.flatnonzero(neighbor_idx >= 0)
        probe.bound[matched_idx] = self.sign * pair_distances(
            probe.x, cloud.x, matched_idx, neighbor_idx[matched_idx]
        )
        return (
            probe.names[matched_idx],
            cloud.ids[neighbor_idx[matched_idx]],
            probe.bound[matched_idx],
        )

    def merge(self, first: SearchResult, second: SearchResult) -> SearchResult:
        indices, neighbor_ids, score = map(np.concatenate, zip(first, second))
        order = np.lexsort((neighbor_ids, score, indices))
        best = order[np.diff(indices[order], prepend=-1) > 0]
        return indices[best], neighbor_ids[best], score[best]

    def combine(
        self, cloud: PointCloud, results: Iterable[SearchResult]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best neighbour's id and distance for every point in the home tile, masked where unmatched."""
        neighbor_ids = np.zeros_like(cloud.ids)
        score = np.full(len(cloud.ids), np.nan)
        for idx, new_ids, new_score in results:
            is_better = ~(
                (score[idx] < new_score)
                | ((score[idx] == new_score) & (neighbor_ids[idx] < new_ids))
            )
            neighbor_ids[idx[is_better]], score[idx[is_better]] = (
                new_ids[is_better],
                new_score[is_better],
            )
        return np.ma.array(neighbor_ids, mask=np.isnan(score)), np.ma.array(
            np.abs(score), mask=np.isnan(score)
        )


def search(tiles: Tiles, goals: Sequence[SearchQuery]) -> DataFrame:
    """Return the partial results ``(group_key, home, goal, payload)`` of each query in ``goals`` for all points."""
    colocated_df = _colocate_tiles_and_probes(tiles, goals)
    return map_blocks(
        colocated_df,
        partial(_process_bundles, goals),
        build_schema(colocated_df, ["group_key"], _MESSAGE_COLUMNS),
    ).drop("node")


def search_pairs(tiles: Tiles, goal: RadiusPairsQuery) -> DataFrame:
    """Return ``(group_key, id, neighbor_id, distance)`` rows, emitted directly by the Python worker that finds them."""

    def emit_pairs(records: Iterator[Record]) -> Iterator[Record]:
        for message in _process_bundles([goal], records):
            yield message | dict(
                zip(("id", "neighbor_id", "distance"), unpack(message["payload"]))
            )

    colocated_df = _colocate_tiles_and_probes(tiles, [goal])
    return map_blocks(
        colocated_df,
        emit_pairs,
        build_schema(
            colocated_df,
            ["group_key"],
            "id bigint, neighbor_id bigint, distance double",
        ),
    )


def _colocate_tiles_and_probes(tiles: Tiles, goals: Sequence[SearchQuery]) -> DataFrame:
    """Repartition and sort so that each bundle's tiles precede its probes in the same partition."""
    levels = build_spatial_index(tiles)
    columns = ["group_key", "home", "node", "goal", "payload"]
    clouds_df = tiles.table.rows.selectExpr(
        "group_key", "tile", f"tile DIV {tiles.span}", str(_HOME_TILE_MARKER), "cloud"
    )
    home_bundle = f"home DIV {tiles.span}"
    is_resident = f"{array(goal.resident for goal in goals)}[goal]"
    routed_df = _route_probes(tiles, levels, goals).where(
        f"NOT ({is_resident} AND node <=> {home_bundle})"
    )
    rows = clouds_df.toDF(*columns).unionByName(
        routed_df.withColumn("node", F.expr(f"coalesce(node, {home_bundle})"))
    )
    sliced_df, extra_tasks = _split_skewed_bundles(rows, tiles, levels, goals)
    base_task_expr = tiles.task_of(f"if(node < 0, home, node * {tiles.span})")
    extra_task_expr = f"{tiles.tasks} + pmod(slice, {max(extra_tasks, 1)})"
    colocated_df = sliced_df.repartitionById(
        tiles.tasks + extra_tasks,
        F.expr(f"int(if(slice = 0, {base_task_expr}, {extra_task_expr}))"),
    )
    return colocated_df.sortWithinPartitions(
        "node", "slice", "group_key", "goal", "home"
    )


def run_search(
    tiles: Tiles,
    goals: Sequence[RadiusCountQuery | BestNeighborQuery],
    finalize: Callable[[PointCloud, list], Iterable[Record]],
    columns: str,
    all_vectors: bool = True,
) -> DataFrame:
    """Run the search and call ``finalize`` with each tile and the combined result of every query.

    The output has ``group_key`` and the DDL ``columns``, which may include ``tile``. If ``all_vectors`` is false,
    ``finalize`` receives NaN coordinates for points of weight 1, which reduces the compressed shuffle size.
    """
    clouds_df = tiles.table.rows.selectExpr(
        "group_key", "tile AS home", f"{_HOME_TILE_MARKER} AS goal", "cloud AS payload"
    )
    if not all_vectors:
        clouds_df = map_blocks(clouds_df, _mask_singleton_vectors, clouds_df.schema)
    messages_df = clouds_df.unionByName(search(tiles, goals))
    partitioned_df = messages_df.repartitionById(
        tiles.tasks, F.expr(tiles.task_of("home"))
    )

    def combine_results(messages: Iterator[Record]) -> Iterator[Record]:
        for (home, key), tile_messages in groupby(
            messages, lambda message: (message["home"], message["group_key"])
        ):
            cloud = PointCloud(*unpack(next(tile_messages)["payload"]))
            results = [goal.combine(cloud, []) for goal in goals]
            for goal_idx, replies in groupby(
                tile_messages, lambda message: message["goal"]
            ):
                results[goal_idx] = goals[goal_idx].combine(
                    cloud, (unpack(reply["payload"]) for reply in replies)
                )
            yield from (
                {"group_key": key, "tile": home, **record}
                for record in finalize(cloud, results)
            )

    sorted_df = partitioned_df.sortWithinPartitions("home", "group_key", "goal")
    return map_blocks(
        sorted_df, combine_results, build_schema(clouds_df, ["group_key"], columns)
    )


def _mask_singleton_vectors(tiles: Iterator[Record]) -> Iterator[Record]:
    for tile in tiles:
        cloud = PointCloud(*unpack(tile["payload"]))
        yield {
            **tile,
            "payload": pack(
                cloud._replace(x=np.where(cloud.weight > 1, cloud.x, np.nan))
            ),
        }


def _route_probes(
    tiles: Tiles,
    levels: Sequence[IndexLevel],
    goals: Sequence[SearchQuery],
    every: int = 1,
) -> DataFrame:
    """Return probes for points sampled with stride ``every``, with their target bundle as ``node``.

    The few results produced during routing get a negative ``node``, which matches no index node. Probe references
    for resident queries have a null ``node``. The probes they replace are still included, for load estimation.
    """
    root_level, *lower_levels = levels
    homes_df = tiles.table.rows.selectExpr("group_key", "tile AS home", "cloud")
    schema = build_schema(homes_df, ["group_key"], _MESSAGE_COLUMNS)
    roots = root_level.nodes.select("group_key", "entries")
    messages_df = map_blocks(
        join_lookup(homes_df, roots, ["group_key"]),
        partial(_emit_initial_probes, goals, root_level.span, every),
        schema,
    )
    for level in lower_levels:
        messages_df = map_blocks(
            join_lookup(messages_df, level.nodes, _ROUTING_KEYS, "left"),
            partial(_descend_index_level, goals, level.span),
            schema,
        )
    return messages_df


def _split_skewed_bundles(
    rows: DataFrame,
    tiles: Tiles,
    levels: Sequence[IndexLevel],
    goals: Sequence[SearchQuery],
) -> tuple[DataFrame, int]:
    """Salt the probes of skewed bundles into slices, replicating the bundle's tiles to each slice.

    Returns the sliced rows and the number of extra tasks. ``slice`` 0 stays in the bundle's task. The others are
    numbered from 1 across all bundles, so that they can be assigned to the extra tasks round-robin.
    """
    max_slice_bytes = SLICE_BYTES.of(rows)
    # In the worst case, a bundle receives every point once per query.
    if tiles.table.size * len(goals) <= max_slice_bytes:
        return rows.selectExpr("*", "0 AS slice"), 0
    sample_df = _route_probes(tiles, levels, goals, _SKEW_SAMPLE_STRIDE).where(
        "node >= 0"
    )
    lane_expr = f"{tiles.lane} AS lane"
    load_expr = f"sum(length(payload)) * {_SKEW_SAMPLE_STRIDE}"
    slice_counts_df = aggregate(
        sample_df.selectExpr("*", lane_expr),
        ["node", "lane"],
        f"ceil({load_expr} / {max_slice_bytes}) AS slices",
    )
    offset_expr = "sum(slices - 1) OVER (ORDER BY node, lane) - (slices - 1) AS earlier"
    offsets_df = slice_counts_df.where("slices > 1").selectExpr("*", offset_expr)
    _, skewed_bundles, metrics = checkpoint_and_measure_subset(
        offsets_df, "true", added="coalesce(sum(slices - 1), 0)"
    )
    salts_expr = f"if(goal = {_HOME_TILE_MARKER}, sequence(0L, slices - 1), array((pmod(xxhash64(home), slices) + goal) % slices))"
    joined_df = join_lookup(
        rows.selectExpr("*", lane_expr), skewed_bundles, ["node", "lane"], "left"
    ).fillna(1, ["slices"])
    salted_df = joined_df.selectExpr("*", f"explode({salts_expr}) AS nth")
    min_extra_tasks = math.ceil(
        metrics["added"] / max(1, _SHARED_TASK_BYTES // max_slice_bytes)
    )
    extra_tasks = max(
        min_extra_tasks, min(metrics["added"], _TASKS_PER_PARTITION * tiles.tasks)
    )
    return (
        salted_df.selectExpr(*rows.columns, "if(nth = 0, 0, earlier + nth) AS slice"),
        extra_tasks,
    )


def _build_replies(
    message: Record, results: Iterable[SearchResult]
) -> Iterator[Record]:
    return (
        {**message, "node": -1 - message["home"], "payload": pack(result)}
        for result in results
        if result[0].size
    )


def _route_to_boxes(
    goal: SearchQuery, probe: Probe, own: int, numbers: np.ndarray, boxes: Boxes
) -> Iterator[tuple[int | None, Probe | SearchResult]]:
    """Apply ``goal.route`` to boxes with ids ``numbers``. ``own`` is the id of the box containing the home tile."""
    if goal.mutual and own in numbers:
        # Route each pair of siblings in one direction only. Choosing by parity gives each about half of the probes.
        target_idx = np.flatnonzero((numbers >= own) == ((numbers - own) % 2 == 0))
        numbers = numbers[target_idx]
        boxes = take(boxes, target_idx)
    for box, payload in goal.route(probe, boxes, numbers == own):
        if payload[0].size:
            yield None if box is None else int(numbers[box]), payload


def _forward_probe(
    message: Record, goal: SearchQuery, probe: Probe, span: int
) -> Iterator[Record]:
    """Route a probe's points to the entries of the index node joined to its message."""
    for node, payload in _route_to_boxes(
        goal, probe, message["home"] // span, *message["entries"]
    ):
        yield from (
            _build_replies(message, [payload])
            if node is None
            else [{**message, "node": node, "payload": pack(payload)}]
        )


def _emit_initial_probes(
    goals: Sequence[SearchQuery], span: int, every: int, homes: Iterator[Record]
) -> Iterator[Record]:
    for home in homes:
        cloud = PointCloud(*unpack(home["cloud"]))
        entries = read_index_entries(home["entries"])
        cloud = take(cloud, np.arange(0, len(cloud.ids), every))
        top_tag = int(entries[1].tag.max())
        for goal_idx, goal in enumerate(goals):
            message = {**home, "goal": goal_idx, "entries": entries}
            probe = goal.ask(cloud, top_tag)
            if not probe.names.size:
                continue
            if goal.resident:
                probe_ref = top_tag, None if goal.mutual else goal.choose(probe, cloud)
                yield {**message, "node": None, "payload": pack(probe_ref)}
            else:
                yield from _build_replies(message, goal.visit(probe, cloud))
            yield from _forward_probe(message, goal, probe, span)


def _descend_index_level(
    goals: Sequence[SearchQuery], span: int, messages: Iterator[Record]
) -> Iterator[Record]:
    for message in messages:
        if message["entries"] is None:
            yield message
        else:
            message["entries"] = read_index_entries(message["entries"])
            yield from _forward_probe(
                message,
                goals[message["goal"]],
                Probe(*unpack(message["payload"])),
                span,
            )


def _search_bundle(
    goal: SearchQuery,
    probe: Probe,
    home: int,
    clouds: dict[int, PointCloud],
    boxes: Boxes,
) -> Iterator[tuple[int, SearchResult]]:
    """Search a bundle with a probe and yield ``(destination tile, result)`` pairs."""
    for tile, payload in _route_to_boxes(
        goal, probe, home, np.array(list(clouds)), boxes
    ):
        if tile is None:
            yield home, payload
        elif goal.mutual and tile != home:
            for result_pair in goal.exchange(payload, clouds[tile]):
                yield from zip((home, tile), result_pair)
        elif goal.mutual or tile != home:
            yield from ((home, result) for result in goal.visit(payload, clouds[tile]))


def _handle_probe_message(
    goal: SearchQuery, message: Record, clouds: dict[int, PointCloud], boxes: Boxes
) -> Iterator[tuple[int, SearchResult]]:
    """Deserialize a message's probe, or rebuild it from a probe reference, and run ``_search_bundle``."""
    home = message["home"]
    payload = unpack(message["payload"])
    if goal.resident and home in clouds:
        top_tag, neighbor_idx = payload
        probe = goal.ask(clouds[home], top_tag)
        home_results = (
            []
            if goal.mutual
            else [(home, goal.recall(probe, clouds[home], neighbor_idx))]
        )
    else:
        probe, home_results = Probe(*payload), []
    yield from _search_bundle(goal, probe, home, clouds, boxes)
    # The home tile's result is the largest, so yield it last to merge it only once.
    yield from home_results


def _process_bundles(
    goals: Sequence[SearchQuery], records: Iterator[Record]
) -> Iterator[Record]:
    """Search each bundle with its probes, merging results by destination tile. Tiles must precede their probes."""
    clouds, boxes = {}, None
    for (node, *_, goal_idx), group in groupby(
        records, itemgetter("node", "slice", "group_key", "goal")
    ):
        if node < 0:
            yield from group
        elif goal_idx == _HOME_TILE_MARKER:
            clouds = {
                tile["home"]: PointCloud(*unpack(tile["payload"])) for tile in group
            }
            boxes = concat_blocks([summarize_tile(cloud) for cloud in clouds.values()])
        else:
            goal, pending_results = goals[goal_idx], {}
            for message in group:
                for tile, result in _handle_probe_message(goal, message, clouds, boxes):
                    if goal.merge is None:
                        yield from _build_replies({**message, "home": tile}, [result])
                    elif result[0].size:
                        pending_results[tile] = (
                            goal.merge(pending_results[tile], result)
                            if tile in pending_results
                            else result
                        )
                if message["home"] in pending_results and not (
                    goal.mutual and message["home"] in clouds
                ):
                    yield from _build_replies(
                        message, [pending_results.pop(message["home"])]
                    )
            for tile, result in pending_results.items():
                yield from _build_replies({**message, "home": tile}, [result])
