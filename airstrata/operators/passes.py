"""Exact k-means on a large table with far fewer scans than iterations.

Between two iterations most points cannot change cluster, because they are much closer to their own
centre than to any other. A pass pre-aggregates these *settled* points and keeps only a bounded number
of *border* points. One task per run then iterates on the border alone, until some centre has drifted
so far that the triangle inequality no longer guarantees the labels of the settled points.

The larger the table, the narrower a border of bounded size, and the fewer iterations it stays valid for.
For a very large table, a fixed fraction of the points is therefore first persisted across the executors as
a *cached border*. Passes read from this cache while it remains valid, so the number of full scans does not
depend on the border size limit.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata.functions.metrics import Metric
from airstrata.functions.sql import aggregate, array
from airstrata.limits import BORDER_POINTS, FANOUT, task_count
from airstrata.operators.blocks import (
    Record,
    concat_blocks,
    map_blocks,
    pack,
    take,
    unpack,
)
from airstrata.operators.lloyd import (
    Block,
    KMeansRun,
    Tally,
    nearest_centers,
    compute_cluster_totals,
)

# Floating-point tolerances applied to the margin between two distances.
_RELATIVE_ROUNDING = 1e-9
_ABSOLUTE_ROUNDING = 1e-6
# Minimum expected drift of any centre, even a stationary one, as a fraction of the fastest centre's step.
_MIN_DRIFT_RATE = 0.3
# Anchors are extrapolated by this fraction of the last horizon, capped at this multiple of the recent drift.
_LEAD_SHARE, _LONGEST_LEAD = 0.7, 1.0
_MIN_BORDER_SIZE = 16
_MERGE_BATCH_SIZE = 256
# A cached border keeps one point in this many. It pays off for groups larger than this many times the border limit.
_BELT_ONE_IN, _BORDERS_FOR_BELT = 16, 48

_BORDER_SCHEMA = (
    StructType().add("run", "integer").add("source", "integer").add("size", "long")
)
_BORDER_SCHEMA.add("horizon", "double").add("border", "binary")
_STATE_SCHEMA = StructType().add("run", "integer").add("state", "string")


class Outlook(NamedTuple):
    """Forecast of a run's centres: their extrapolated positions (``anchors``) and relative drift rates (``pace``).

    This is a heuristic. A poor forecast causes extra passes but never affects correctness.
    """

    metric: Metric
    anchors: np.ndarray
    pace: np.ndarray

    @staticmethod
    def of(run: KMeansRun) -> "Outlook":
        """Extrapolate the centres from the last two iterations."""
        stationary = Outlook(run.metric, run.centers, np.ones(len(run.centers)))
        if not (run.history and run.metric.triangle):
            return stationary
        previous_centers = np.array(run.history[-2:][0])
        drift = stationary.travel(previous_centers)
        if not 0 < drift.max() < np.inf:
            return stationary
        step_factor = min(_LEAD_SHARE * run.horizon / drift.max(), _LONGEST_LEAD)
        anchors = run.centers + step_factor * (run.centers - previous_centers)
        return Outlook(
            run.metric, anchors, np.maximum(drift / drift.max(), _MIN_DRIFT_RATE)
        )

    def travel(self, centers: np.ndarray) -> np.ndarray:
        """Return each centre's distance from its anchor, on the scale where the triangle inequality holds."""
        distances = self.metric.triangle(self.metric.between(self.anchors, centers))
        return np.where((self.anchors == centers).all(axis=1), 0, distances)

    def covers(self, centers: np.ndarray, horizon: float) -> bool:
        """Return whether points with a margin of ``horizon`` get the same labels from ``centers`` and the anchors."""
        if np.array_equal(centers, self.anchors, equal_nan=True):
            return True
        if not self.metric.triangle:
            return horizon == np.inf
        return (self.travel(centers) < horizon * self.pace).all()

    def label(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to its nearest anchor and return the labels and margins. A point keeps its
        label while every centre is less than ``margin * pace`` from its anchor.
        """
        labels, distances = nearest_centers(block.x, self.anchors, self.metric)
        if not self.metric.triangle:
            return labels, np.zeros(len(labels))
        assigned_idx = np.minimum(labels, len(self.anchors) - 1), np.arange(len(labels))
        scaled = self.metric.triangle(distances)
        margins = scaled * (1 - _RELATIVE_ROUNDING) - (
            scaled[assigned_idx] + _ABSOLUTE_ROUNDING
        )
        margins /= self.pace[:, None] + self.pace[assigned_idx[0]]
        margins[assigned_idx] = np.inf
        return labels, np.fmin.reduce(margins)


class BorderBounds(NamedTuple):
    """Validity bounds of a border: the forecast used to build it and the minimum margin of the excluded points."""

    outlook: Outlook
    horizon: float

    def covers(self, centers: np.ndarray) -> bool:
        """Return whether the points outside the border keep their labels under ``centers``."""
        return self.outlook.covers(centers, self.horizon)


class Border(NamedTuple):
    """The points whose margin (``leeway``) is below ``horizon``, plus cluster totals for all other points."""

    points: Block
    labels: np.ndarray
    leeway: np.ndarray
    settled: Tally
    horizon: float

    @staticmethod
    def of(block: Block, forecast: Outlook, size: int) -> "Border":
        """Label a block and keep at most ``size`` of its points."""
        return Border(
            block, *forecast.label(block), Tally.nothing(forecast.anchors), np.inf
        ).narrowed(size)

    @staticmethod
    def merge(borders: Sequence["Border"], size: int) -> "Border":
        """Merge the borders of several blocks and keep at most ``size`` of their points."""
        points, labels, margins, settled, horizons = zip(*borders)
        combined = (
            concat_blocks(points),
            np.concatenate(labels),
            np.concatenate(margins),
        )
        return Border(*combined, reduce(Tally.plus, settled), min(horizons)).narrowed(
            size
        )

    def narrowed(self, size: int) -> "Border":
        """Return a border with the horizon lowered so that at most ``size`` points remain."""
        horizon = (
            min(np.partition(self.leeway, size)[size], self.horizon)
            if len(self.leeway) > size
            else self.horizon
        )
        border_idx = np.flatnonzero(self.leeway < horizon)
        settled_idx = np.flatnonzero(self.leeway >= horizon)
        settled = self.settled.plus(
            compute_cluster_totals(
                take(self.points, settled_idx),
                self.labels[settled_idx],
                len(self.settled.members),
            )
        )
        return Border(
            take(self.points, border_idx),
            self.labels[border_idx],
            self.leeway[border_idx],
            settled,
            float(horizon),
        )

    def advance(
        self, run: KMeansRun, forecast: Outlook, *cached_bounds: BorderBounds
    ) -> None:
        """Iterate the run while the settled points are guaranteed to keep their labels."""
        # If the anchors overshot, a horizon of 0 resets the next ones to the centres, which guarantees progress.
        run.horizon = 0.0
        bounds = [BorderBounds(forecast, self.horizon), *cached_bounds]
        while not run.finished and all(bound.covers(run.centers) for bound in bounds):
            run.advance(run.label(self.points).plus(self.settled))
            run.horizon = max(self.horizon, 0.0)


def index_runs_by_group(runs: dict[int, tuple[int, KMeansRun]]) -> dict[int, list[int]]:
    """Map each group number to the keys of its ``(group, run)`` pairs."""
    run_ids_by_group = defaultdict(list)
    for run_id, (group, _) in runs.items():
        run_ids_by_group[group].append(run_id)
    return run_ids_by_group


def run_distributed_passes(
    blocks_df: DataFrame,
    runs: Sequence[tuple[int, KMeansRun]],
    after_pass: Callable[[], None] | None = None,
) -> None:
    """Run each ``(group, run)`` to completion on its group's rows of the cached table ``(group_no, size, block)``."""
    group_sizes = dict(aggregate(blocks_df, ["group_no"], "sum(size)").collect())
    partitions = blocks_df.select("size").rdd.getNumPartitions()
    for group, run in runs:
        if group not in group_sizes:
            run.finish_on(Block.unweighted(run.centers.T[:, :0]))
    while active_runs := {
        run_id: (group, run)
        for run_id, (group, run) in enumerate(runs)
        if not run.finished
    }:
        for states_df in _iter_scan_passes(
            blocks_df, partitions, active_runs, group_sizes
        ):
            for run_id, state in states_df.collect():
                runs[run_id][1].restore(json.loads(state))
            if after_pass:
                after_pass()


def _iter_scan_passes(
    blocks_df: DataFrame,
    partitions: int,
    runs: dict[int, tuple[int, KMeansRun]],
    group_sizes: dict[int, int],
) -> Iterator[DataFrame]:
    """Yield ``(run, state)`` for each pass served by one full scan. Callers must restore the states between passes."""
    limit = BORDER_POINTS.of(blocks_df)
    if not all(
        run.metric.triangle and group_sizes[group] > _BORDERS_FOR_BELT * limit
        for group, run in runs.values()
    ):
        yield _FullScanPass(runs, group_sizes, limit).over(blocks_df, partitions)
        return
    cached_df = _BorderScan(runs, group_sizes, limit).borders(blocks_df).persist()
    try:
        horizons = aggregate(cached_df, ["run"], "min(horizon)").collect()
        cached_bounds = {
            run_id: BorderBounds(Outlook.of(runs[run_id][1]), horizon)
            for run_id, horizon in horizons
        }
        while runs:
            num_points = (
                sum(group_sizes[group] for group, _ in runs.values()) // _BELT_ONE_IN
            )
            num_tasks, active_df = min(
                task_count(blocks_df, num_points), partitions
            ), cached_df.where(F.col("run").isin(list(runs)))
            yield _CachedBorderPass(runs, group_sizes, limit, cached_bounds).over(
                active_df.coalesce(num_tasks), num_tasks
            )
            runs = {
                run_id: (group, run)
                for run_id, (group, run) in runs.items()
                if not run.finished and cached_bounds[run_id].covers(run.centers)
            }
    finally:
        cached_df.unpersist()


@dataclass(frozen=True)
class _FullScanPass:
    """A pass that scans the blocks once for all unfinished runs, then iterates each run inside a task."""

    runs: dict[int, tuple[int, KMeansRun]]
    group_sizes: dict[int, int]
    border_limit: int

    def borders(self, blocks_df: DataFrame) -> DataFrame:
        """Compute the border of each run in each partition."""
        return map_blocks(blocks_df, self._scan, _BORDER_SCHEMA)

    def over(self, blocks_df: DataFrame, partitions: int) -> DataFrame:
        """Return ``(run, state)`` with the state of each run after this pass."""
        borders_df = self.borders(blocks_df)
        fanout = FANOUT.of(blocks_df)
        while partitions > fanout:
            partitions = math.ceil(partitions / fanout)
            borders_df = map_blocks(
                _repartition_by_run(borders_df, partitions, "source"),
                self._merge_by_run,
                _BORDER_SCHEMA,
            )
        partition_expr = f"int(array_position({array(self.runs)}, run))"
        num_tasks = min(
            len(self.runs), blocks_df.sparkSession.sparkContext.defaultParallelism
        )
        return map_blocks(
            _repartition_by_run(borders_df, num_tasks, partition_expr),
            self._advance,
            _STATE_SCHEMA,
        )

    def _quota(self, run_id: int, size: int) -> int:
        """Return the maximum number of border points to keep out of ``size`` of a run's points."""
        return (
            self.border_limit * size // self.group_sizes[self.runs[run_id][0]]
            + _MIN_BORDER_SIZE
        )

    def _merge(
        self, run_id: int, partials: Iterable[tuple[int, Border]]
    ) -> tuple[int, Border]:
        merged = []
        for batch in batched(partials, _MERGE_BATCH_SIZE):
            sizes, borders = zip(*merged, *batch)
            merged = [
                (sum(sizes), Border.merge(borders, self._quota(run_id, sum(sizes))))
            ]
        return merged[0]

    def _scan(self, records: Iterator[Record]) -> Iterator[Record]:
        run_ids_by_group = index_runs_by_group(self.runs)
        partials_by_run = defaultdict(list)
        for record in records:
            block = Block(*unpack(record["block"]))
            size = record["size"]
            for run_id in run_ids_by_group[record["group_no"]]:
                forecast = Outlook.of(self.runs[run_id][1])
                partials_by_run[run_id].append(
                    (size, Border.of(block, forecast, self._quota(run_id, size)))
                )
        return (
            _serialize_border(run_id, *self._merge(run_id, partials))
            for run_id, partials in partials_by_run.items()
        )

    def _merged(self, records: Iterator[Record]) -> Iterator[tuple[int, int, Border]]:
        for run_id, run_records in groupby(records, lambda record: record["run"]):
            yield run_id, *self._merge(
                run_id,
                (
                    (record["size"], _deserialize_border(record))
                    for record in run_records
                ),
            )

    def _merge_by_run(self, records: Iterator[Record]) -> Iterator[Record]:
        return (_serialize_border(*merged) for merged in self._merged(records))

    def _advance(self, records: Iterator[Record]) -> Iterator[Record]:
        for run_id, _, border in self._merged(records):
            run = self.runs[run_id][1]
            border.advance(run, Outlook.of(run), *self._belts_of(run_id))
            yield {"run": run_id, "state": json.dumps(run.state())}

    def _belts_of(self, run_id: int) -> list[BorderBounds]:
        return []


class _BorderScan(_FullScanPass):
    """A scan whose borders hold a fixed fraction of the points."""

    def _quota(self, run_id: int, size: int) -> int:
        return size // _BELT_ONE_IN + _MIN_BORDER_SIZE


@dataclass(frozen=True)
class _CachedBorderPass(_FullScanPass):
    """A pass that reads the cached borders of a ``_BorderScan`` instead of the blocks."""

    belts: dict[int, BorderBounds]

    def _scan(self, records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            run_id = record["run"]
            size = record["size"]
            cached_border = _deserialize_border(record)
            border = Border.of(
                cached_border.points,
                Outlook.of(self.runs[run_id][1]),
                self._quota(run_id, size),
            )
            yield _serialize_border(
                run_id,
                size,
                border._replace(settled=border.settled.plus(cached_border.settled)),
            )

    def _belts_of(self, run_id: int) -> list[BorderBounds]:
        return [self.belts[run_id]]


def _repartition_by_run(
    borders_df: DataFrame, partitions: int, partition_expr: str
) -> DataFrame:
    return borders_df.repartitionById(
        partitions, F.expr(partition_expr)
    ).sortWithinPartitions("run", "source")


def _serialize_border(run_id: int, size: int, border: Border) -> Record:
    packed = pack(
        border._replace(points=tuple(border.points), settled=tuple(border.settled))
    )
    partition_id = TaskContext.get().partitionId()
    return {
        "run": run_id,
        "source": partition_id,
        "size": size,
        "horizon": border.horizon,
        "border": packed,
    }


def _deserialize_border(record: Record) -> Border:
    border = Border(*unpack(record["border"]))
    return border._replace(points=Block(*border.points), settled=Tally(*border.settled))
