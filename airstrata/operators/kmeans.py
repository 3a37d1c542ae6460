"""K-means with any distance metric, fitting multiple runs and groups at once.

Points are assigned to the nearest centre (ties go to the lowest index), and centres are updated to the
mean of their members until no label changes. Empty clusters keep their centre. A centre at an undefined
distance is skipped.

Large inputs are packed into blocks of weighted vectors and scanned in *passes*. All runs share each
pass, and a pass usually yields several updates (see ``passes``). Only centres are collected to the driver.

A fitted *model* is one row with the per-cluster arrays ``centers``, ``members`` and ``costs`` (sum of squared
distances), plus ``updates``, ``converged`` and ``cells`` (the contingency table of cluster by ground-truth class).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata.functions.metrics import Metric
from airstrata.functions.sql import aggregate, array, text
from airstrata.limits import COLLECTED_ROWS, KMEANS_GROUP_POINTS, TASK_ROWS, task_count
from airstrata.operators.blocks import (
    Record,
    to_coordinate_matrix,
    create_local_dataframe,
    map_blocks,
    map_chunks,
    pack,
    build_schema,
    take,
    unpack,
)
from airstrata.operators.groups import size_groups
from airstrata.operators.joins import join_lookup, measure
from airstrata.operators.lloyd import (
    DEFAULT_UPDATE_RULES,
    Block,
    KMeansRun,
    UpdateRules,
    nearest_centers,
)
from airstrata.operators.passes import run_distributed_passes, index_runs_by_group
from airstrata.storage.checkpoints import checkpoint

MODEL_COLUMNS = """centers array<array<double>>, members array<bigint>, costs array<double>, updates int,
    converged boolean, cells array<struct<cluster: int, truth: bigint, n: bigint>>"""
TOTAL_COST = "aggregate(costs, double(0), (total, cost) -> total + cost)"

_NO_CLASS = np.iinfo(np.int64).min
# Coordinates per block (1 MiB of doubles).
_BLOCK_VALUES = 131_072


def fit(
    points: DataFrame,
    runs: Sequence[KMeansRun],
    truth: str = "NULL",
    after_pass: Callable[[], None] | None = None,
) -> DataFrame:
    """Fit ``runs`` to completion on all ``points`` and return one model per run, with its index in ``run``.

    ``truth`` is a SQL expression for a low-cardinality integer class, such as the season, to cross-tabulate
    the final clusters against. ``after_pass`` is called after every pass, for example to save the run state.
    """
    return _fit_in_passes(
        _pack_blocks(points, truth, group=None), [(0, run) for run in runs], after_pass
    )


def fit_groups(
    points: DataFrame,
    keys: Sequence[str],
    initial_centers: DataFrame,
    metrics: Sequence[Metric],
    rules: UpdateRules = DEFAULT_UPDATE_RULES,
    truth: str = "NULL",
) -> DataFrame:
    """Fit each group independently, once per metric for each of its rows in ``initial_centers``.

    ``initial_centers`` has the group keys, the centres as the nested array ``start``, and any other
    columns. The result adds ``metric`` and the model columns. Small groups are fitted with one shuffle,
    each within a single task; the remaining groups are fitted together in distributed passes.
    """
    metrics_by_name = {metric.name: metric for metric in metrics}
    if len(metrics_by_name) < len(metrics):
        raise ValueError("metrics must have different names")
    run_configs = initial_centers.selectExpr(
        "*", f"explode({array(map(text, metrics_by_name))}) AS metric"
    )
    run_factory = partial(_new_run, metrics_by_name, rules)
    sizes = size_groups(points, keys, KMEANS_GROUP_POINTS.of(points))
    projected_df = points.selectExpr(
        *keys, "id", "features", f"bigint({truth}) AS truth"
    )
    small_group_models = _fit_in_tasks(
        sizes.in_small_groups(projected_df),
        sizes.in_small_groups(run_configs),
        keys,
        run_factory,
    )
    if not sizes.large.count:
        return small_group_models
    large_groups = measure(
        sizes.large.rows.selectExpr(*keys, "monotonically_increasing_id() AS group_no")
    )
    blocks = checkpoint(
        _pack_blocks(join_lookup(projected_df, large_groups, keys), "truth", "group_no")
    )
    return small_group_models.unionByName(
        _fit_in_batches(
            blocks, join_lookup(run_configs, large_groups, keys), run_factory
        )
    )


def model_centers(models: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode models into one row per cluster: ``extra_exprs``, ``cluster``, ``members``, ``center`` and ``cost``.

    The expressions may reference ``place``, the cluster's zero-based index in the model's arrays.
    """
    return models.selectExpr("*", "posexplode(centers) AS (place, center)").selectExpr(
        *extra_exprs,
        "place + 1 AS cluster",
        "members[place] AS members",
        "center",
        "costs[place] AS cost",
    )


def trace_convergence(points: DataFrame, run: KMeansRun) -> DataFrame:
    """Fit ``run`` and return ``(step, moved, cost)`` for the initial centres and for every update.

    ``moved`` counts the points whose label changed since the previous step. All steps are evaluated
    in a single pass after fitting. Empty input produces no rows.
    """

    def replay_history(records: Iterator[Record]) -> Iterator[Record]:
        reassigned, cost = np.zeros((2, len(run.history)))
        for record in records:
            block = Block(*unpack(record["block"]))
            previous_labels = -1
            for step, centers in enumerate(np.array(run.history)):
                labels, distances = nearest_centers(block.x, centers, run.metric)
                reassigned[step] += block.weight @ (labels != previous_labels)
                cost[step] += np.nansum(block.weight * np.fmin.reduce(distances) ** 2)
                previous_labels = labels
        if reassigned.any():
            yield {
                "step": np.arange(len(reassigned)),
                "moved": reassigned.astype(np.int64),
                "cost": cost,
            }

    with _persisted(_pack_blocks(points, "NULL", group=None)) as blocks:
        run_distributed_passes(blocks, [(0, run)])
        partial_totals = map_blocks(
            blocks,
            replay_history,
            StructType.fromDDL("step int, moved bigint, cost double"),
        )
        return checkpoint(
            aggregate(
                partial_totals, ["step"], "sum(moved) AS moved", "sum(cost) AS cost"
            )
        )


def _to_block(table: pa.Table) -> Block:
    """Convert an Arrow table of ``(features, weight, hash, truth)`` to a ``Block``."""
    truth = table["truth"].fill_null(_NO_CLASS).to_numpy()
    return Block(
        to_coordinate_matrix(table["features"]),
        table["weight"].to_numpy(),
        table["hash"].to_numpy(),
        truth,
    )


def _contingency_cells(block: Block, run: KMeansRun) -> Record:
    """Aggregate a block's weight ``n`` and ``cost`` by ``label`` and ``truth``, using the run's centres."""
    labels, distances = nearest_centers(block.x, run.centers, run.metric)
    classes, class_indices = np.unique(block.truth, return_inverse=True)
    cells, cell_indices = np.unique(
        labels * len(classes) + class_indices, return_inverse=True
    )
    return {
        "label": cells // len(classes),
        "truth": classes[cells % len(classes)],
        "n": np.bincount(cell_indices, block.weight).astype(np.int64),
        "cost": np.bincount(
            cell_indices, block.weight * np.fmin.reduce(distances) ** 2
        ),
    }


def _build_model_record(
    run: KMeansRun, cells: Iterable[tuple[int, int, int, float]]
) -> Record:
    num_clusters = len(run.centers)
    members = [0] * (num_clusters + 1)
    costs = [0.0] * (num_clusters + 1)
    counts = []
    for label, truth, n, cost in cells:
        members[label] += n
        costs[label] += cost
        counts.append(
            (
                label + 1 if label < num_clusters else None,
                None if truth == _NO_CLASS else truth,
                n,
            )
        )
    return {
        "centers": run.centers.tolist(),
        "members": members[:num_clusters],
        "costs": costs[:num_clusters],
        "updates": run.updates,
        "converged": run.converged,
        "cells": counts,
    }


def _new_run(
    metrics: dict[str, Metric], rules: UpdateRules, start: list, metric: str
) -> KMeansRun:
    return KMeansRun(start, metrics[metric], rules)


def _fit_in_tasks(
    points: DataFrame,
    run_configs: DataFrame,
    keys: Sequence[str],
    run_factory: Callable[..., KMeansRun],
) -> DataFrame:
    schema = build_schema(run_configs, run_configs.columns, MODEL_COLUMNS)
    model_schema = to_arrow_schema(StructType.fromDDL(MODEL_COLUMNS))

    def fit_group(group: pa.Table, configs: pa.Table) -> pa.Table:
        if not group.num_rows:
            return to_arrow_schema(schema).empty_table()
        block = _to_block(group.sort_by("id"))
        runs = map(
            run_factory, configs["start"].to_pylist(), configs["metric"].to_pylist()
        )
        models = pa.Table.from_pylist(
            [_fit_block(block, run) for run in runs], model_schema
        )
        return pa.table(
            [*configs.columns, *models.columns],
            [*configs.column_names, *models.column_names],
        )

    weighted_df = points.selectExpr("*", "double(1) AS weight", "xxhash64(id) AS hash")
    # Initial centres usually derive from the points. Re-alias both sides to avoid ambiguous column references.
    left, right = (
        df.toDF(*df.columns).groupBy(*keys) for df in (weighted_df, run_configs)
    )
    return left.cogroup(right).applyInArrow(fit_group, schema)


def _fit_block(block: Block, run: KMeansRun) -> Record:
    with np.errstate(all="ignore"):
        run.finish_on(block)
        return _build_model_record(
            run,
            zip(
                *(column.tolist() for column in _contingency_cells(block, run).values())
            ),
        )


def _fit_in_batches(
    blocks: DataFrame, run_configs: DataFrame, run_factory: Callable[..., KMeansRun]
) -> DataFrame:
    """Fit the runs of large groups in batches of bounded size."""
    numbered_df = checkpoint(
        run_configs.selectExpr("*", "monotonically_increasing_id() AS run_no")
    )
    config_rows = (
        numbered_df.select("group_no", "run_no", "start", "metric")
        .orderBy("group_no")
        .toLocalIterator()
    )
    batch_results = []
    for batch in batched(config_rows, COLLECTED_ROWS.of(blocks)):
        batch_blocks = blocks.where(
            f"group_no BETWEEN {batch[0].group_no} AND {batch[-1].group_no}"
        )
        models = _fit_in_passes(
            batch_blocks,
            [(row.group_no, run_factory(row.start, row.metric)) for row in batch],
        )
        run_numbers = array(f"{row.run_no}L" for row in batch)
        batch_results.append(
            checkpoint(
                models.selectExpr(f"{run_numbers}[run] AS run_no", "* EXCEPT (run)")
            )
        )
    return numbered_df.join(reduce(DataFrame.union, batch_results), "run_no").drop(
        "group_no", "run_no"
    )


def _deduplicate_points(block: Block) -> Block:
    """Merge duplicate points, summing their weights. Sorting by hash makes any slice an unbiased sample."""
    ordered = take(block, np.argsort(block.hash))
    is_distinct = (ordered.x[:, 1:] != ordered.x[:, :-1]).any(axis=0) | (
        ordered.truth[1:] != ordered.truth[:-1]
    )
    first_indices = np.flatnonzero(np.append(True, is_distinct))
    return take(ordered, first_indices)._replace(
        weight=np.add.reduceat(ordered.weight, first_indices)
    )


def _pack_blocks(points: DataFrame, truth: str, group: str | None) -> DataFrame:
    """Pack points into ``(group_no, size, block)`` rows. Individual points are shuffled only to co-locate groups.

    One split of a compressed file can hold millions of points, so the blocks of a large table are repartitioned.
    """
    columns = [
        f"bigint({group or 0}) AS group_no",
        "id",
        "features",
        f"bigint({truth}) AS truth",
        "double(1) AS weight",
    ]
    df = points.selectExpr(*columns).selectExpr(
        "*", "xxhash64(features, truth) AS hash"
    )
    if group:
        df = df.repartitionByRange("group_no", F.xxhash64("id")).sortWithinPartitions(
            "group_no"
        )

    def split_into_blocks(tables: Iterator[pa.Table]) -> Iterator[Record]:
        for table in tables:
            chunk = _to_block(table)
            group_ids = table["group_no"].to_numpy()
            for group_rows in np.split(
                np.arange(len(group_ids)), np.flatnonzero(np.diff(group_ids)) + 1
            ):
                deduped = _deduplicate_points(take(chunk, group_rows))
                for indices in np.array_split(
                    np.arange(len(deduped.hash)),
                    math.ceil(deduped.x.size / _BLOCK_VALUES),
                ):
                    yield {
                        "group_no": int(group_ids[group_rows[0]]),
                        "size": len(indices),
                        "block": pack(take(deduped, indices)),
                    }

    schema = StructType.fromDDL("group_no bigint, size bigint, block binary")
    blocks = map_chunks(df.drop("id"), TASK_ROWS.of(points), split_into_blocks, schema)
    num_points = points.count()
    return (
        blocks.repartition(task_count(points, num_points))
        if num_points > TASK_ROWS.of(points)
        else blocks
    )


@contextmanager
def _persisted(blocks: DataFrame) -> Iterator[DataFrame]:
    try:
        yield blocks.persist()
    finally:
        blocks.unpersist()


def _fit_in_passes(
    blocks: DataFrame,
    runs: Sequence[tuple[int, KMeansRun]],
    after_pass: Callable[[], None] | None = None,
) -> DataFrame:
    runs_by_group = index_runs_by_group(dict(enumerate(runs)))

    def compute_cells(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            block = Block(*unpack(record["block"]))
            yield from (
                {"run": i, **_contingency_cells(block, runs[i][1])}
                for i in runs_by_group[record["group_no"]]
            )

    cells = defaultdict(list)
    schema = StructType.fromDDL(
        "run int, label int, truth bigint, n bigint, cost double"
    )
    with _persisted(blocks):
        run_distributed_passes(blocks, runs, after_pass)
        partial_totals = map_blocks(blocks, compute_cells, schema)
        for run_index, *cell in aggregate(
            partial_totals, ["run", "label", "truth"], "sum(n)", "sum(cost)"
        ).collect():
            cells[run_index].append(cell)
    models = [
        {"run": i, **_build_model_record(run, sorted(cells[i]))}
        for i, (_, run) in enumerate(runs)
    ]
    return create_local_dataframe(
        blocks.sparkSession, models, f"run int, {MODEL_COLUMNS}"
    )
