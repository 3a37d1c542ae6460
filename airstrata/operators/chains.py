"""Label propagation along parent chains of any length.

Each task first applies path compression to its own rows. Only the targets of unresolved links
take part in pointer jumping, which halves the length of every chain with each self-join.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airstrata.limits import TASK_ROWS
from airstrata.operators.blocks import iter_chunks, compute_group_ids
from airstrata.operators.joins import Lookup, join_lookup, null_safe_join, measure
from airstrata.storage.checkpoints import checkpoint_with_metrics


def propagate_labels(
    points: DataFrame, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Assign each point the first non-null ``label_col`` on its ``parent_id`` chain, starting with itself.

    Adds ``hops``, the number of links to that label. Both columns are null if the chain has no label.
    The links must not form a cycle.
    """
    next_id = f"if({label_col} IS NULL, parent_id, NULL)"
    links = points.selectExpr(
        f"* EXCEPT ({label_col})",
        f"{label_col} AS _label",
        f"{next_id} AS _next",
        f"bigint({next_id} IS NOT NULL) AS _hops",
    )
    return _resolve_chains(links, keys).selectExpr(
        "* EXCEPT (_label, _next, _hops)",
        f"_label AS {label_col}",
        "if(_label IS NULL, NULL, _hops) AS hops",
    )


def _resolve_chains(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    links, metrics = checkpoint_with_metrics(
        _compress_paths(links, keys), unfinished="count(_next)"
    )
    if not metrics["unfinished"]:
        return links
    target_ids = (
        links.where("_next IS NOT NULL").selectExpr(*keys, "_next AS id").distinct()
    )
    targets = measure(
        null_safe_join(
            links.selectExpr(*keys, "id", "_label", "_next", "_hops"),
            target_ids,
            [*keys, "id"],
            "semi",
        )
    )
    if targets.count <= TASK_ROWS.of(links):
        resolved_targets = Lookup(
            _compress_paths(targets.rows.coalesce(1), keys), targets.count, targets.size
        )
    else:
        resolved_targets = measure(
            _resolve_chains(_jump_pointers(targets.rows, targets, keys), keys)
        )
    return _jump_pointers(links, resolved_targets, keys)


def _jump_pointers(links: DataFrame, targets: Lookup, keys: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping step, extending each unresolved link by its target's link."""
    next_links = targets.select(
        *keys, "id AS _next", "struct(_label, _next, _hops) AS _onward"
    )
    return join_lookup(links, next_links, [*keys, "_next"], "left").selectExpr(
        "* EXCEPT (_label, _next, _hops, _onward)",
        "coalesce(_label, _onward._label) AS _label",
        "_onward._next AS _next",
        "_hops + coalesce(_onward._hops, 0) AS _hops",
    )


def _compress_paths(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    chunk_size = TASK_ROWS.of(links)

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_chunks(batches, chunk_size):
            yield from _compress_table_paths(table, keys).to_batches()

    return links.mapInArrow(compress_partition, links.schema)


def _compress_table_paths(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Redirect each link to the end of its chain, or to the first point outside ``table``."""
    row_indices = np.arange(table.num_rows)
    group_ids = compute_group_ids([table[key] for key in keys], table.num_rows)
    sources = pa.table(
        {"group": group_ids, "id": table["_next"], "source": row_indices}
    )
    targets = pa.table({"group": group_ids, "id": table["id"], "target": row_indices})
    local_links = sources.join(
        targets, ["group", "id"], join_type="inner", use_threads=False
    )
    ancestor = row_indices.copy()
    hops = table["_hops"].to_numpy()
    ancestor[local_links["source"].to_numpy()] = local_links["target"].to_numpy()
    depth = np.where(ancestor == row_indices, 0, hops)
    for _ in range(table.num_rows.bit_length()):
        depth = depth + depth[ancestor]
        ancestor = ancestor[ancestor]
    updates = {
        "_label": table["_label"].take(ancestor),
        "_next": table["_next"].take(ancestor),
        "_hops": depth + hops[ancestor],
    }
    return pa.table(
        [updates.get(name, table[name]) for name in table.column_names],
        schema=table.schema,
    )
