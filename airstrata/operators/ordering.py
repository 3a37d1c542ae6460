"""Row numbers, running totals, sessionization, top-N and medians within groups of any size.

A window partitioned by group processes each group in a single task. These operators split groups into
ranges first, so that group-level windows only process one summary row per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.sql import aggregate
from airstrata.limits import TASK_ROWS
from airstrata.operators.joins import Lookup, join_lookup, measure
from airstrata.storage.checkpoints import checkpoint

Order = Sequence[Column | str]

_TOP_N_BUCKETS = 32


def _range_partition_with_offsets(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight_expr: str
) -> DataFrame:
    """Range-partition and sort ``df``, adding ``_range`` (partition id), ``_nth`` (1-based row number within the
    group and partition), ``_before`` (the group's weight in earlier partitions) and ``_total`` (its total weight).
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _row"
    )
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable across both reads.
    checkpointed_df = checkpoint(indexed_df)
    range_totals = aggregate(
        checkpointed_df,
        [*keys, "_range"],
        f"sum({weight_expr}) AS _weight",
        "min(_row) AS _first",
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets = range_totals.selectExpr(
        "* EXCEPT (_weight)",
        f"sum(_weight) OVER ({partition_clause} ORDER BY _range) - _weight AS _before",
        f"sum(_weight) OVER ({partition_clause}) AS _total",
    )
    joined_df = join_lookup(checkpointed_df, measure(offsets), [*keys, "_range"])
    return joined_df.selectExpr("* EXCEPT (_row, _first)", "_row - _first + 1 AS _nth")


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add the bigint column ``output_col`` with consecutive, 1-based row numbers within each group."""
    partitioned_df = _range_partition_with_offsets(df, keys, order_by, "1")
    return partitioned_df.selectExpr(
        "* EXCEPT (_range, _nth, _before, _total)", f"_before + _nth AS {output_col}"
    )


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the inclusive running total of the non-null ``value_col`` within each group."""
    range_sum = f"sum({value_col}) OVER (PARTITION BY {', '.join([*keys, '_range'])} ORDER BY _nth ROWS UNBOUNDED PRECEDING)"
    partitioned_df = _range_partition_with_offsets(df, keys, order_by, value_col)
    return partitioned_df.selectExpr(
        "* EXCEPT (_range, _nth, _before, _total)",
        f"_before + {range_sum} AS {output_col}",
    )


def find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Return the keys of groups whose row number ``id`` reaches the per-task row limit."""
    return measure(df.where(f"id >= {TASK_ROWS.of(df)}").select(*keys).distinct())


def add_row_number_by_label(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    output_col: str,
    oversized_groups: Lookup,
) -> DataFrame:
    """Like ``add_row_number``, ordered by ``label_col`` (nulls last), then ``id``, a row number within each group.

    The ids already split a group into bounded blocks, so the input is not sampled or checkpointed. Only rows in
    ``oversized_groups`` (see ``find_oversized_groups``), which may use a subset of ``keys``, are read twice,
    to count the preceding rows in other blocks.
    """
    blocked_df = df.selectExpr("*", f"id DIV {TASK_ROWS.of(df)} AS _block")
    join_keys = [*keys, label_col, "_block"]
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    order_clause = f"ORDER BY {label_col} NULLS LAST"
    numbered_df = blocked_df.selectExpr(
        "*",
        f"bigint(row_number() OVER ({partition_clause}, _block {order_clause}, id)) AS {output_col}",
    )
    if not oversized_groups.count:
        return numbered_df.drop("_block")
    counts = aggregate(
        join_lookup(
            blocked_df, oversized_groups, oversized_groups.rows.columns, "left_semi"
        ),
        join_keys,
        "count(1) AS n",
    )
    offset_expr = f"sum(n) OVER ({partition_clause} {order_clause}, _block) - sum(n) OVER ({partition_clause}, _block {order_clause}) AS _elsewhere"
    joined_df = join_lookup(
        numbered_df,
        measure(counts.selectExpr(*join_keys, offset_expr)),
        join_keys,
        "left",
    )
    return joined_df.selectExpr(
        *df.columns, f"{output_col} + coalesce(_elsewhere, 0) AS {output_col}"
    )


def sessionize_by_state(
    df: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Collapse each group's consecutive rows with the same non-null ``state_col`` into sessions.

    Rows are ordered by ``time_col`` and ``id``. Returns the keys, the 1-based session number ``spell_no``, the
    state, ``first_time``, ``last_time``, the row count ``rows`` and ``next_state``. Each block includes one row
    from either adjacent block to detect session boundaries, and only boundary rows are kept for aggregation.
    """
    block_size = TASK_ROWS.of(df)
    numbered_df = add_row_number(
        df.select(*keys, time_col, "id", state_col), keys, [time_col, "id"], "_place"
    )
    overlapping_df = numbered_df.selectExpr(
        "*",
        f"explode(sequence((_place - 1) DIV {block_size}, (_place + 1) DIV {block_size})) AS _block",
    )
    window = f"OVER (PARTITION BY {', '.join([*keys, '_block'])} ORDER BY _place)"
    flagged_df = overlapping_df.selectExpr(
        "*",
        f"int(NOT {state_col} <=> lag({state_col}) {window}) AS _opens",
        f"lead({state_col}) {window} AS _next",
    )
    boundaries = checkpoint(
        flagged_df.where(
            f"_block = _place DIV {block_size} AND (_opens = 1 OR NOT {state_col} <=> _next)"
        ).drop("id", "_block")
    )
    return aggregate(
        add_running_total(boundaries, keys, ["_place"], "_opens", "spell_no"),
        [*keys, "spell_no", state_col],
        f"min({time_col}) AS first_time",
        f"max({time_col}) AS last_time",
        "max(_place) - min(_place) + 1 AS rows",
        f"max(nullif(_next, {state_col})) AS next_state",
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` points of each group, with their 1-based rank in the int column ``rank_col``."""
    if keys:
        salted_window = Window.partitionBy(
            *keys, F.expr(f"pmod(xxhash64(id), {_TOP_N_BUCKETS})")
        ).orderBy(*order_by)
        candidates = df.withColumn(rank_col, F.row_number().over(salted_window)).where(
            f"{rank_col} <= {n}"
        )
    else:
        candidates = df.orderBy(*order_by).limit(n)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    return candidates.withColumn(rank_col, F.row_number().over(group_window)).where(
        f"{rank_col} <= {n}"
    )


def describe_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n``, ``min_value``, ``mean_value``, the exact ``median_value`` and ``max_value`` per group."""
    value_counts = aggregate(df, [*keys, value_col], "count(1) AS _times")
    cumulative_counts = _range_partition_with_offsets(
        value_counts, keys, [value_col], "_times"
    ).selectExpr(
        "*",
        f"_before + sum(_times) OVER (PARTITION BY {', '.join([*keys, '_range'])} ORDER BY _nth) AS _through",
    )
    lower, upper = (
        f"min({value_col}) FILTER (WHERE _through > {rank} DIV 2)"
        for rank in ("(_total - 1)", "_total")
    )
    return aggregate(
        cumulative_counts,
        keys,
        "sum(_times) AS n",
        f"min({value_col}) AS min_value",
        f"sum({value_col} * _times) / sum(_times) AS mean_value",
        f"{lower} / 2 + {upper} / 2 AS median_value",
        f"max({value_col}) AS max_value",
    )
