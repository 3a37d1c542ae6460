"""Skew-aware joins using broadcasting and key salting."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from airstrata.functions.sql import aggregate, quote
from airstrata.limits import BROADCAST_BYTES, COLLECTED_ROWS, SLICE_BYTES
from airstrata.storage.checkpoints import checkpoint, checkpoint_with_metrics

# Maximum number of hot keys to salt. Any key beyond this limit holds less than 1 / _HOT_KEYS of the data.
_HOT_KEYS = 100_000
_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with upper bounds on its row count (``count``) and size in bytes (``size``)."""

    rows: DataFrame
    count: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.size <= BROADCAST_BYTES.of(self.rows)

    def select(self, *columns: str) -> "Lookup":
        """Select or alias columns, keeping the existing count and size bounds."""
        return Lookup(self.rows.selectExpr(*columns), self.count, self.size)

    def where(self, condition: str) -> "Lookup":
        """Filter rows, keeping the existing count and size bounds."""
        return Lookup(self.rows.where(condition), self.count, self.size)


def _row_bytes(schema: StructType) -> str:
    """Build a SQL expression for the size of a row in bytes."""
    return " + ".join(
        _value_bytes(quote(field.name), field.dataType) for field in schema
    )


def _value_bytes(expr: str, data_type: DataType) -> str:
    word = f"{_WORD_BYTES}L"
    if isinstance(data_type, StringType | BinaryType):
        return f"{word} + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                word,
                *(
                    _value_bytes(f"{expr}.{quote(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size = _value_bytes("item", data_type.elementType)
        total = (
            f"{word} * size({expr})"
            if item_size == word
            else f"aggregate({expr}, 0L, (sum, item) -> sum + {item_size})"
        )
        return f"{word} + coalesce({total}, 0)"
    return word


def measure(df: DataFrame) -> Lookup:
    """Checkpoint ``df`` and compute its exact row count and size in the same pass."""
    return checkpoint_and_measure_subset(df, "true")[1]


def checkpoint_and_measure_subset(
    df: DataFrame, condition: str, **aggregates: str
) -> tuple[DataFrame, Lookup, dict[str, Any]]:
    """Checkpoint ``df`` and return it with a ``Lookup`` of the rows matching ``condition`` and aggregate metrics."""
    size_expr = f"coalesce(sum(if({condition}, {_row_bytes(df.schema)}, 0)), 0)"
    checkpointed_df, stats = checkpoint_with_metrics(
        df, count=f"count_if({condition})", size=size_expr, **aggregates
    )
    return (
        checkpointed_df,
        Lookup(checkpointed_df.where(condition), stats["count"], stats["size"]),
        stats,
    )


def join_lookup(
    df: DataFrame, lookup: Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    The lookup is broadcast if its measured size allows. Otherwise the hot keys of ``df`` are salted
    and their lookup rows are replicated for each salt value; detecting hot keys takes an extra scan
    of ``df``. The join is null-safe. ``how`` is inner, left, left_semi or left_anti.
    """
    if lookup.fits_broadcast:
        return null_safe_join(df, F.broadcast(lookup.rows), keys, how)
    salt_counts = aggregate(
        df,
        keys,
        f"ceil(sum({_row_bytes(df.schema)}) / {SLICE_BYTES.of(df)}) AS _slices",
    )
    hot_keys = F.broadcast(
        checkpoint(
            salt_counts.where("_slices > 1").orderBy(F.desc("_slices")).limit(_HOT_KEYS)
        )
    )
    hash_columns = ", ".join(map(quote, df.columns))
    salted_df = null_safe_join(df, hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_slices)",
        f"coalesce(pmod(xxhash64({hash_columns}), _slices), 0) AS _salt",
    )
    replicated_df = null_safe_join(lookup.rows, hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_slices)", "explode(sequence(0L, coalesce(_slices, 1) - 1)) AS _salt"
    )
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The join keys appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote(key)} <=> {quote(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def explode_literal_rows(json_rows: Sequence[str], schema: StructType) -> Column:
    """Build a generator expression that cross joins each input row with a small list of JSON-encoded rows."""
    return F.inline(F.from_json(F.lit(f"[{','.join(json_rows)}]"), ArrayType(schema)))


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join ``left`` with a model-sized table, such as a table of cluster centres.

    A small ``right`` is inlined in the plan as a literal to avoid a shuffle. A larger one is hashed
    into buckets of bounded size, and each left row is joined to one bucket at a time.
    """
    max_rows = COLLECTED_ROWS.of(left)
    json_rows = right.selectExpr("to_json(struct(*))").limit(max_rows + 1).collect()
    if len(json_rows) <= max_rows:
        return left.select(
            "*",
            explode_literal_rows([json_row for (json_row,) in json_rows], right.schema),
        )
    num_buckets = math.ceil(right.count() / max_rows)
    bucketed_lookup = measure(
        right.selectExpr(
            "*", f"int(pmod(xxhash64(struct(*)), {num_buckets})) AS _bucket"
        )
    )
    replicated_df = left.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS _bucket"
    )
    return join_lookup(replicated_df, bucketed_lookup, ["_bucket"]).drop("_bucket")
