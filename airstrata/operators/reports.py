"""Aggregations for plotting whose output stays small regardless of the input row count."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from airstrata.functions.numbers import bin_index_or_null
from airstrata.functions.sql import aggregate, array, quote, struct, text, unpivot


class ScatterView(NamedTuple):
    """A scatter plot of the column ``y_name`` against ``x_name``, coloured by the column ``label_kind``."""

    label_kind: str
    x_name: str
    y_name: str


def scatter_bins(
    rows: DataFrame, keys: Sequence[str], x: str, y: str, x_width: float, y_width: float
) -> DataFrame:
    """Return ``(keys, x_bin, y_bin, n)``, a 2D histogram of two columns for each group."""
    bin_exprs = [
        f"{bin_index_or_null(quote(x), x_width)} AS x_bin",
        f"{bin_index_or_null(quote(y), y_width)} AS y_bin",
    ]
    return aggregate(rows, [*keys, *bin_exprs], "count(1) AS n")


def bin_scatter_views(
    rows: DataFrame,
    keys: Sequence[str],
    views: Sequence[ScatterView],
    bin_widths: Mapping[str, float],
) -> DataFrame:
    """Return ``(keys, label_kind, x_name, y_name, label_no, x_bin, y_bin, n)`` for several views in a single scan."""
    bin_exprs = {
        column: bin_index_or_null(column, width) for column, width in bin_widths.items()
    }
    unpivot_expr = unpivot(
        [
            f"{view_idx} AS view",
            f"{label_col} AS label_no",
            f"{bin_exprs[x]} AS x_bin",
            f"{bin_exprs[y]} AS y_bin",
        ]
        for view_idx, (label_col, x, y) in enumerate(views)
    )
    counts_df = aggregate(
        rows.selectExpr(*keys, unpivot_expr),
        [*keys, "view", "label_no", "x_bin", "y_bin"],
        "count(1) AS n",
    )
    name_exprs = (
        f"{array(map(text, values))}[view] AS {field}"
        for field, values in zip(ScatterView._fields, zip(*views))
    )
    return counts_df.selectExpr(*keys, *name_exprs, "label_no", "x_bin", "y_bin", "n")


def bin_measures(
    rows: DataFrame,
    keys: Sequence[str],
    x: str,
    measures: Sequence[str],
    bin_widths: Mapping[str, float],
) -> DataFrame:
    """Return ``(keys, measure, x_bin, y_bin, n)`` for integer ``measures`` against ``x``, using integer bin widths."""

    def bin_expr(column: str) -> str:
        return f"{column} DIV {bin_widths[column]} - int({column} % {bin_widths[column]} < 0)"

    unpivot_expr = unpivot(
        [
            f"{text(name)} AS measure",
            f"{bin_expr(x)} AS x_bin",
            f"{bin_expr(name)} AS y_bin",
        ]
        for name in measures
    )
    return aggregate(
        rows.selectExpr(*keys, unpivot_expr),
        [*keys, "measure", "x_bin", "y_bin"],
        "count(1) AS n",
    )


def summarize_measures(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return ``(keys, measure, n, min_value, mean_value, max_value)``. Also supports streaming DataFrames.

    The measures are aggregated in wide format, and only the aggregates are unpivoted into rows.
    """
    summary_exprs = [
        struct(
            [
                f"{text(measure)} AS measure",
                "count(1) AS n",
                f"min({measure}) AS min_value",
                f"avg({measure}) AS mean_value",
                f"max({measure}) AS max_value",
            ]
        )
        for measure in measures
    ]
    return aggregate(rows, keys, f"{array(summary_exprs)} AS summaries").selectExpr(
        *keys, "inline(summaries)"
    )


def explode_by_conditions(rows: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Emit each row once per named SQL condition it matches, with the condition's name as ``selection``."""
    selections_expr = array(
        f"if({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    return rows.selectExpr(f"explode({selections_expr}) AS selection", "*").where(
        "selection IS NOT NULL"
    )
