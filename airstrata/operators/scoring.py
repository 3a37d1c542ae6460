"""Agreement metrics for two labelings of the same rows.

Rows are aggregated once into contingency table *cells* ``(keys, label, class, n)``, which all later steps use.
When label cardinality is unbounded, the cells are a DataFrame. For a clustering with k clusters, the few cells
can also be stored in one row as an array ``cells`` of ``(cluster, truth, n)`` and scored without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate, array, unpivot
from airstrata.operators.joins import join_lookup, measure
from airstrata.operators.ordering import add_row_number

_PAIR_GROUPINGS = ("both", "label", "class")


def count_cells(
    df: DataFrame, keys: Sequence[str], label_col: str, truth_col: str
) -> DataFrame:
    """Return the row count ``n`` for each observed combination of label and class. Null counts as a label."""
    return aggregate(df, [*keys, label_col, truth_col], "count(1) AS n")


def contingency(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    truth_col: str,
    classes: Sequence[int],
) -> DataFrame:
    """Like ``count_cells``, but with a row for each of ``classes`` per label, including zero counts."""
    counts_df = _count_classes(df, [*keys, label_col], truth_col, classes)
    return counts_df.selectExpr(*keys, label_col, f"inline(counts) AS ({truth_col}, n)")


def _count_classes(
    df: DataFrame, keys: Sequence[str], truth_col: str, classes: Sequence[int]
) -> DataFrame:
    counts_expr = array(
        f"struct({class_id} AS truth, count_if({truth_col} = {class_id}) AS n)"
        for class_id in classes
    )
    return aggregate(df, keys, f"{counts_expr} AS counts")


def _ordered_pair_count_expr(size: str, group_size: str | None = None) -> str:
    return f"CAST({size} AS decimal(19, 0)) * ({group_size or size} - 1)"


def _ari_expr() -> str:
    """Build SQL for the adjusted Rand index (Hubert and Arabie, 1985) from ``n`` and the ordered pair counts.

    Pair counts and their differences are exact decimals. Only the products are doubles, and the
    denominator adds two non-negative ones, so no precision is lost however large the table is.
    """
    total_pairs = _ordered_pair_count_expr("n")
    numerator = f"""double(both_pairs) * double({total_pairs} - label_pairs - class_pairs + both_pairs)
        - double(label_pairs - both_pairs) * double(class_pairs - both_pairs)"""
    denominator = f"""double(label_pairs) * double({total_pairs} - class_pairs)
        + double(class_pairs) * double({total_pairs} - label_pairs)"""
    return f"coalesce(try_divide(2 * ({numerator}), {denominator}), 1)"


def adjusted_rand_index(
    cells_df: DataFrame, keys: Sequence[str], label_col: str, truth_col: str
) -> DataFrame:
    """Compute the adjusted Rand index of each group, for any number of labels and classes.

    Returns the keys, ``n``, the numbers of distinct ``labels`` and ``classes``, the unordered pair
    counts ``same_both``, ``same_label`` and ``same_class`` (null on bigint overflow), and ``ari``,
    which is 1 where its denominator is 0.
    """
    marginals_expr = unpivot(
        [
            ["'both' AS side", f"{label_col} AS _label", f"{truth_col} AS _class"],
            ["'label' AS side", f"{label_col} AS _label", "NULL AS _class"],
            ["'class' AS side", "NULL AS _label", f"{truth_col} AS _class"],
        ]
    )
    totals_df = aggregate(
        cells_df.selectExpr(*keys, "n", marginals_expr),
        [*keys, "side", "_label", "_class"],
        "sum(n) AS size",
    )
    pair_counts_df = aggregate(
        totals_df,
        keys,
        "coalesce(sum(size) FILTER (WHERE side = 'both'), 0) AS n",
        "count_if(side = 'label' AND size > 0) AS labels",
        "count_if(side = 'class' AND size > 0) AS classes",
        *(
            f"sum({_ordered_pair_count_expr('size')}) FILTER (WHERE side = '{side}') AS {side}_pairs"
            for side in _PAIR_GROUPINGS
        ),
    )
    return pair_counts_df.selectExpr(
        *keys,
        "n",
        "labels",
        "classes",
        *(
            f"try_cast({side}_pairs / 2 AS bigint) AS same_{side}"
            for side in _PAIR_GROUPINGS
        ),
        f"{_ari_expr()} AS ari",
    )


def collect_cells(
    df: DataFrame,
    keys: Sequence[str],
    cluster_col: str,
    truth_col: str,
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with the array ``cells``. Intended for clusterings with few clusters and classes."""
    cells_df = aggregate(
        df,
        [*keys, f"{cluster_col} AS cluster", f"bigint({truth_col}) AS truth"],
        f"sum({weight}) AS n",
    )
    return aggregate(cells_df, keys, "collect_list(struct(cluster, truth, n)) AS cells")


def count_where_expr(condition: str) -> str:
    """Build SQL that sums the row counts of the ``cells`` matching a condition on ``cell``."""
    return f"aggregate(cells, 0L, (found, cell) -> found + if({condition}, cell.n, 0))"


def with_ari(groups_df: DataFrame) -> DataFrame:
    """Add the point count ``points`` and the adjusted Rand index ``ari`` to rows with ``cells``."""
    group_size_exprs = (
        "own.n",
        count_where_expr("cell.cluster <=> own.cluster"),
        count_where_expr("cell.truth <=> own.truth"),
    )
    pair_count_exprs = [
        f"aggregate(cells, CAST(0 AS decimal(38, 0)), (total, own) -> total + {_ordered_pair_count_expr('own.n', group_size)})"
        f" AS {side}_pairs"
        for side, group_size in zip(_PAIR_GROUPINGS, group_size_exprs)
    ]
    counts_df = groups_df.selectExpr(
        "*", f"{count_where_expr('true')} AS n", *pair_count_exprs
    )
    return counts_df.selectExpr(
        *groups_df.columns, "n AS points", f"{_ari_expr()} AS ari"
    )


def _greedy_matching_expr(classes: Sequence[int]) -> str:
    """Build SQL that greedily matches clusters 1, 2, ... of ``cells`` one-to-one to classes, in that order.

    Each cluster gets the unassigned class that is most frequent among its rows. Ties go to the lowest
    class, a class with a zero count can be selected, and an empty cluster is still assigned a class.
    """
    count_expr = count_where_expr("cell.cluster = turn AND cell.truth = free")
    candidates_expr = f"transform(array_except({array(classes)}, taken), free -> struct(-{count_expr} AS against, free AS class))"
    return f"""aggregate(
        sequence(1, {len(classes)}), CAST(array() AS array<int>),
        (taken, turn) -> array_append(taken, array_min({candidates_expr}).class))"""


def matched_class_expr(
    cluster_col: str, classes: Sequence[int], mapping_col: str = "choices"
) -> str:
    """Build SQL to look up a cluster's class in ``mapping_col``. Unmatched clusters get new ids above all classes."""
    return f"int(coalesce(get({mapping_col}, int({cluster_col}) - 1), {cluster_col} + {max(classes) - len(classes)}))"


def score_clusters(groups_df: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Match clusters, numbered from 1, to ``classes`` and score them.

    Replaces ``cells`` with ``points``, ``ari``, the cluster-to-class array ``choices``, and the counts of
    non-empty ``clusters``, ``unassigned`` points, and points whose matched class is ``correct``.
    """
    matched_df = with_ari(groups_df).selectExpr(
        "*", f"{_greedy_matching_expr(classes)} AS choices"
    )
    return matched_df.selectExpr(
        "* EXCEPT (cells)",
        "size(array_distinct(array_compact(cells.cluster))) AS clusters",
        f"{count_where_expr('cell.cluster IS NULL')} AS unassigned",
        f"{count_where_expr('cell.truth = get(choices, cell.cluster - 1)')} AS correct",
    )


def align_labels(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    truth_col: str,
    classes: Sequence[int],
) -> DataFrame:
    """Add ``matched``, the class that each row's label maps to. Labels are matched greedily in ascending order.

    Labels may be any integers, with cardinality up to the row count. A null label stays null.
    """
    group_keys = [*keys, "_all"]
    counts_df = _count_classes(
        df.where(f"{label_col} IS NOT NULL"),
        [*keys, "true AS _all", label_col],
        truth_col,
        classes,
    )
    ranked_df = add_row_number(counts_df, group_keys, [label_col], "_turn")
    eligible_df = ranked_df.where(f"_turn <= {len(classes)}").selectExpr(
        *group_keys, "_turn", "inline(counts)"
    )
    cells_df = aggregate(
        eligible_df,
        group_keys,
        "collect_list(struct(_turn AS cluster, truth, n)) AS cells",
    )
    assignments = measure(
        cells_df.selectExpr(*group_keys, f"{_greedy_matching_expr(classes)} AS choices")
    )
    label_mapping_df = join_lookup(ranked_df, assignments, group_keys).selectExpr(
        *keys, label_col, f"{matched_class_expr('_turn', classes)} AS matched"
    )
    return join_lookup(df, measure(label_mapping_df), [*keys, label_col], "left")
