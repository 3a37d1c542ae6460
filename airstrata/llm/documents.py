"""Helpers for selecting an operator's input columns and applying its results to the original rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate, struct
from airstrata.operators.joins import (
    join_lookup,
    measure,
    checkpoint_and_measure_subset,
)

# Composite document key. The hash ensures results join to the right text when ids are null or reused.
KEY = ("doc_id", "text_hash")
# SQL regex literal for a word: a run of anything but ASCII whitespace, the only kind that Java's \S excludes.
WORD_PATTERN = r"r'\S+'"

_COPIES_PER_BATCH = 1000


def _rename_columns_by_position(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"c{position}" for position in range(len(rows.columns))))


def select_and_cast(rows: DataFrame, **types: str) -> DataFrame:
    """Select the first column with each given name and cast it. Other columns cannot cause name conflicts."""
    columns = (
        f"CAST(c{rows.columns.index(name)} AS {data_type}) AS {name}"
        for name, data_type in types.items()
    )
    return _rename_columns_by_position(rows).selectExpr(*columns)


def select_texts(
    docs: DataFrame, text_type: str = "string", **extra_columns: str
) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text`` (as a string or UTF-8 ``binary``). Null texts become empty."""
    return select_and_cast(
        docs, doc_id="bigint", text="string", **extra_columns
    ).selectExpr(
        "doc_id",
        "xxhash64(coalesce(text, '')) AS text_hash",
        f"CAST(coalesce(text, '') AS {text_type}) AS text",
        *extra_columns,
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``doc_id`` and binary ``text``. Only texts with duplicate ids are shuffled."""
    texts = select_texts(docs, "binary").drop("text_hash")
    duplicate_ids = measure(
        aggregate(texts, ["doc_id"], "count(1) AS n").where("n > 1").select("doc_id")
    )
    if not duplicate_ids.count:
        return texts
    unique_rows, duplicate_rows = (
        join_lookup(texts, duplicate_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.distinct())


def mean_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring null ids and labels outside [0, 1]."""
    valid_labels = select_and_cast(labels, doc_id="bigint", label="double").where(
        "doc_id IS NOT NULL AND label BETWEEN 0 AND 1"
    )
    return aggregate(valid_labels, ["doc_id"], "avg(label) AS label")


def _with_keys(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the join ``keys`` and a ``row`` struct holding all original columns."""
    column_exprs = {
        name: f"c{position}"
        for position, name in reversed(list(enumerate(docs.columns)))
    }
    column_exprs["doc_id"] = f"bigint({column_exprs['doc_id']})"
    column_exprs["text_hash"] = (
        f"xxhash64(coalesce(string({column_exprs['text']}), ''))"
    )
    rows = _rename_columns_by_position(docs)
    return rows.selectExpr(
        *(f"{column_exprs[key]} AS {key}" for key in keys),
        f"{struct(rows.columns)} AS row",
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``KEY``, preserving all columns."""
    filtered = join_lookup(
        _with_keys(docs, KEY),
        measure(rejected.select(*KEY).distinct()),
        KEY,
        "left_anti",
    )
    return filtered.select("row.*").toDF(*docs.columns)


def repeat(docs: DataFrame, counts: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Drop or replicate the rows of ``docs`` according to ``counts``, preserving all columns.

    ``counts`` has at most one row per key, with the current (``present``) and target (``wanted``) row counts.
    If they differ, all copies come from one representative row. Rows without a count pass through unchanged.
    """
    changed_counts = counts.where("wanted != present")
    _, changes, metrics = checkpoint_and_measure_subset(
        changed_counts, "true", merged="count_if(present > 1 AND wanted > 0)"
    )
    joined = join_lookup(_with_keys(docs, keys), changes, keys, "left")
    to_replicate = joined.where("coalesce(present, 1) = 1").selectExpr(
        "row", "coalesce(wanted, 1) AS wanted"
    )
    if metrics["merged"]:
        duplicates = joined.where("present > 1 AND wanted > 0")
        deduplicated = aggregate(
            duplicates, [*keys, "wanted"], "min_by(row, xxhash64(to_json(row))) AS row"
        )
        batches = deduplicated.selectExpr(
            "*", f"explode(sequence(0, wanted - 1, {_COPIES_PER_BATCH})) AS done"
        ).repartition(*keys, "done")
        to_replicate = to_replicate.union(
            batches.selectExpr("row", f"least(wanted - done, {_COPIES_PER_BATCH})")
        )
    copies = to_replicate.selectExpr("row", "explode(array_repeat(true, int(wanted)))")
    return copies.select("row.*").toDF(*docs.columns)
