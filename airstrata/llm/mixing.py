"""Mix sources to target weights using systematic sampling (Madow, 1949), entirely in Spark SQL.

Only scalars are collected to the driver, and all running totals are computed over sorted ranges, so this
scales to any number of sources and tolerates skew where one source holds most documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.sql import aggregate, array, double
from airstrata.llm.documents import KEY, WORD_PATTERN, repeat, select_texts
from airstrata.operators.joins import join_lookup, measure
from airstrata.operators.ordering import add_row_number, add_running_total
from airstrata.storage.checkpoints import checkpoint, checkpoint_with_metrics

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weights = Callable[[DataFrame], DataFrame]

# Decimal sums are exact in any order, so results are deterministic regardless of partitioning.
_DECIMAL_TYPE = "decimal(24, 9)"


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights to a small set of sources by name. None matches the null source; unlisted sources get 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the given weights round-robin to the sources, sorted in code-point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_number(sources, [], [F.asc_nulls_last("source")], "rank")
        return ranked.selectExpr(
            "* EXCEPT (rank)",
            f"{array(map(double, cycle))}[(rank - 1) % {len(cycle)}] AS weight",
        )

    return add_weights


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Allocate ``share`` of the total word count by weight and return ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed by weight
    (water-filling). Sources reach their cap in order of size per unit weight. Each prefix of capped sources implies
    a number of words per unit weight for the rest. The true value is the maximum of these, so no iteration is needed.
    """
    cap = f"{double(max_repeats)} * source_size"
    weighted = sources.selectExpr(
        "source",
        "source_size",
        f"CAST(greatest(weight, 0) AS {_DECIMAL_TYPE}) AS weight",
    )
    weighted, totals = checkpoint_with_metrics(
        weighted,
        words="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0)",
    )
    order = [F.expr("source_size / double(weight)"), "source"]
    cumulative = add_running_total(
        weighted.where("weight > 0"), [], order, "source_size", "words_through"
    )
    cumulative = add_running_total(cumulative, [], order, "weight", "weight_through")
    remaining_words = f"{double(share * totals['words'])} - {double(max_repeats)} * (words_through - source_size)"
    remaining_weight = f"double({totals['weight']:f} - weight_through + weight)"
    (words_per_weight,) = cumulative.selectExpr(
        f"coalesce(max(({remaining_words}) / {remaining_weight}), 0)"
    ).first()
    return weighted.selectExpr(
        "source",
        "source_size",
        f"least({cap}, {double(words_per_weight)} * weight) AS target",
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many times to sample each row so that every ``source`` approximates its target word count.

    Returns ``doc_id``, ``text_hash``, ``source``, ``size`` (word count), ``source_size``, ``target``, ``copies``
    and ``taken`` (words across all copies) for every row. A document is sampled once for each integer that the
    running total of expected copies, shifted by a seeded per-source offset, crosses at its row. Documents are
    sorted by size, so each source deviates from its target by less than the size of its largest document.

    Null is treated as a separate source, and null or negative weights as 0. Null, empty and blank texts have size 0
    and are never sampled. Long texts are not truncated. Duplicate rows and rows with null ids count like any other,
    and ties in size are broken by a seeded hash. Other columns are ignored, and empty input yields an empty result.
    """
    if share < 0 or max_repeats < 0:
        raise ValueError("share and max_repeats must not be negative")
    size_expr = f"bigint(regexp_count(text, {WORD_PATTERN})) AS size"
    doc_sizes = checkpoint(
        select_texts(docs, source="string").selectExpr(*KEY, "source", size_expr)
    )
    sources = checkpoint(aggregate(doc_sizes, ["source"], "sum(size) AS source_size"))
    targets = measure(source_targets(weights(sources), share, max_repeats))
    expected_copies = join_lookup(doc_sizes, targets, ["source"]).selectExpr(
        "*",
        f"CAST(if(size > 0, target / source_size, 0) AS {_DECIMAL_TYPE}) AS expected",
    )
    order = [F.desc("size"), F.xxhash64(F.lit(seed), *KEY), *KEY]
    cumulative = add_running_total(
        expected_copies, ["source"], order, "expected", "through"
    )
    offset_expr = f"pmod(xxhash64({int(seed)}, source), 1000000) * 0.000001"
    copies_expr = f"int(floor(through + {offset_expr}) - floor(through - expected + {offset_expr}))"
    return cumulative.selectExpr(
        *KEY,
        "source",
        "size",
        "source_size",
        "target",
        f"{copies_expr} AS copies",
        f"{copies_expr} * size AS taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Resample ``docs`` according to ``plan_mix``, preserving all columns. Copies keep their ``doc_id``."""
    keys = [*KEY, "source"]
    plan = plan_mix(docs, weights, share=share, max_repeats=max_repeats, seed=seed)
    return repeat(
        docs,
        aggregate(plan, keys, "count(1) AS present", "sum(copies) AS wanted"),
        keys,
    )
