"""Tests for source mixing: targets against a reference reallocation, and systematic sampling guarantees."""

import math
import random
from collections import Counter, defaultdict

from airstrata.llm import queries
from airstrata.llm.mixing import mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import assert_same_rows

COLUMNS = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: (sum(sizes.values()) - sum(capped_targets.values()))
            * weight
            / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3.0 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_valid_mix(plan, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = [
        (i, source, len(split_words(text)), sizes[source], targets[source])
        for i, text, source in rows
    ]
    assert_same_rows(
        [
            (row.doc_id, row.source, row.size, row.source_size, row.target)
            for row in plan
        ],
        expected,
    )
    for row in plan:
        rows_by_source[row.source].append(row)
        rate = row.target / row.source_size if row.size else 0
        assert (
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
            and row.taken == row.copies * row.size
        )
    for source, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_job_meets_source_targets_within_tolerance(spark, medium_data):
    assert_valid_mix(
        queries.source_mix(spark, medium_data).collect(),
        read_rows(medium_data, "documents", "doc_id", "text", "source"),
    )


def test_handles_skew_capped_sources_and_edge_cases_regardless_of_partitioning(
    spark, either_limits
):
    rng = random.Random(1)
    counts = {
        "hot": 400,
        "B": 30,
        "a": 3,
        "é": 1,
        "\uff5e": 25,
        "😀": 60,
        "": 9,
        None: 20,
    }
    rows = [
        (n, "w " * rng.randint(1, 900), source)
        for source, count in counts.items()
        for n in range(count)
    ]
    rows += [(*row, "odd") for row in EDGE_CASE_ROWS] + [(1, None, "wordless")]
    plan = plan_mix(
        with_conflicting_columns(make_docs_df(spark, rows, COLUMNS)),
        queries.SOURCE_WEIGHTS,
    ).collect()
    assert_valid_mix(plan, rows)
    assert_same_rows(
        plan_mix(
            make_docs_df(spark, rows[::-1], COLUMNS).repartition(5),
            queries.SOURCE_WEIGHTS,
        ),
        plan,
    )


def test_respects_named_weights_share_and_seed(spark):
    docs_df = make_docs_df(
        spark,
        [
            (n, "one two", source)
            for source in ("a", None, "unnamed")
            for n in range(100)
        ],
        COLUMNS,
    )
    weights = named_weights({"a": 1, None: 4, "absent": 9})
    first, second = (
        [
            (row.source, row.doc_id)
            for row in mix_sources(docs_df, weights, share=0.5, seed=seed).collect()
        ]
        for seed in (1, 2)
    )
    assert (
        Counter(source for source, _ in first)
        == Counter(source for source, _ in second)
        == {"a": 30, None: 120}
    )
    assert Counter(first) != Counter(second)


def test_emits_planned_copies_and_preserves_columns(spark):
    rows = [(*row, "small") for row in EDGE_CASE_ROWS if row[0] != 6] + [
        (50, "w " * 500, "big")
    ] * 20
    docs_df = with_conflicting_columns(make_docs_df(spark, rows, COLUMNS))
    mixed_df = mix_sources(docs_df, queries.SOURCE_WEIGHTS)
    planned_copies = Counter()
    for row in plan_mix(docs_df, queries.SOURCE_WEIGHTS).collect():
        planned_copies[row.doc_id] += row.copies
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(row[0] for row in mixed_df.collect()) == planned_copies
        and planned_copies[8] == 6
        and 1 < planned_copies[50] < 20
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(make_docs_df(spark, [], COLUMNS), queries.SOURCE_WEIGHTS).count()
        == 0
    )
