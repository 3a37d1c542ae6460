"""Tests for skew-safe joins, row numbering, top-N selection and medians."""

import random
import statistics
from itertools import accumulate, groupby, product

import pytest
from pyspark.sql import functions as F

from airstrata import limits
from airstrata.operators.joins import join_lookup, measure, cross_join
from airstrata.operators.ordering import (
    describe_values,
    find_oversized_groups,
    add_row_number_by_label,
    add_row_number,
    add_running_total,
    sessionize_by_state,
    top_n_per_group,
)
from tests.tables import assert_same_rows, make_df

GROUPS = ("hot", None, "pair", "lone")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = ["hot"] * 1500 + [None] * 300 + ["pair", "pair", "lone"]
    return [
        (group, row_id, float(rng.randrange(400)))
        for row_id, group in enumerate(groups)
    ]


@pytest.fixture
def table(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield make_df(spark, rows, "name string, id bigint, value double").repartition(5)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def rank_group_rows(rows, group):
    sorted_rows = sorted(
        (row for row in rows if row[0] == group), key=lambda row: (-row[2], row[1])
    )
    return [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, either_limits, table, rows, how
):
    mapping = {"hot": 1, None: 2, "absent": 3}
    expected = {
        "inner": [(*row, mapping[row[0]]) for row in rows if row[0] in mapping],
        "left": [(*row, mapping.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in mapping],
        "left_anti": [row for row in rows if row[0] not in mapping],
    }
    lookup = measure(make_df(spark, mapping.items(), "name string, number int"))
    assert_same_rows(join_lookup(table, lookup, ["name"], how), expected[how])


def test_salted_join_spreads_hot_key_across_partitions(spark, tiny_limits, table):
    joined_df = join_lookup(
        table, measure(make_df(spark, [("hot",)], "name string")), ["name"]
    )
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 1500 and max(partition_sizes) < 600


def test_size_estimate_includes_string_and_array_contents(spark, set_limits):
    set_limits({limits.BROADCAST_BYTES: 5000})
    schema = "note string, centers array<array<double>>"
    assert measure(
        make_df(spark, [("short", [[1.0]]), (None, None)], schema)
    ).fits_broadcast
    assert not measure(make_df(spark, [("long" * 2000, [])], schema)).fits_broadcast
    assert not measure(
        make_df(spark, [("", [[1.0] * 100] * 10)], schema)
    ).fits_broadcast


@pytest.mark.parametrize("partners", [0, 2, 11])
def test_cross_join_returns_cartesian_product(spark, tiny_limits, partners):
    joined_df = cross_join(spark.range(40), spark.range(partners).toDF("partner"))
    assert_same_rows(joined_df, product(range(40), range(partners)))


def test_row_numbers_are_consecutive_across_range_partitions(
    either_limits, table, rows
):
    numbered_df = add_row_number(table, ["name"], [F.desc("value"), "id"], "position")
    assert_same_rows(
        numbered_df, [row for group in GROUPS for row in rank_group_rows(rows, group)]
    )


def test_top_n_breaks_ties_and_keeps_small_groups(table, rows):
    top_df = top_n_per_group(table, ["name"], [F.desc("value"), "id"], 7, "place")
    assert_same_rows(
        top_df, [row for group in GROUPS for row in rank_group_rows(rows, group)[:7]]
    )


def test_medians_are_exact_across_range_partitions(either_limits, table, rows):
    values_by_group = {
        group: [row[2] for row in rows if row[0] == group] for group in GROUPS
    }
    agg_funcs = (len, min, statistics.fmean, statistics.median, max)
    expected = [
        (group, *(agg(values) for agg in agg_funcs))
        for group, values in values_by_group.items()
    ]
    assert_same_rows(describe_values(table, ["name"], "value"), expected)


def test_running_totals_and_row_numbers_by_label_span_ranges_and_blocks(
    table, rows, either_limits
):
    labeled_df = table.selectExpr("*", "nullif(int(value) % 3, 2) AS label")
    expected = []
    for group in GROUPS:
        group_rows = [row for row in rows if row[0] == group]
        ranks = {
            row: rank
            for rank, row in enumerate(
                sorted(group_rows, key=lambda row: row[2] % 3), start=1
            )
        }
        expected += [
            (row[1], total, ranks[row])
            for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
        ]
    totals_df = add_running_total(labeled_df, ["name"], ["id"], "value", "total")
    numbered_df = add_row_number_by_label(
        totals_df, ["name"], "label", "place", find_oversized_groups(table, ["name"])
    )
    assert_same_rows(numbered_df.select("id", "total", "place"), expected)


def test_sessions_span_block_boundaries(table, rows, either_limits):
    expected = []
    for group in GROUPS:
        group_rows = (row for row in rows if row[0] == group)
        runs = [
            (state, [row[1] // 2 for row in run])
            for state, run in groupby(group_rows, lambda row: int(row[2] < 5))
        ]
        for session_no, ((state, times), (next_state, _)) in enumerate(
            zip(runs, [*runs[1:], (None, [])]), start=1
        ):
            expected.append(
                (group, session_no, state, times[0], times[-1], len(times), next_state)
            )
    events_df = table.selectExpr("*", "id DIV 2 AS moment", "int(value < 5) AS state")
    assert_same_rows(
        sessionize_by_state(events_df, ["name"], "moment", "state"), expected
    )
