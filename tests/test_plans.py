"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest

from airstrata.operators.reports import summarize_measures
from airstrata.plans import evaluation, ingest, kmeans
from airstrata.sources.readings import MEASURES, read_points


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def series_by_date(spark, data_dir):
    return summarize_measures(read_points(spark, data_dir), ["date"], MEASURES)


@pytest.mark.parametrize("job", [series_by_date, kmeans.feature_bounds])
def test_summaries_use_partial_aggregation_before_single_shuffle(
    spark, small_data, job
):
    _, map_side_plan = get_final_plan(job(spark, small_data)).split("Exchange")
    assert "partial_" in map_side_plan and "Generate" not in map_side_plan


def test_export_lines_are_shuffled_once_by_block(spark, small_data):
    plan = get_final_plan(ingest.scan_exports(spark, small_data))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert re.search(
        r"row_number\(\) windowspecdefinition\(file_id#\w+, block#\w+, line_no", plan
    )


def test_scans_prune_unused_columns(spark, small_data):
    plan = get_final_plan(evaluation.contingency(spark, small_data))
    assert "ReadSchema: struct<reading_id:bigint,ts:timestamp_ntz>" in plan
    assert "IsNotNull(ts)" in plan
