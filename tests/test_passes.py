"""Tests for k-means on tables that far exceed the border point limit."""

import numpy as np

from airstrata import limits
from airstrata.functions.metrics import NAMED_METRICS
from airstrata.operators import kmeans, passes
from airstrata.operators.lloyd import Block, KMeansRun
from tests.tables import make_points_df


def test_multiple_passes_share_one_scan_and_match_full_runs(
    spark, set_limits, monkeypatch
):
    set_limits({limits.BORDER_POINTS: 20})
    vectors = np.random.default_rng(3).normal(5, 400, size=(6000, 3)).round()

    def fit_locally(initial_centers, metric):
        run = KMeansRun(initial_centers, metric)
        run.finish_on(Block.unweighted(vectors.T))
        return run

    runs = [
        KMeansRun(fit_locally(vectors[:4], metric).history[-12:][0], metric)
        for metric in NAMED_METRICS.values()
    ]
    expected = [fit_locally(run.centers, run.metric).history for run in runs]
    scan_flags = []
    completed_passes = []
    original_map_blocks = passes.map_blocks

    def record_scans(df, *args):
        scan_flags.append("block" in df.columns)
        return original_map_blocks(df, *args)

    monkeypatch.setattr(passes, "map_blocks", record_scans)
    kmeans.fit(
        make_points_df(spark, dict(enumerate(vectors.tolist()))),
        runs,
        after_pass=lambda: completed_passes.append(True),
    )
    assert [run.history for run in runs] == expected
    assert sum(scan_flags) < len(completed_passes)
