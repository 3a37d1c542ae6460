"""Tests for output directories, batch tables and resumable jobs."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from airstrata import limits
from airstrata.plans import kmeans, kmeans_sql, peaks, peaks_sql
from airstrata.storage.checkpoints import CHECKPOINT_DIR_KEY, shared_folder
from airstrata.storage.folders import Location
from airstrata.storage.tables import AppendTable, KeyedTable
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
    write_table,
)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash partway through a job."""


def inject_write_failure(monkeypatch, method_name, should_fail):
    """Patch a ``Location`` write method to raise ``SimulatedCrash`` when ``should_fail(path)`` is true."""
    original_write = getattr(Location, method_name)

    def write_or_fail(location, *args):
        if should_fail(location.path):
            raise SimulatedCrash
        original_write(location, *args)

    monkeypatch.setattr(Location, method_name, write_or_fail)


def make_fake_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_checkpoint_dir_is_read_from_session_config():
    session, checkpoint_dirs = make_fake_cluster_session(
        {CHECKPOINT_DIR_KEY: "hdfs:///checkpoints"}
    )
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///checkpoints"]


def test_cluster_requires_configured_checkpoint_dir():
    session, _ = make_fake_cluster_session({})
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(session)


def test_write_table_is_atomic_and_never_overwrites(spark, tmp_path):
    root = Location(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        (root / "table").write_table(spark.range(3).selectExpr("1 DIV (id - 2) AS id"))
    assert root.names() == []
    (root / "table").write_table(spark.range(3))
    with pytest.raises(FileExistsError):
        (root / "table").write_table(spark.range(5))
    assert (root / "table").read_table().count() == 3


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(Location(spark, str(tmp_path)), "id bigint")
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 10, 2):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert_same_rows(table.read(), [(0,), (1,), (2,), (10,)])
    assert_same_rows(table.read_last(), [(10,)])


def test_upsert_keeps_highest_version_after_compaction(spark, tmp_path):
    schema = "name string, version int"
    table = KeyedTable(
        Location(spark, str(tmp_path)), schema, keys=["name"], version=["version"]
    )
    for batch in range(10):
        table.upsert(
            batch,
            make_df(
                spark,
                [("rising", batch), ("falling", -batch), (None, batch % 4)],
                schema,
            ),
        )
    table.upsert(3, make_df(spark, [("replayed", 0)], schema))
    assert (table.location / "snapshots").names()
    assert_same_rows(table.read(), [("rising", 9), ("falling", 0), (None, 3)])


def test_network_job_resumes_from_saved_centers(
    spark, small_data, set_limits, tmp_path, monkeypatch
):
    set_limits({limits.BORDER_POINTS: 500})
    progress = Location(spark, str(tmp_path / "progress"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(
            patch, "write_json", lambda path: len(progress.names()) == 2
        )
        kmeans.kmeans_network_job(spark, small_data, tmp_path)
    assert_matches_sql(
        kmeans.kmeans_network_job(spark, small_data, tmp_path),
        small_data,
        kmeans_sql.NETWORK_LABELS,
    )
    assert len(progress.names()) > 2
    assert Location(spark, str(tmp_path / "labels")).names() == [
        f"cluster={n}" for n in (1, 2, 3, 4)
    ]
    with pytest.raises(ValueError, match="other settings"):
        kmeans.kmeans_network_job(spark, small_data, tmp_path, metric="cosine")


def test_survey_job_resumes_from_saved_decision_graph(
    spark, small_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "write_table", lambda path: path.endswith("labels"))
        peaks.density_peaks_survey_job(spark, small_data, tmp_path)
    monkeypatch.delattr("airstrata.operators.density_peaks.decision_graph")
    assert_matches_sql(
        peaks.density_peaks_survey_job(spark, small_data, tmp_path),
        small_data,
        peaks_sql.CLUSTERED_POINTS,
    )
    reclustered_df = peaks.density_peaks_by_threshold(
        spark, small_data, stored_graph=tmp_path / "decision_graph"
    )
    assert_matches_sql(reclustered_df, small_data, peaks_sql.CLUSTERS_BY_THRESHOLD)


def test_resumed_refresh_does_not_double_count_months(spark, tmp_path, monkeypatch):
    timestamps = [datetime(2023, 1 + i % 4 * 2, 1) for i in range(40)]
    rows = [
        (n, 1, ts, ts, n - 10.0, 90.0 - n, 101300.0, n * 7.0 % 50, 1.0, 1.0)
        for n, ts in enumerate(timestamps)
    ]
    data = write_table(tmp_path, "sensor_readings", rows)
    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "write_json", lambda path: "2023-05" in path)
        kmeans.kmeans_monthly_refresh(spark, data, output)
    for _ in range(2):
        assert_matches_sql(
            kmeans.kmeans_monthly_refresh(spark, data, output),
            data,
            kmeans_sql.MONTHLY_CENTERS,
        )


def test_incremental_refresh_processes_each_reading_once(spark, tmp_path):
    def make_reading(n, month):
        return (
            n,
            1,
            datetime(2023, month, 9),
            datetime(2023, 12, 1),
            n,
            50.0,
            101300.0,
            5.0,
            1.0,
            1.0,
        )

    initial_rows = [make_reading(1, 1), make_reading(2, 3), make_reading(3, 3)]
    results = []
    all_rows = [
        *initial_rows,
        make_reading(4, 1),
        make_reading(5, 2),
        make_reading(6, 3),
        make_reading(7, 4),
    ]
    for run, rows in enumerate([initial_rows, all_rows, all_rows]):
        (tmp_path / str(run)).mkdir()
        data = write_table(tmp_path / str(run), "sensor_readings", rows)
        results.append(
            kmeans.kmeans_monthly_refresh(spark, data, tmp_path / "out").collect()
        )
    assert results[2] == results[1] and results[1][:8] == results[0]
    assert sum(row.added for row in results[2]) == 4
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "late")).select("id"),
        [(4,), (5,), (6,)],
    )
    assert not any(
        name.startswith("scratch")
        for name in Location(spark, shared_folder(spark)).names()
    )


def test_extend_adds_new_points_without_changing_existing_labels(spark, tmp_path):
    def make_point(point_id, year, x):
        return point_id, date(year, 6, 1), [float(x), 0.0, 0.0, 0.0]

    rows = [
        make_point(i, 2023, x) for i, x in enumerate([0, 10, 20, 100, 110, 120])
    ] + [make_point(6, 2024, 30)]
    for run, input_rows in enumerate(
        [rows, [*rows, make_point(7, 2024, 61), make_point(8, 2024, 61)]]
    ):
        (tmp_path / str(run)).mkdir()
        data = write_table(tmp_path / str(run), "survey_points", input_rows)
        added_df = peaks.density_peaks_extend(spark, data, tmp_path / "out", clusters=2)
    assert_same_rows(added_df, [(6, 2, 10.0, 1), (7, 3, 39.0, 2), (8, 3, 39.0, 2)])
    labels_df = spark.read.parquet(str(tmp_path / "out" / "labels")).select(
        "id", "cluster"
    )
    assert sorted(collect_rows(labels_df)) == list(
        enumerate([1, 1, 1, 2, 2, 2, 1, 2, 2])
    )
