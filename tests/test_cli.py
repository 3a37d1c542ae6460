"""End-to-end CLI tests that run jobs on synthetic delimited files and check the output tables."""

import pytest

from airstrata import cli
from airstrata.storage.folders import Location
from tests.tables import assert_same_rows

# One well-separated weather cluster per season, each with its density peak at the middle reading.
SEASONAL_FILE = "time;temperature;humidity;pressure;pm1;pm25;pm10\n" + "".join(
    f"2023-{month}-{day}T12:00:00;{month * 20 + day * 10};50;100000;5;6;7\n"
    for month in (1, 4, 7, 10)
    for day in (1, 2, 3)
)


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "year.csv").write_text(SEASONAL_FILE)

    def run_job(job, *options):
        cli.main(
            [
                job,
                str(tmp_path / "exports"),
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        return Location(spark, str(tmp_path / "out"))

    return run_job


def test_density_peaks_job_writes_all_output_tables(run):
    output = run(
        "density_peaks_job", "--cutoff", "12", "--count-self", "--plots", "per_file"
    )
    assert output.names() == [
        "decision_graph",
        "listing",
        "plots",
        "quarantine",
        "scores",
    ]
    assert_same_rows(
        (output / "scores")
        .read_table()
        .select("points", "correct", "unassigned", "ari"),
        [(12, 12, 0, 1.0)],
    )
    centers_df = (output / "decision_graph").read_table().where("is_center")
    assert_same_rows(centers_df.select("id", "rho"), [(1, 3), (4, 3), (7, 3), (10, 3)])
    plots = output / "plots"
    totals = {
        name: (plots / name).read_table().selectExpr("sum(n)").first()[0]
        for name in plots.names()
    }
    assert totals == {
        "by_season": 4 * 12,
        "by_cluster": 5 * 12,
        "by_day": 6 * 12,
        "dust": 3 * 12,
    }


def test_kmeans_job_accepts_metrics_clusters_and_seed_options(run):
    output = run(
        "kmeans_job",
        "--metrics",
        "cityblock",
        "cosine",
        "--clusters",
        "12",
        "--seed",
        "7",
        "--plots",
        "none",
    )
    assert output.names() == ["centers", "listing", "quarantine", "scores"]
    listing_df = (output / "listing").read_table()
    centers_df = (output / "centers").read_table()
    assert_same_rows(
        listing_df.select("metric", "position"),
        [(name, n + 1) for name in ("cityblock", "cosine") for n in range(12)],
    )
    assert centers_df.count() == 24
    assert_same_rows(
        centers_df.where("members > 0").select("metric", "cluster", "members"),
        listing_df.groupBy("metric", "cluster").count(),
    )


def test_report_output_table_defaults_to_job_name(run):
    assert (run("infer_column_types") / "infer_column_types").read_table().count() == 7


def test_streaming_job_processes_available_files(run):
    assert (
        run("load_exports", "--files-per-batch", "1") / "readings"
    ).read_table().count() == 12


def test_every_job_has_help_text(capsys):
    for job in [*cli.BATCH_JOBS.values(), *cli.STREAM_JOBS]:
        with pytest.raises(SystemExit):
            cli.main([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "kmeans_job" in capsys.readouterr().out
