"""Tests for streaming jobs with out-of-order input and a restart after a crash.

All readings and export lines, including the malformed ones, are synthetic.
"""

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from airstrata import limits
from airstrata.sources.tables import SCHEMAS
from airstrata.storage.folders import Location
from airstrata.streaming import density, exports, readings
from airstrata.streaming.feeds import read_export_stream, read_table_stream
from tests import brute_force
from tests.tables import make_arrow_table, assert_same_rows, make_df
from tests.test_plans import get_final_plan

JANUARY = datetime(2023, 1, 5, 12)
JULY = datetime(2023, 7, 5, 12)


def make_reading(reading_id, ts, received_month, temperature):
    return (
        reading_id,
        1,
        ts,
        datetime(2023, received_month, 20),
        temperature,
        50.0,
        100_000.0,
        10.9,
        1.0,
        2.0,
    )


INPUT_BATCHES = [
    [
        make_reading(1, JULY, 9, 20.0),
        make_reading(2, JANUARY, 1, -4.0),
        make_reading(3, None, 1, 0.0),
    ],
    [make_reading(4, JULY, 7, 26.0), make_reading(5, JANUARY, 12, float("nan"))],
    [make_reading(6, None, 1, 0.0)],
    [make_reading(7, JANUARY, 1, 2.0)],
]
COLD = [0.0, 50.0, 1000.0, 10.0]
WARM = [20.0, 50.0, 1000.0, 10.0]


class StreamHarness:
    """Manages the landing and output directories of a streaming job under test."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.landing = root / "landing"
        self.output = Location(spark, str(root / "output"))
        self.landing.mkdir()

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
        commits_dir = self.root / "output" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def replay(
        self, job, *args, table="sensor_readings", deliveries=INPUT_BATCHES, **kwargs
    ):
        """Run a job on the first two input batches, simulate a crash, and restart it once the rest have landed."""
        for batch_id, rows in enumerate(deliveries):
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[table]),
                self.landing / f"{batch_id}.parquet",
            )
            if batch_id in (1, len(deliveries) - 1):
                stream_df = read_table_stream(
                    self.spark, self.landing, table, files_per_batch=1
                )
                job(stream_df, self.output, *args, **kwargs).awaitTermination()
                self.lose_last_commit()
        return self.output


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def centers(spark):
    return make_df(
        spark,
        [(9, 1, COLD), (9, 2, WARM)],
        "set_id bigint, cluster int, center array<double>",
    )


@pytest.fixture(params=[limits.COLLECTED_ROWS.default, 1])
def collected_rows(request, set_limits):
    set_limits({limits.COLLECTED_ROWS: request.param})


def test_keeps_last_received_reading_and_quarantines_invalid_rows(feed):
    output = feed.replay(readings.keep_latest_readings)
    assert_same_rows(
        readings.latest_readings_table(output).read().select("ts", "reading_id"),
        [(JANUARY, 7), (JULY, 1)],
    )
    quarantine_df = (output / "quarantine").read_table().select("reading_id", "reason")
    assert_same_rows(quarantine_df, [(3, "ts"), (5, "temperature"), (6, "ts")])


def test_labels_each_valid_reading_exactly_once(feed, centers, collected_rows):
    labels_df = readings.labeled_readings_table(
        feed.replay(readings.label_readings, centers)
    ).read()
    assert_same_rows(
        labels_df.drop("set_id", "station_id"),
        [(1, 2, 0.0), (2, 1, 4.0), (4, 2, 6.0), (7, 1, 2.0)],
    )
    with pytest.raises(ValueError, match="other settings"):
        feed.replay(
            readings.label_readings,
            centers.selectExpr("set_id", "3 - cluster AS cluster", "center"),
        )


def test_late_readings_update_monthly_drift(feed, centers, collected_rows):
    drift_df = (
        readings.center_drift_table(feed.replay(readings.watch_center_drift, centers))
        .read()
        .drop("sums")
    )
    assert_same_rows(
        drift_df,
        [(9, 1, date(2023, 1, 1), 2, 3.0, 1.0), (9, 2, date(2023, 7, 1), 2, 3.0, 3.0)],
    )


def test_late_readings_update_daily_aggregates(feed):
    series_df = readings.daily_series_table(
        feed.replay(readings.keep_daily_series)
    ).read()
    assert series_df.count() == 12
    assert_same_rows(
        series_df.where("measure = 'temperature'").drop("measure"),
        [(JANUARY.date(), 2, -4.0, -1.0, 2.0), (JULY.date(), 2, 20.0, 23.0, 26.0)],
    )


def test_season_score_is_published_after_each_batch(feed, centers, collected_rows):
    scores_table = readings.season_scores_table(
        feed.replay(readings.keep_season_score, centers)
    )
    assert scores_table.batches() == [0, 1, 2, 3]
    assert_same_rows(scores_table.read_last(), [(9, 1, 1, 2, 1.0), (9, 2, 3, 2, 1.0)])
    with pytest.raises(ValueError, match="other settings"):
        feed.replay(readings.keep_season_score, centers.where("cluster = 1"))


def test_online_centers_equal_mean_of_assigned_readings(feed):
    initial_centers = [COLD, WARM, [99.0] * 4]
    centers_df = readings.read_learned_centers(
        feed.replay(readings.learn_centers, start=initial_centers)
    )
    assert_same_rows(
        centers_df.select("cluster", "members", "temperature"),
        [(1, 2, -1.0), (2, 2, 23.0), (3, 0, 99.0)],
    )
    with pytest.raises(ValueError, match="other settings"):
        feed.replay(readings.learn_centers, start=initial_centers[:2])


def test_new_points_increase_density_of_existing_points(feed):
    points = brute_force.make_edge_case_points(seed=25, count=150, dimensions=4)
    rows = [(point, None, vector) for point, vector in sorted(points.items())] + [
        (0, None, [1.0, None])
    ]
    batches = [rows[:70], rows[70:145], rows[145:]]
    output = feed.replay(
        density.keep_local_density, table="survey_points", deliveries=batches, cutoff=6
    )
    rho = Counter(point for point, _, _ in brute_force.pairs_within_cutoff(points, 6))
    assert_same_rows(
        density.open_density_table(output).read().select("id", "rho"),
        [(point, rho[point]) for point in points],
    )
    assert (output / "densities" / "changes" / "batch=2").read_table().count() < len(
        points
    )


def test_density_stores_coordinates_and_region_given_duplicate_and_invalid_points(feed):
    base = [-1.0, 2.0, 0.0, 0.0]
    near = [3.0, 4.0, 0.0, 0.0]
    far = [5000.0, -1.0, 0.0, 0.0]
    first_batch = [
        (1, None, base),
        (1, None, base),
        (2, None, near),
        (7, None, None),
        (8, None, []),
    ]
    last_batch = [
        (2, None, near),
        (3, None, far),
        (9, None, [0.0, None, 0.0, float("nan")]),
    ]
    output = feed.replay(
        density.keep_local_density,
        table="survey_points",
        deliveries=[first_batch, [], last_batch],
    )
    expected = [
        (1, base, -1.0, 2.0, "r_-1_0", 3),
        (2, near, 3.0, 4.0, "r_0_0", 4),
        (3, far, 5000.0, -1.0, "r_1_-1", 0),
    ]
    assert_same_rows(density.open_density_table(output).read(), expected)


def test_density_read_prunes_features_column(spark, feed):
    table = density.open_density_table(feed.output)
    for batch, rho in enumerate([2, None, 5, 3]):
        table.upsert(
            batch,
            make_df(
                spark,
                [(point, [0.0] * 4, 0.0, 0.0, "r", rho) for point in (1, None)],
                table.schema,
            ),
        )
    density_df = table.read().select("id", "rho")
    assert "features" not in get_final_plan(density_df)
    assert_same_rows(density_df, [(1, 5), (None, 5)])


def test_density_update_prunes_distant_region_partitions(spark, feed):
    def ingest_points(file_name, *x_coords):
        rows = [(int(x), None, [x, 0.0, 0.0, 0.0]) for x in x_coords]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["survey_points"]), feed.landing / file_name
        )
        density.keep_local_density(
            read_table_stream(spark, feed.landing, "survey_points"), feed.output
        ).awaitTermination()

    ingest_points("first", -1.0, 100_000.0)
    changes_dir = feed.root / "output" / "densities" / "changes"
    (distant_file,) = changes_dir.glob("batch=0/region=r_24_0/*.parquet")
    distant_file.write_bytes(b"damaged on purpose, so that reading it would fail")
    ingest_points("second", 1.0)
    assert_same_rows(
        spark.read.parquet(str(changes_dir / "batch=1")).select("id", "rho"),
        [(-1, 1), (1, 1)],
    )


def test_exports_are_loaded_exactly_once_using_per_file_headers(spark, feed):
    files = {
        "plain": "time;temperature;humidity;pressure;pm1;pm25;pm10\nn/a\n2023-01-01T00:00:00;1;2;300;4;5;6",
        "no_header": "2023-01-01T00:00:00;1;2;300;4;5;6\n2023-01-01T00:00:00;1;2;300;4;5;6",
        "reversed": "pm10;pm25;pm1;pressure;humidity;temperature;time\n1;2;3;400;5;6;2023-07-01T00:00:00",
    }
    for name, content in files.items():
        (feed.landing / name).write_text(content)
        exports.load_exports(
            read_export_stream(spark, feed.landing), feed.output
        ).awaitTermination()
        feed.lose_last_commit()
    name = "substring_index(file_id, '/', -1)"
    loaded_df = (
        exports.loaded_readings_table(feed.output)
        .read()
        .selectExpr(name, "id", "features")
    )
    assert_same_rows(
        loaded_df, [("plain", 1, [1, 2, 3, 4]), ("reversed", 0, [6, 5, 4, 3])]
    )
    assert_same_rows(
        (feed.output / "quarantine").read_table().selectExpr(name, "id"),
        [("plain", 0), ("no_header", 0)],
    )
