"""Streaming jobs that incrementally update tables from sensor readings."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions.calendar import month_start
from airstrata.functions.sql import aggregate, array, elements, unpack_vector
from airstrata.operators.blocks import create_local_dataframe
from airstrata.operators.centers import assign_nearest, distance
from airstrata.operators.online import OnlineCenters
from airstrata.operators.reports import summarize_measures
from airstrata.operators.scoring import adjusted_rand_index
from airstrata.session import run_concurrently
from airstrata.sources.center_sets import SEASON_CENTERS
from airstrata.sources.readings import (
    DIMENSIONS,
    FEATURES,
    MEASURES,
    invalid_readings,
    to_points,
)
from airstrata.storage.checkpoints import checkpoint
from airstrata.storage.folders import Location
from airstrata.storage.tables import AppendTable, KeyedTable
from airstrata.streaming.feeds import for_each_batch, for_each_update


def latest_readings_table(folder: Location) -> KeyedTable:
    """Return the output table of ``keep_latest_readings``."""
    return KeyedTable(
        folder / "readings",
        "station_id bigint, ts timestamp_ntz, reading_id bigint, received_at timestamp_ntz, features array<double>",
        keys=["station_id", "ts"],
        version=["received_at", "reading_id"],
    )


def keep_latest_readings(
    feed: DataFrame, folder: Location, *, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate valid readings by station and timestamp, keeping the latest by ``received_at``.

    Stream order does not affect the result. Invalid readings go to ``quarantine`` and never replace existing rows.
    """
    readings = latest_readings_table(folder)
    quarantine = AppendTable(folder / "quarantine")

    def upsert_readings(batch_id: int, batch_df: DataFrame) -> None:
        valid_df = to_points(batch_df).selectExpr(
            "station_id", "ts", "id AS reading_id", "received_at", "features"
        )
        run_concurrently(
            folder.spark,
            lambda: readings.upsert(batch_id, valid_df),
            lambda: quarantine.append(batch_id, invalid_readings(batch_df)),
        )

    return for_each_batch(feed, folder, upsert_readings, interval)


def _assign_clusters(batch_df: DataFrame, centers: DataFrame) -> DataFrame:
    points = to_points(batch_df).selectExpr(
        "id", "station_id", "ts", "season", "features"
    )
    assigned = assign_nearest(points, centers, DIMENSIONS, ["set_id"])
    return assigned.selectExpr(
        "* EXCEPT (nearest)", "nearest.cluster AS cluster_no", "nearest.distance"
    )


def _pin_centers(folder: Location, centers: DataFrame) -> Location:
    """Save or validate a checksum of ``centers``. Changing them on restart would invalidate stored labels and totals."""
    return folder.claim(
        centers=centers.selectExpr(
            "count(1)", "bit_xor(xxhash64(set_id, cluster, center))"
        ).first()
    )


def labeled_readings_table(folder: Location) -> AppendTable:
    """Return the output table of ``label_readings``."""
    return AppendTable(
        folder / "labels",
        "reading_id bigint, set_id bigint, station_id bigint, cluster_no int, distance double",
    )


def label_readings(
    feed: DataFrame,
    folder: Location,
    centers: DataFrame,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming reading to ``labels`` with its nearest centre in each set of ``centers``."""
    table = labeled_readings_table(_pin_centers(folder, centers))

    def append_labels(batch_id: int, batch_df: DataFrame) -> None:
        labels = _assign_clusters(batch_df, centers)
        table.append(
            batch_id,
            labels.selectExpr(
                "id AS reading_id", "set_id", "station_id", "cluster_no", "distance"
            ),
        )

    return for_each_batch(feed, folder, append_labels, interval)


def center_drift_table(folder: Location) -> KeyedTable:
    """Return the output table of ``watch_center_drift``. ``sums`` holds running totals for incremental updates."""
    return KeyedTable(
        folder / "drift",
        """set_id bigint, cluster_no int, month_start date, members bigint, mean_distance double, drift double,
        sums struct<features: array<double>, distance: double>""",
        keys=["set_id", "cluster_no", "month_start"],
        version=["members"],
    )


def watch_center_drift(
    feed: DataFrame,
    folder: Location,
    centers: DataFrame,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Track, per month, each centre's mean distance to its members and its distance to their centroid (drift)."""
    table = center_drift_table(_pin_centers(folder, centers))
    fixed_centers = centers.withColumnRenamed("cluster", "cluster_no")
    feature_sums = array(f"sum({value})" for value in elements("features", DIMENSIONS))
    agg_exprs = [
        "sum(members) AS members",
        f"{feature_sums} AS features",
        "sum(distance) AS distance",
    ]

    def upsert_drift(batch_id: int, batch_df: DataFrame) -> None:
        if batch_id < table.next_batch():
            return
        assigned = _assign_clusters(batch_df, centers).selectExpr(
            "*", f"{month_start('ts')} AS month_start", "1 AS members"
        )
        batch_totals = checkpoint(aggregate(assigned, table.keys, *agg_exprs))
        existing = table.winners(
            table.versions().join(batch_totals, table.keys, "left_semi")
        )
        totals = aggregate(
            batch_totals.unionByName(existing.select(*table.keys, "members", "sums.*")),
            table.keys,
            *agg_exprs,
        )
        with_means = totals.join(fixed_centers, ["set_id", "cluster_no"]).selectExpr(
            "*",
            "transform(features, total -> total / members) AS mean",
            "distance / members AS mean_distance",
        )
        with_drift = with_means.withColumn(
            "drift", distance("center", "mean", DIMENSIONS)
        )
        table.upsert(
            batch_id,
            with_drift.selectExpr(
                *table.keys,
                "members",
                "mean_distance",
                "drift",
                "struct(features, distance) AS sums",
            ),
        )

    return for_each_batch(feed, folder, upsert_drift, interval)


def daily_series_table(folder: Location) -> KeyedTable:
    """Return the output table of ``keep_daily_series``."""
    return KeyedTable(
        folder / "daily_series",
        "date date, measure string, n bigint, min_value double, mean_value double, max_value double",
        keys=["date", "measure"],
        version=["n"],
    )


def keep_daily_series(
    feed: DataFrame, folder: Location, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily min, mean and max of the six measures. Late readings update the rows for their date."""
    daily_stats = summarize_measures(to_points(feed), ["date"], MEASURES)
    return for_each_update(
        daily_stats, folder, daily_series_table(folder).upsert, interval
    )


def season_scores_table(folder: Location) -> AppendTable:
    """Return the output table of ``keep_season_score``, which holds one full snapshot per batch."""
    return AppendTable(
        folder / "scores",
        "set_id bigint, cluster_no int, season int, n bigint, ari double",
    )


def keep_season_score(
    feed: DataFrame,
    folder: Location,
    centers: DataFrame,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Write cumulative counts by centre and season after each batch, with each set's adjusted Rand index."""
    table = season_scores_table(_pin_centers(folder, centers))

    def append_scores(batch_id: int, batch_df: DataFrame) -> None:
        if table.folder_of(batch_id).exists():
            return
        keys = ["set_id", "cluster_no", "season"]
        counts = (
            _assign_clusters(batch_df, centers)
            .selectExpr(*keys, "1 AS n")
            .unionByName(table.read_last().drop("ari"))
        )
        contingency = checkpoint(aggregate(counts, keys, "sum(n) AS n"))
        scores = adjusted_rand_index(contingency, ["set_id"], "cluster_no", "season")
        table.append(
            batch_id, contingency.join(scores.select("set_id", "ari"), "set_id")
        )

    return for_each_batch(feed, folder, append_scores, interval)


def read_learned_centers(
    folder: Location, start: Sequence[Sequence[float]] = SEASON_CENTERS
) -> DataFrame:
    """Return the latest centres from ``learn_centers``, with the number of readings assigned to each."""
    rows = _load_latest_state(folder / "centers", start).rows()
    return create_local_dataframe(folder.spark, rows, OnlineCenters.COLUMNS).selectExpr(
        "cluster", "members", *unpack_vector("center", FEATURES)
    )


def learn_centers(
    feed: DataFrame,
    folder: Location,
    *,
    start: Sequence[Sequence[float]] = SEASON_CENTERS,
    interval: str | None = None,
) -> StreamingQuery:
    """Run online k-means. After each batch, update each centre to the mean of all readings assigned to it so far."""
    state_dir = folder.claim(start=OnlineCenters.starting_at(start).centers) / "centers"

    def update_centers(batch_id: int, batch_df: DataFrame) -> None:
        state_file = state_dir / f"{batch_id:012d}.json"
        if not state_file.exists():
            state_file.write_json(
                asdict(_load_latest_state(state_dir, start).absorb(to_points(batch_df)))
            )

    return for_each_batch(feed, folder, update_centers, interval)


def _load_latest_state(
    state_dir: Location, start: Sequence[Sequence[float]]
) -> OnlineCenters:
    file_names = state_dir.names()
    return (
        OnlineCenters(**(state_dir / file_names[-1]).read_json())
        if file_names
        else OnlineCenters.starting_at(start)
    )
