"""K-means jobs over readings from the entire sensor network."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from airstrata.defaults import CLUSTERS, EMBEDDING_CLUSTERS, TRAINING_END
from airstrata.functions.calendar import SEASONS, month_start
from airstrata.functions.metrics import (
    EUCLIDEAN,
    NAMED_METRICS,
    MetricLike,
    as_metric,
    scaled_euclidean,
)
from airstrata.functions.numbers import to_bigint
from airstrata.functions.sql import (
    aggregate,
    array,
    double,
    elements,
    matrix,
    text,
    unpack_vector,
    unpivot,
)
from airstrata.operators.blocks import create_local_dataframe
from airstrata.operators.centers import (
    CenterSet,
    map_center_set_batches,
    mean_vector,
    nearest_fixed_cluster,
)
from airstrata.operators.kmeans import (
    TOTAL_COST,
    fit,
    fit_groups,
    model_centers,
    trace_convergence,
)
from airstrata.operators.lloyd import KMeansRun, UpdateRules
from airstrata.operators.online import OnlineCenters
from airstrata.operators.scoring import (
    adjusted_rand_index,
    count_cells,
    collect_cells,
    matched_class_expr,
    count_where_expr,
    score_clusters,
    with_ari,
)
from airstrata.operators.starts import feature_ranges, collect_first_vectors
from airstrata.plans.distances import CANBERRA
from airstrata.session import run_concurrently
from airstrata.sources.center_sets import SEASON_CENTERS, read_centers
from airstrata.sources.readings import (
    DIMENSIONS,
    FEATURES,
    WEATHER,
    invalid_readings,
    read_points,
    to_points,
)
from airstrata.sources.tables import read_table
from airstrata.sources.vectors import EMBEDDINGS
from airstrata.storage.checkpoints import checkpoint
from airstrata.storage.folders import (
    Location,
    output_folder,
    resumable_folder,
    scratch_folder,
)
from airstrata.storage.tables import AppendTable

Centers = Sequence[Sequence[float]]

FEATURE_SETS = {
    "all": FEATURES,
    "weather": WEATHER,
    "temperature_pm1": ("temperature", "pm1"),
}

_CENTER_COLUMNS = ("cluster", "members", *unpack_vector("center", FEATURES))


def _feature_stddevs(points: DataFrame) -> list[float]:
    """Return each feature's population standard deviation, which is exactly 0 for a constant feature."""
    stddev_exprs = (
        f"if(min({col}) < max({col}), stddev_pop({col}), 0)"
        for col in elements("features", DIMENSIONS)
    )
    return list(points.selectExpr(*stddev_exprs).first())


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range per station, with the integer bounds used to sample initial centers."""
    unpivot_expr = unpivot(
        [
            f"{text(feature)} AS feature",
            f"smallest[{i}] AS min_value",
            f"largest[{i}] AS max_value",
            f"{to_bigint(f'lo[{i}]')} AS lo",
            f"{to_bigint(f'hi[{i}]')} AS hi",
        ]
        for i, feature in enumerate(FEATURES)
    )
    ranges = feature_ranges(read_points(spark, data_dir), ["station_id"], DIMENSIONS)
    return ranges.selectExpr("station_id", unpivot_expr)


def kmeans_season_table(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = CLUSTERS,
    max_updates: int = 5,
) -> DataFrame:
    """Build a cluster-by-season contingency table from a short k-means run initialized with the first readings."""
    points = read_points(spark, data_dir)
    initial_centers = collect_first_vectors(points, clusters)
    models = fit(
        points,
        (
            [KMeansRun(initial_centers, rules=UpdateRules(max_updates))]
            if initial_centers
            else []
        ),
        "season",
    )
    grid = model_centers(models, "cells").selectExpr(
        "cluster", "cells", f"explode({array(SEASONS)}) AS season"
    )
    return grid.selectExpr(
        "cluster",
        "season",
        f"{count_where_expr('cell.cluster = cluster AND cell.truth = season')} AS n",
    )


def kmeans_network_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    start: Centers = SEASON_CENTERS,
    metric: MetricLike = "euclidean",
) -> DataFrame:
    """Fit one model on all readings, match its clusters to seasons, score it and label every reading.

    Checkpoints the centers to ``progress`` after every pass, and writes ``quarantine``, ``centers``,
    ``score`` and ``labels`` (partitioned by cluster). A rerun with the same ``output`` resumes from
    the latest checkpoint and returns the same rows as an uninterrupted run.
    """
    run = KMeansRun(start, as_metric(metric))
    folder = resumable_folder(
        spark,
        output,
        "kmeans_network_job",
        input=data_dir,
        start=start,
        metric=run.metric.name,
    )
    readings = read_table(spark, data_dir, "sensor_readings")
    points = to_points(readings)
    model = score_clusters(
        _fit_with_checkpoints(points, run, folder / "progress"), SEASONS
    )
    matches, ari = model.select("choices", "ari").first()
    labels = points.withColumn(
        "cluster", nearest_fixed_cluster(run.centers, run.metric)
    ).selectExpr(
        "id AS reading_id",
        "season",
        "cluster",
        f"{matched_class_expr('cluster', SEASONS, array(matches))} AS matched_season",
        f"{double(ari)} AS ari",
    )
    tables = {
        "quarantine": invalid_readings(readings),
        "centers": model_centers(model).selectExpr(*_CENTER_COLUMNS, "cost"),
        "score": model.drop("run", "centers", "members", "costs"),
    }
    saved_labels, _ = run_concurrently(
        spark,
        lambda: (folder / "labels").load_or_save(
            labels.schema, lambda: labels, ["cluster"]
        ),
        lambda: folder.write_tables(
            {name: df for name, df in tables.items() if not (folder / name).exists()}
        ),
    )
    return saved_labels.selectExpr(*labels.columns)


def _fit_with_checkpoints(
    points: DataFrame, run: KMeansRun, checkpoint_dir: Location
) -> DataFrame:
    if checkpoint_files := checkpoint_dir.names():
        run.restore((checkpoint_dir / checkpoint_files[-1]).read_json())

    def save_checkpoint() -> None:
        (checkpoint_dir / f"{len(checkpoint_dir.names()):06d}.json").write_json(
            run.state()
        )

    return fit(points, [run], "season", after_pass=save_checkpoint)


def sweep_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Centers = SEASON_CENTERS,
    metrics: Sequence[MetricLike] = tuple(NAMED_METRICS),
) -> DataFrame:
    """Run k-means per distance metric from the same initial centers, and score each run against the seasons."""
    runs = [KMeansRun(start, as_metric(metric)) for metric in metrics]
    models = with_ari(fit(read_points(spark, data_dir), runs, "season"))
    return model_centers(models, "run", "updates", "converged", "ari").selectExpr(
        f"{array(text(run.metric.name) for run in runs)}[run] AS metric",
        *_CENTER_COLUMNS,
        "updates",
        "converged",
        "ari",
    )


def kmeans_custom_metric(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Centers = SEASON_CENTERS,
    metric: MetricLike = CANBERRA,
) -> DataFrame:
    """Run k-means with a custom distance metric."""
    model = fit(read_points(spark, data_dir), [KMeansRun(start, as_metric(metric))])
    return model_centers(model, "updates", "converged").selectExpr(
        *_CENTER_COLUMNS, "updates", "converged"
    )


def kmeans_start_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run k-means from each stored center set to compare initializations by cost and ARI against the seasons.

    Writes ``centers``.
    """

    def fit_center_sets(center_sets: Sequence[CenterSet]) -> DataFrame:
        metadata = [
            {"run": run, "numbers": cs.clusters, **cs.key}
            for run, cs in enumerate(center_sets)
        ]
        fitted = fit(
            read_points(spark, data_dir),
            [KMeansRun(cs.centers) for cs in center_sets],
            "season",
        )
        return with_ari(fitted).join(
            create_local_dataframe(
                spark, metadata, "run int, set_id bigint, numbers array<int>"
            ),
            "run",
        )

    models = map_center_set_batches(
        read_centers(spark, data_dir, only_in_use=False), ["set_id"], fit_center_sets
    )
    centers = model_centers(models, "set_id", "numbers[place] AS cluster_no").drop(
        "cluster"
    )
    (output_folder(spark, output, "kmeans_start_sets") / "centers").write_table(
        centers.hint("rebalance")
    )
    return models.selectExpr(
        "set_id",
        "size(centers) AS k",
        "size(array_remove(members, 0L)) AS clusters",
        "updates",
        "converged",
        f"{TOTAL_COST} AS cost",
        "ari",
    )


def kmeans_per_station(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    start: Centers = SEASON_CENTERS,
) -> DataFrame:
    """Fit a separate model for each station, regardless of its size. Writes ``centers``, sorted by station."""
    points = read_points(spark, data_dir)
    initial_centers = (
        points.select("station_id")
        .distinct()
        .selectExpr("*", f"{matrix(start)} AS start")
    )
    models = fit_groups(points, ["station_id"], initial_centers, [EUCLIDEAN])
    centers = model_centers(models, "station_id", "updates", "converged").selectExpr(
        "station_id", *_CENTER_COLUMNS, "updates", "converged"
    )
    folder = output_folder(spark, output, "kmeans_per_station")
    return (folder / "centers").save(centers.sortWithinPartitions("station_id"))


def kmeans_standardized(
    spark: SparkSession, data_dir: str, *, start: Centers = SEASON_CENTERS
) -> DataFrame:
    """Run k-means with features scaled to unit variance, so that high-variance features don't dominate."""
    points = read_points(spark, data_dir)
    model = with_ari(
        fit(
            points,
            [KMeansRun(start, scaled_euclidean(_feature_stddevs(points)))],
            "season",
        )
    )
    return model_centers(model, "ari").selectExpr(*_CENTER_COLUMNS, "ari")


def sweep_feature_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Centers = SEASON_CENTERS,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Run k-means on several feature subsets to find which features best separate the seasons."""
    feature_indices = [
        sorted(map(FEATURES.index, features)) for features in feature_sets.values()
    ]
    runs = [
        KMeansRun(start, scaled_euclidean([i in subset for i in range(DIMENSIONS)]))
        for subset in feature_indices
    ]
    return model_centers(
        with_ari(fit(read_points(spark, data_dir), runs, "season")), "run", "ari"
    ).selectExpr(
        f"{array(map(text, feature_sets))}[run] AS feature_set",
        "cluster",
        "members",
        f"transform({array(map(array, feature_indices))}[run], used -> center[used]) AS center",
        "ari",
    )


def kmeans_convergence_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Centers = SEASON_CENTERS,
    metric: MetricLike = "euclidean",
) -> DataFrame:
    """Report the number of reassigned readings and the cost at each k-means iteration."""
    return trace_convergence(
        read_points(spark, data_dir), KMeansRun(start, as_metric(metric))
    ).withColumnRenamed("step", "round_no")


def kmeans_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    start: Centers = SEASON_CENTERS,
) -> DataFrame:
    """Update the centers incrementally, using only each new month's readings and the saved state.

    Checkpoints the centers and counts to ``months`` after each month, and records the reading ids in ``counted``.
    A rerun with the same ``output`` resumes after the last checkpointed month. Checkpointed months are never
    recomputed: their late-arriving readings are appended exactly once to the ``late`` table.
    """
    folder = resumable_folder(spark, output, "kmeans_monthly_refresh", start=start)
    state_dir = folder / "months"
    processed_ids = AppendTable(folder / "counted", "id bigint")
    states = {
        name.removesuffix(".json"): OnlineCenters(**(state_dir / name).read_json())
        for name in state_dir.names()
    }
    points = read_points(spark, data_dir).selectExpr(
        "id", f"string({month_start('ts')}) AS month", "features"
    )
    state = OnlineCenters.starting_at(start)
    if states:
        late_arrivals = AppendTable(
            folder / "late", "id bigint, month string, features array<double>"
        )
        seen_ids = processed_ids.read().union(late_arrivals.read().select("id"))
        late_arrivals.add(
            points.where(f"month <= {text(max(states))}").join(
                seen_ids, "id", "left_anti"
            )
        )
        points, state = (
            points.where(f"month > {text(max(states))}"),
            states[max(states)],
        )
    processed_ids.add(
        (
            points.join(processed_ids.read(), "id", "left_anti")
            if processed_ids.batches()
            else points
        ).select("id")
    )

    # Stage the points partitioned by month in a single scan, so that each step reads only its own partition.
    with scratch_folder(spark) as scratch:
        staging_dir = scratch / "points"
        staged_points = staging_dir.save(
            points.drop("id").hint("rebalance", "month"), ["month"]
        )
        for month in (name.removeprefix("month=") for name in staging_dir.names()):
            states[month] = state = state.absorb(
                staged_points.where(f"month = {text(month)}")
            )
            (state_dir / f"{month}.json").write_json(asdict(state))

    rows = [
        {"month": month, **row}
        for month, state in states.items()
        for row in state.rows()
    ]
    return create_local_dataframe(
        spark, rows, f"month string, {OnlineCenters.COLUMNS}"
    ).selectExpr(
        "date(month) AS month_start",
        "cluster",
        "added",
        "members",
        *unpack_vector("center", FEATURES),
    )


def kmeans_long_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = EMBEDDING_CLUSTERS,
    metric: MetricLike = "cosine",
) -> DataFrame:
    """Run k-means on embeddings, initialized with the first vectors, and score the clusters against class labels."""
    points = EMBEDDINGS.read_points(spark, data_dir)
    initial_centers = collect_first_vectors(points, clusters)
    if not initial_centers:
        return points.selectExpr(
            "id AS vec_id", "int(NULL) AS cluster", "double(NULL) AS ari"
        )
    run = KMeansRun(initial_centers, as_metric(metric))
    fit(points, [run])
    labeled = checkpoint(
        points.select(
            "id",
            "label",
            nearest_fixed_cluster(run.centers, run.metric).alias("cluster"),
        )
    )
    ari = (
        adjusted_rand_index(
            count_cells(labeled, [], "cluster", "label"), [], "cluster", "label"
        )
        .first()
        .ari
    )
    return labeled.selectExpr("id AS vec_id", "cluster", f"{double(ari)} AS ari")


def predict_season_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    before: str = TRAINING_END,
) -> DataFrame:
    """Train on readings earlier than the ``before`` cutoff date and predict the season of the held-out readings.

    Each season's readings are clustered separately by k-means on standardized features, initialized with
    the season's monthly means and run to completion. Writes ``model``, its ``predictions``, and their
    accuracy and adjusted Rand index as ``score``.
    """
    folder = output_folder(spark, output, "predict_season_holdout")
    points = read_points(spark, data_dir)
    is_training = f"ts < CAST({text(before)} AS timestamp_ntz)"
    model = (folder / "model").save(_train_season_model(points.where(is_training)))
    predictions = (folder / "predictions").save(
        _predict_seasons(points.where(f"NOT {is_training}"), model)
    )
    scores = with_ari(collect_cells(predictions, [], "predicted_season", "season"))
    accuracy_expr = f"try_divide({count_where_expr('cell.cluster = cell.truth')}, points) AS accuracy"
    (folder / "score").write_table(scores.selectExpr("points", accuracy_expr, "ari"))
    return predictions


def _train_season_model(points: DataFrame) -> DataFrame:
    monthly_means = aggregate(
        points, ["season", "month(ts) AS month"], f"{mean_vector(DIMENSIONS)} AS mean"
    )
    initial_centers = aggregate(
        monthly_means,
        ["season"],
        "sort_array(collect_list(struct(month, mean))).mean AS start",
    )
    scales = _feature_stddevs(points)
    models = fit_groups(points, ["season"], initial_centers, [scaled_euclidean(scales)])
    non_empty_clusters = model_centers(models, "season", "updates", "converged").where(
        "members > 0"
    )
    return non_empty_clusters.selectExpr(
        "season",
        "cluster",
        "center",
        f"{array(map(double, scales))} AS scales",
        "updates",
        "converged",
    )


def _predict_seasons(points: DataFrame, model: DataFrame) -> DataFrame:
    clusters = sorted(model.collect())
    if not clusters:
        return points.selectExpr(
            "id AS reading_id", "season", "int(NULL) AS predicted_season"
        )
    nearest = nearest_fixed_cluster(
        [row.center for row in clusters], scaled_euclidean(clusters[0].scales)
    )
    return points.withColumn("nearest", nearest).selectExpr(
        "id AS reading_id",
        "season",
        f"{array(row.season for row in clusters)}[nearest - 1] AS predicted_season",
    )
