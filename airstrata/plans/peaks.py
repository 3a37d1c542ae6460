"""Density peaks clustering jobs for large point tables: decision graph construction and center selection."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airstrata.defaults import (
    CLUSTERS,
    CUTOFF,
    EMBEDDING_CLUSTERS,
    EMBEDDING_CUTOFF,
    TRAINING_END,
)
from airstrata.functions.calendar import SEASONS, season
from airstrata.functions.numbers import bin_index, round_down
from airstrata.functions.sql import aggregate, array, elements, text
from airstrata.limits import task_count
from airstrata.operators import density_peaks as peaks
from airstrata.operators import neighbors
from airstrata.operators.joins import join_lookup, measure
from airstrata.operators.reports import scatter_bins
from airstrata.operators.scoring import collect_cells, score_clusters
from airstrata.plans.reports import BIN_WIDTHS
from airstrata.session import run_concurrently
from airstrata.sources.readings import DIMENSIONS, read_points
from airstrata.sources.vectors import EMBEDDINGS, SURVEY_POINTS
from airstrata.storage.checkpoints import checkpoint
from airstrata.storage.folders import output_folder, resumable_folder
from airstrata.storage.tables import AppendTable

# Default thresholds for centers: minimum local density and minimum distance to any denser point.
MIN_RHO, MIN_DELTA = 10, 45.0

_GRAPH_COLUMNS = (
    "point_id bigint, rho bigint, parent_id bigint, delta double, gamma double"
)
_LABEL_COLUMNS = "point_id bigint, center_id bigint, hops bigint, cluster int"
_EXTENDED_COLUMNS = (
    "id bigint, features array<double>, cluster int, nearest_id bigint, distance double"
)


def _load_or_build_graph(
    spark: SparkSession, data_dir: str, cutoff: float, stored_graph: str | None = None
) -> DataFrame:
    if stored_graph is not None:
        return (
            spark.read.schema(_GRAPH_COLUMNS)
            .parquet(str(stored_graph))
            .withColumnRenamed("point_id", "id")
        )
    return peaks.decision_graph(SURVEY_POINTS.read_points(spark, data_dir), cutoff)


def _inclusive_range(first: float, last: float, step: float) -> Sequence[float]:
    if step <= 0 or last < first:
        raise ValueError(f"no values lie from {first} to {last} in steps of {step}")
    return [
        first + i * step for i in range(math.floor(round((last - first) / step, 9)) + 1)
    ]


def _infer_numeric_type(values: Sequence[float]) -> str:
    return "int" if all(value == int(value) for value in values) else "double"


def local_density(
    spark: SparkSession, data_dir: str, *, cutoff: float = CUTOFF
) -> DataFrame:
    """Count each survey point's neighbors strictly closer than ``cutoff``, excluding the point itself."""
    neighbor_counts = neighbors.count_neighbors(
        SURVEY_POINTS.read_points(spark, data_dir), cutoff
    )
    return neighbor_counts.selectExpr("id AS point_id", "neighbors AS rho")


def decision_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Compute each survey point's local density, nearest denser neighbor and distance to that neighbor.

    Writes the ``decision_graph`` table. Pass its path as ``stored_graph`` to reuse it in downstream jobs.
    """
    graph = _load_or_build_graph(spark, data_dir, cutoff).withColumnRenamed(
        "id", "point_id"
    )
    return (output_folder(spark, output, "decision_graph") / "decision_graph").save(
        graph
    )


def select_peaks(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
    stored_graph: str | None = None,
) -> DataFrame:
    """Return the top-ranked cluster centers with their rho, delta and gamma values."""
    centers = measure(
        peaks.select_top_peaks(
            _load_or_build_graph(spark, data_dir, cutoff, stored_graph), clusters
        )
    )
    return join_lookup(
        SURVEY_POINTS.read_points(spark, data_dir), centers, ["id"]
    ).selectExpr(
        "cluster",
        "id AS point_id",
        "rho",
        "delta",
        "gamma",
        "parent_id",
        "features",
        "surveyed_on",
    )


def decision_graph_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    rho_width: float = 5.0,
    delta_width: float = 5.0,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
    stored_graph: str | None = None,
) -> DataFrame:
    """Count points and centers per (rho, delta) bin, for plotting the decision graph of a large table."""
    graph = _load_or_build_graph(spark, data_dir, cutoff, stored_graph)
    points_and_centers = graph.unionByName(
        peaks.select_top_peaks(graph, clusters), allowMissingColumns=True
    )
    bin_exprs = [
        f"{bin_index('rho', rho_width)} AS rho_bin",
        f"{bin_index('delta', delta_width)} AS delta_bin",
    ]
    return aggregate(
        points_and_centers,
        bin_exprs,
        "count_if(cluster IS NULL) AS n",
        "int(count(cluster)) AS centers",
    )


def density_peaks_survey_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Cluster all survey points together and return each point's cluster, center and hop count to that center.

    Writes ``quarantine``, ``decision_graph``, ``labels`` (partitioned by cluster) and ``counts``.
    Rerunning with the same ``output`` resumes the job, reusing any completed tables.
    """
    settings = {"input": data_dir, "clusters": clusters, "cutoff": cutoff}
    folder = resumable_folder(spark, output, "density_peaks_survey_job", **settings)
    survey_points = SURVEY_POINTS.read(spark, data_dir)
    graph, _ = run_concurrently(
        spark,
        lambda: (folder / "decision_graph").load_or_save(
            _GRAPH_COLUMNS,
            lambda: _load_or_build_graph(spark, data_dir, cutoff).withColumnRenamed(
                "id", "point_id"
            ),
        ),
        lambda: (folder / "quarantine").load_or_save(
            survey_points.schema, lambda: SURVEY_POINTS.invalid_rows(survey_points)
        ),
    )

    def compute_labels() -> DataFrame:
        labeled = peaks.cut_by_rank(graph.withColumnRenamed("point_id", "id"), clusters)
        return labeled.selectExpr("id AS point_id", "center_id", "hops", "cluster")

    labels = (folder / "labels").load_or_save(
        _LABEL_COLUMNS, compute_labels, ["cluster"]
    )
    counts = labels.selectExpr(
        "count(1) AS points", "count_if(cluster IS NULL) AS unassigned"
    )
    (folder / "counts").load_or_save(counts.schema, lambda: counts)
    return labels.selectExpr("point_id", "center_id", "cluster", "int(hops) AS hops")


def sweep_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    first: float = 12,
    last: float = 18,
    step: float = 1,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Cluster the survey points for each cutoff from ``first`` to ``last`` to assess sensitivity to the cutoff.

    The ``cutoff`` column is an int if all cutoffs are whole numbers, and a double otherwise.
    """
    cutoffs = _inclusive_range(first, last, step)
    graphs = peaks.decision_graphs(SURVEY_POINTS.read_points(spark, data_dir), cutoffs)
    return peaks.cut_by_rank(graphs.drop("delta"), clusters, ["cutoff"]).selectExpr(
        f"{_infer_numeric_type(cutoffs)}(cutoff) AS cutoff",
        "id AS point_id",
        "rho",
        "is_center",
        "cluster",
    )


def sweep_cluster_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first: int = 1,
    last: int = 8,
    step: int = 1,
    cutoff: float = CUTOFF,
    stored_graph: str | None = None,
) -> DataFrame:
    """Cluster the survey points for each cluster count from ``first`` to ``last``."""
    cluster_counts = _inclusive_range(first, last, step)
    sweep_labels = peaks.cut_for_each_count(
        _load_or_build_graph(spark, data_dir, cutoff, stored_graph), cluster_counts
    )
    return sweep_labels.withColumnRenamed("id", "point_id")


def sweep_scatter_bins(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoffs: Sequence[float] = (12, 18, 1),
    counts: Sequence[int] = (1, 8, 1),
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Count survey points per cluster and (temperature, pm1) bin for every setting of both parameter sweeps.

    ``cutoffs`` and ``counts`` are inclusive ``(first, last, step)`` ranges. The 'cutoff' sweep fixes the cluster
    count at ``clusters``, and the 'clusters' sweep fixes the cutoff at ``cutoff``. Writes ``sweep_bins``
    partitioned by sweep and setting.
    """
    cutoff_values = _inclusive_range(*cutoffs)
    cluster_counts = _inclusive_range(*counts)
    points = SURVEY_POINTS.read_points(spark, data_dir)
    graphs = peaks.decision_graphs(points, [*cutoff_values, cutoff]).drop(
        "rho", "delta"
    )
    coordinates = points.selectExpr("id", "features[2] AS x", "features[3] AS y")
    # Size partitions by row count: each point has one label per run, and labels compress so well
    # that partitions sized by bytes would hold too many rows.
    num_partitions = task_count(
        points, points.count() * (len(cutoff_values) + len(cluster_counts))
    )

    def join_coordinates(labels: DataFrame) -> DataFrame:
        return labels.repartition(num_partitions, "id").join(
            coordinates.repartition(num_partitions, "id"), "id"
        )

    by_cutoff, by_count = run_concurrently(
        spark,
        lambda: join_coordinates(
            peaks.cut_by_rank(
                graphs.where(graphs["cutoff"].isin(cutoff_values)), clusters, ["cutoff"]
            )
        ),
        lambda: peaks.cut_for_each_count(
            graphs.where(graphs["cutoff"] == cutoff), cluster_counts, join_coordinates
        ),
    )
    plot_columns = ["cluster", "x", "y"]
    plot_points = by_cutoff.selectExpr(
        "'cutoff' AS sweep",
        f"{_infer_numeric_type(cutoff_values)}(cutoff) AS setting",
        *plot_columns,
    )
    plot_points = plot_points.union(
        by_count.selectExpr("'clusters'", "k", *plot_columns)
    )
    bins = scatter_bins(
        plot_points,
        ["sweep", "setting", "cluster"],
        "x",
        "y",
        BIN_WIDTHS["temperature"],
        BIN_WIDTHS["pm1"],
    )
    return (output_folder(spark, output, "sweep_scatter_bins") / "sweep_bins").save(
        bins, ["sweep", "setting"]
    )


def score_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    first: float = 12,
    last: float = 18,
    step: float = 1,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Score the clusters against survey seasons for each cutoff, ignoring points without a survey date."""
    sweep_labels = sweep_cutoffs(
        spark, data_dir, first=first, last=last, step=step, clusters=clusters
    )
    return _score_sweep(sweep_labels, "cutoff", SURVEY_POINTS.read(spark, data_dir))


def score_cluster_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first: int = 1,
    last: int = 8,
    step: int = 1,
    cutoff: float = CUTOFF,
    stored_graph: str | None = None,
) -> DataFrame:
    """Score the clusters against survey seasons for each cluster count, ignoring points without a survey date."""
    sweep_labels = sweep_cluster_counts(
        spark,
        data_dir,
        first=first,
        last=last,
        step=step,
        cutoff=cutoff,
        stored_graph=stored_graph,
    )
    return _score_sweep(sweep_labels, "k", SURVEY_POINTS.read(spark, data_dir))


def _score_sweep(
    sweep_labels: DataFrame, param_column: str, survey_points: DataFrame
) -> DataFrame:
    dated_labels = sweep_labels.join(
        survey_points.where("surveyed_on IS NOT NULL"), "point_id"
    )
    scores = score_clusters(
        collect_cells(dated_labels, [param_column], "cluster", season("surveyed_on")),
        SEASONS,
    )
    return scores.select(
        param_column, "points", "clusters", "unassigned", "correct", "ari"
    )


def density_peaks_by_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    min_rho: int = MIN_RHO,
    min_delta: float = MIN_DELTA,
    cutoff: float = CUTOFF,
    stored_graph: str | None = None,
) -> DataFrame:
    """Cluster the survey points using density and distance thresholds, and flag outliers.

    This mirrors selecting centers manually from a plot of the decision graph.
    """
    labeled = peaks.cut_by_thresholds(
        _load_or_build_graph(spark, data_dir, cutoff, stored_graph), min_rho, min_delta
    )
    cluster_sizes = measure(
        aggregate(
            labeled.where("center_id IS NOT NULL"),
            ["center_id"],
            "count(1) AS cluster_size",
        )
    )
    labeled_with_sizes = join_lookup(labeled, cluster_sizes, ["center_id"], "left")
    return labeled_with_sizes.selectExpr(
        "id AS point_id", "role", "center_id", "cluster_size"
    )


def density_peaks_halo(
    spark: SparkSession,
    data_dir: str,
    *,
    min_rho: int = MIN_RHO,
    min_delta: float = MIN_DELTA,
    cutoff: float = CUTOFF,
    stored_graph: str | None = None,
) -> DataFrame:
    """Split each threshold-based cluster into high-confidence core points and low-confidence halo points."""
    labeled = peaks.cut_by_thresholds(
        _load_or_build_graph(spark, data_dir, cutoff, stored_graph), min_rho, min_delta
    )
    points = SURVEY_POINTS.read_points(spark, data_dir)
    halo_flags = peaks.mark_halo(
        labeled.selectExpr("id", "center_id", "rho"), points, cutoff
    )
    return halo_flags.selectExpr(
        "id AS point_id", "center_id", "rho", "is_border", "is_halo"
    )


def density_peaks_auto_k(
    spark: SparkSession,
    data_dir: str,
    *,
    deviations: float = 3.0,
    cutoff: float = CUTOFF,
    stored_graph: str | None = None,
) -> DataFrame:
    """Cluster the survey points, choosing the number of centers automatically from the z-scores of gamma."""
    graph = _load_or_build_graph(spark, data_dir, cutoff, stored_graph).selectExpr(
        "id", "parent_id", "gamma"
    )
    centers = measure(peaks.select_peaks_by_zscore(graph, deviations))
    labeled = peaks.assign_to_peaks(graph, centers)
    return labeled.selectExpr(
        "id AS point_id", f"int({centers.count}) AS k", "is_center", "cluster"
    )


def density_peaks_extend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    before: str = TRAINING_END,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Assign each new survey point to the cluster of its nearest training point, without reclustering.

    Training points are those surveyed earlier than ``before``; they are clustered and stored as batch 0
    of ``labels``. Each run with the same ``output`` appends one batch of points not yet stored and leaves
    existing labels unchanged. Returns all points appended after batch 0.
    """
    folder = resumable_folder(
        spark,
        output,
        "density_peaks_extend",
        before=before,
        clusters=clusters,
        cutoff=cutoff,
    )
    table = AppendTable(folder / "labels", _EXTENDED_COLUMNS)
    points = SURVEY_POINTS.read_points(spark, data_dir)
    if not table.batches():
        labeled = peaks.density_peaks(
            points.where(f"surveyed_on < date({text(before)})"), cutoff, clusters
        )
        table.append(
            0,
            labeled.selectExpr(
                "id", "features", "cluster", "id AS nearest_id", "double(0) AS distance"
            ),
        )

    training_points = table.read([0])
    new_points = points.join(table.read(), "id", "left_anti")
    nearest = neighbors.nearest_neighbors(new_points, training_points)
    training_labels = measure(training_points.selectExpr("id AS nearest_id", "cluster"))
    new_labels = join_lookup(nearest, training_labels, ["nearest_id"], "left").join(
        points, "id"
    )
    table.add(
        new_labels.selectExpr("id", "features", "cluster", "nearest_id", "distance")
    )
    return table.read(table.batches()[1:]).selectExpr(
        "id AS point_id", "nearest_id", "distance", "cluster"
    )


def density_peaks_station_years(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Run density peaks clustering on all readings per station and calendar year, regardless of group size."""
    points = read_points(spark, data_dir).selectExpr(
        "station_id", "year(ts) AS year", "id", "features"
    )
    return peaks.density_peaks(
        points, cutoff, clusters, ["station_id", "year"]
    ).selectExpr(
        "id AS reading_id", "station_id", "year", "rho", "parent_id", "delta", "cluster"
    )


def density_peaks_gridded(
    spark: SparkSession,
    data_dir: str,
    *,
    cell_width: float = 5.0,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Run density peaks clustering on a coarse grid over the readings from all stations.

    Features are rounded down to grid cells, and each cell is weighted by its number of readings.
    """
    cell_expr = array(
        round_down(value, cell_width) for value in elements("features", DIMENSIONS)
    )
    points = read_points(spark, data_dir).selectExpr("id", f"{cell_expr} AS features")
    cell_graph = checkpoint(peaks.build_decision_graphs(points, [cutoff]))
    return peaks.cut_by_rank(cell_graph, clusters).selectExpr(
        "id AS cell_id",
        "features",
        "weight AS points",
        "rho",
        "parent_id",
        "delta",
        "cluster",
    )


def density_peaks_long_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = EMBEDDING_CLUSTERS,
    cutoff: float = EMBEDDING_CUTOFF,
) -> DataFrame:
    """Run density peaks clustering on the embeddings."""
    graph = peaks.decision_graph(EMBEDDINGS.read_points(spark, data_dir), cutoff)
    return peaks.cut_by_rank(graph, clusters).selectExpr(
        "id AS vec_id", "rho", "parent_id", "delta", "cluster"
    )
