"""Per-file clustering jobs that turn raw export text into scores, listings and plot data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.defaults import CLUSTERS, CUTOFF, SEED
from airstrata.functions.calendar import SEASONS
from airstrata.functions.metrics import (
    EUCLIDEAN,
    NAMED_METRICS,
    Metric,
    MetricLike,
    as_metric,
)
from airstrata.functions.sql import aggregate, array, text, unpack_vector, unpivot
from airstrata.limits import TASK_ROWS, task_count
from airstrata.operators.centers import nearest_cluster
from airstrata.operators.density_peaks import PeakRules, density_peaks
from airstrata.operators.joins import Lookup, join_lookup, measure
from airstrata.operators.kmeans import TOTAL_COST, fit_groups, model_centers
from airstrata.operators.lloyd import DEFAULT_UPDATE_RULES, UpdateRules
from airstrata.operators.ordering import find_oversized_groups, add_row_number_by_label
from airstrata.operators.reports import (
    bin_measures,
    summarize_measures,
    bin_scatter_views,
)
from airstrata.operators.scoring import (
    collect_cells,
    matched_class_expr,
    count_where_expr,
    score_clusters,
    with_ari,
)
from airstrata.operators.starts import (
    random_centers_expr,
    feature_ranges,
    make_independent_rng,
    make_shared_rng,
)
from airstrata.plans.reports import BIN_WIDTHS, CLUSTER_VIEWS, SEASON_VIEWS
from airstrata.session import run_concurrently
from airstrata.sources import exports
from airstrata.sources.readings import DIMENSIONS, DUST, FEATURES, MEASURES
from airstrata.storage.checkpoints import checkpoint, checkpoint_with_metrics
from airstrata.storage.folders import Location, output_folder

_FILE_KEYS = ["file_id"]
# Grouping keys of the plot data for each value of the ``plots`` option.
_PLOT_KEYS = {"per_file": _FILE_KEYS, "pooled": [], "none": None}
# Columns of each reading that are included in a stored listing.
_VALUE_COLUMNS = [*FEATURES, "day_of_year"]
_PEAKS_METHOD = "'density_peaks' AS method"


@dataclass(frozen=True)
class _ParsedExports:
    """Checkpointed export rows, with the total row count and the maximum row id across all files."""

    rows: DataFrame
    count: int
    last_id: int

    def by_file(self, rows: DataFrame, fanout: int) -> DataFrame:
        """Repartition ``rows`` by file, sized for ``fanout`` records per parsed row. Large files are split into blocks.

        Memory use of per-file sorting and binning scales with row count, but Spark would size tasks by compressed bytes.
        """
        block_size = TASK_ROWS.of(rows)
        block_keys = (
            [F.expr(f"id DIV {block_size}")] if self.last_id >= block_size else []
        )
        return rows.repartition(
            task_count(rows, self.count * fanout), *_FILE_KEYS, *block_keys
        )


@dataclass(frozen=True)
class _OutputTables:
    """Writer for the output tables common to both clustering jobs."""

    folder: Location
    plots: str

    def __post_init__(self) -> None:
        if self.plots not in _PLOT_KEYS:
            raise ValueError(
                f"plots must be one of {', '.join(_PLOT_KEYS)}, not {self.plots!r}"
            )

    def _plotted(
        self, parsed: _ParsedExports, rows: DataFrame, fanout: int
    ) -> DataFrame:
        return parsed.by_file(rows, fanout) if _PLOT_KEYS[self.plots] else rows

    def describe_input(self, parsed: _ParsedExports) -> None:
        """Write the quarantine table and the plot data that does not depend on clustering."""
        tables = {"quarantine": exports.invalid_rows(parsed.rows)}
        points = exports.select_valid_readings(parsed.rows)
        if (keys := _PLOT_KEYS[self.plots]) is not None:
            points = self._plotted(parsed, points, len(SEASON_VIEWS))
            tables["plots/by_season"] = bin_scatter_views(
                points, keys, SEASON_VIEWS, BIN_WIDTHS
            )
            tables["plots/by_day"] = summarize_measures(
                points, [*keys, "day_of_year"], MEASURES
            )
            tables["plots/dust"] = bin_measures(
                points, keys, "day_of_year", DUST, BIN_WIDTHS
            )
        self.folder.write_tables(tables)

    def describe_clusters(
        self,
        parsed: _ParsedExports,
        matched: DataFrame,
        columns: Sequence[str],
        oversized_files: Lookup,
        run_keys: Sequence[str] = (),
        runs: int = 1,
    ) -> DataFrame:
        """Write the listing and the cluster plot data derived from it. Return only the listing's ``columns``.

        The listing holds each run's points and their values, with ``position`` ordered by matched season and id.
        Plots label each cluster with its matched season. Each file has ``runs`` runs, identified by ``run_keys``.
        """
        rows = parsed.by_file(
            matched.select(
                *(name for name in columns if name != "position"), *_VALUE_COLUMNS
            ),
            runs,
        )
        numbered = add_row_number_by_label(
            rows,
            [*_FILE_KEYS, *run_keys],
            "matched_season",
            "position",
            oversized_files,
        )
        listing = (self.folder / "listing").save(
            numbered.select(*columns, *_VALUE_COLUMNS)
        )
        if (keys := _PLOT_KEYS[self.plots]) is not None:
            plot_rows = self._plotted(parsed, listing, runs * len(CLUSTER_VIEWS))
            relabeled = plot_rows.selectExpr(
                "* EXCEPT (cluster)", "matched_season AS cluster"
            )
            (self.folder / "plots/by_cluster").write_table(
                bin_scatter_views(
                    relabeled, [*keys, *run_keys], CLUSTER_VIEWS, BIN_WIDTHS
                )
            )
        return listing.select(*columns)


def density_peaks_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
    count_self: bool = False,
    farthest_delta: bool = False,
    strict: bool = False,
    plots: str = "per_file",
) -> DataFrame:
    """Cluster each file by density peaks, match its clusters to seasons, score them and list its points.

    ``count_self`` and ``farthest_delta`` are passed to ``PeakRules``. Writes ``listing``,
    ``decision_graph``, ``scores``, ``quarantine`` and plot data. ``plots`` is 'per_file', 'pooled'
    (across files) or 'none'.
    """
    outputs = _OutputTables(output_folder(spark, output, "density_peaks_job"), plots)
    parsed = _load_parsed_exports(spark, source, strict)
    points = exports.select_valid_readings(parsed.rows).select(
        "file_id", "id", "season", *_VALUE_COLUMNS, "features"
    )
    labeled, oversized_files, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            density_peaks(
                points,
                cutoff,
                clusters,
                _FILE_KEYS,
                PeakRules(count_self, farthest_delta),
            )
        ),
        lambda: find_oversized_groups(points, _FILE_KEYS),
        lambda: outputs.describe_input(parsed),
    )
    scores = _score_files(labeled)
    matched = _match_seasons(join_lookup(labeled, scores, _FILE_KEYS))
    graph_columns = ["rho", "delta", "parent_id", "is_center"]
    listing_columns = [
        "file_id",
        "id",
        "season",
        *graph_columns,
        "cluster",
        "matched_season",
        "ari",
        "position",
    ]
    tables = {
        "decision_graph": labeled.selectExpr("file_id", "id", *graph_columns, "gamma"),
        "scores": scores.rows,
    }
    listing, _ = run_concurrently(
        spark,
        lambda: outputs.describe_clusters(
            parsed, matched, listing_columns, oversized_files
        ),
        lambda: outputs.folder.write_tables(tables),
    )
    return listing


def density_peaks_job_as_written(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the density-peaks job with legacy rules, so results are comparable with earlier runs.

    A point's density includes the point itself, and every delta is the distance to the farthest point.
    No plots are written.
    """
    return density_peaks_job(
        spark, source, output, count_self=True, farthest_delta=True, plots="none"
    )


def init_centers(
    spark: SparkSession, source: str, *, clusters: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Sample reproducible initial centers for each file as uniform random integers within each feature's range."""
    points = exports.select_valid_readings(
        exports.parse_exports(exports.read_lines(spark, source))
    )
    centers = _shared_initial_centers(points, clusters, seed).selectExpr(
        "file_id", "posexplode(start) AS (place, center)"
    )
    return centers.selectExpr(
        "file_id", "place + 1 AS cluster", *unpack_vector("center", FEATURES)
    )


def kmeans_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clusters: int = CLUSTERS,
    metrics: Sequence[MetricLike] = tuple(NAMED_METRICS),
    seed: int = SEED,
    moving_features: Sequence[str] = FEATURES,
    sequential: bool = False,
    strict: bool = False,
    plots: str = "per_file",
) -> DataFrame:
    """Run k-means per file and distance metric, match the clusters to seasons, score them and list the points.

    Only a center's ``moving_features`` are updated. With ``sequential``, centers are updated one at a time.
    Writes ``listing``, the initial and final ``centers``, ``scores``, ``quarantine`` and plot data.
    ``plots`` is 'per_file', 'pooled' (across files) or 'none'.
    """
    resolved_metrics = [as_metric(metric) for metric in metrics]
    rules = UpdateRules(
        moving=tuple(map(FEATURES.index, moving_features)), sequential=sequential
    )
    outputs = _OutputTables(output_folder(spark, output, "kmeans_job"), plots)
    parsed = _load_parsed_exports(spark, source, strict)
    points = exports.select_valid_readings(parsed.rows)
    models, oversized_files, _ = run_concurrently(
        spark,
        lambda: measure(
            score_clusters(
                _fit_files(points, clusters, resolved_metrics, seed, rules), SEASONS
            )
        ),
        lambda: find_oversized_groups(points, _FILE_KEYS),
        lambda: outputs.describe_input(parsed),
    )
    matched = _match_seasons(_label(points, models, clusters, resolved_metrics))
    listing_columns = [
        "file_id",
        "metric",
        "id",
        "season",
        "cluster",
        "matched_season",
        "ari",
        "position",
    ]
    listing_columns += ["updates", "converged"]
    tables = {
        "centers": model_centers(
            models.rows, "file_id", "metric", "start[place] AS start_center"
        ),
        "scores": models.rows.drop("start", "centers", "members", "costs"),
    }
    listing, _ = run_concurrently(
        spark,
        lambda: outputs.describe_clusters(
            parsed,
            matched,
            listing_columns,
            oversized_files,
            ["metric"],
            len(resolved_metrics),
        ),
        lambda: outputs.folder.write_tables(tables),
    )
    return listing


def kmeans_job_as_written(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the k-means job with legacy rules, so results are comparable with earlier runs.

    Only temperature and pm1 are updated, one center at a time. No plots are written.
    """
    return kmeans_job(
        spark,
        source,
        output,
        moving_features=("temperature", "pm1"),
        sequential=True,
        plots="none",
    )


def compare_methods(
    spark: SparkSession,
    source: str,
    *,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Rank density peaks and k-means (with each of the four metrics) per file by ARI against the true seasons."""
    points = exports.select_valid_readings(
        _load_parsed_exports(spark, source).rows
    ).selectExpr("file_id", "id", "season", "features")
    labeled, models = run_concurrently(
        spark,
        lambda: density_peaks(points, cutoff, clusters, _FILE_KEYS),
        lambda: _fit_files(
            points, clusters, list(NAMED_METRICS.values()), seed, DEFAULT_UPDATE_RULES
        ),
    )
    peaks_contingency = collect_cells(
        labeled, _FILE_KEYS, "cluster", "season"
    ).selectExpr("file_id", _PEAKS_METHOD, "cells")
    scores = score_clusters(
        models.selectExpr("file_id", "metric AS method", "cells").union(
            peaks_contingency
        ),
        SEASONS,
    )
    rank_expr = "rank() OVER (PARTITION BY file_id ORDER BY ari DESC) AS place"
    return scores.selectExpr(
        "file_id",
        "method",
        "points",
        "clusters",
        "unassigned",
        "correct",
        "ari",
        rank_expr,
    )


def readings_listing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """List each file's readings by cluster, for density peaks and for k-means with each of the four metrics.

    Each row holds a reading's values and the season matched to its cluster. Writes ``quarantine`` and
    ``listing``, the latter partitioned by method and sorted by file and position.
    """
    folder = output_folder(spark, output, "readings_listing")
    parsed = _load_parsed_exports(spark, source)
    points = exports.select_valid_readings(parsed.rows).select(
        "file_id", "id", "season", *_VALUE_COLUMNS, "features"
    )
    metrics = list(NAMED_METRICS.values())
    common_columns = ["matched_season", *_VALUE_COLUMNS]

    def run_density_peaks() -> DataFrame:
        labeled = checkpoint(density_peaks(points, cutoff, clusters, _FILE_KEYS))
        matched = _match_seasons(
            join_lookup(labeled, _score_files(labeled), _FILE_KEYS)
        )
        return matched.selectExpr(
            "file_id", _PEAKS_METHOD, "id", *common_columns, "rho", "delta", "parent_id"
        )

    def run_kmeans() -> DataFrame:
        models = measure(
            score_clusters(
                _fit_files(points, clusters, metrics, seed, DEFAULT_UPDATE_RULES),
                SEASONS,
            )
        )
        return _match_seasons(_label(points, models, clusters, metrics)).selectExpr(
            "file_id", "metric AS method", "id", *common_columns
        )

    peaks_rows, kmeans_rows, oversized_files, _ = run_concurrently(
        spark,
        run_density_peaks,
        run_kmeans,
        lambda: find_oversized_groups(points, _FILE_KEYS),
        lambda: _OutputTables(folder, "none").describe_input(parsed),
    )
    combined = peaks_rows.unionByName(kmeans_rows, allowMissingColumns=True)
    listing = add_row_number_by_label(
        combined, ["file_id", "method"], "matched_season", "position", oversized_files
    ).select(
        "file_id",
        "method",
        "id",
        "position",
        *common_columns,
        "rho",
        "delta",
        "parent_id",
    )
    return (folder / "listing").save(
        listing.sortWithinPartitions("method", "file_id", "position"), ["method"]
    )


def dust_scatter_bins(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count each file's readings by week of year and by pm1, pm25 and pm10 bins of 10 micrograms per cubic meter.

    Writes ``dust_bins``, partitioned by measure and sorted by file.
    """
    points = exports.select_valid_readings(
        exports.parse_exports(exports.read_lines(spark, source))
    )
    bins = bin_measures(
        points, _FILE_KEYS, "day_of_year", DUST, BIN_WIDTHS
    ).sortWithinPartitions("measure", "file_id")
    return (output_folder(spark, output, "dust_scatter_bins") / "dust_bins").save(
        bins, ["measure"]
    )


def density_peaks_stability(
    spark: SparkSession,
    source: str,
    *,
    folds: int = 5,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Evaluate cluster stability by reclustering each file with one fold held out at a time.

    A row's fold is its id modulo ``folds``. Each rerun is compared, on its remaining rows, with the full
    run (``same_centers``, ``ari``) and with the true seasons (``season_ari``).
    """
    if folds < 2:
        raise ValueError(f"at least two folds are needed, not {folds}")
    points = exports.select_valid_readings(_load_parsed_exports(spark, source).rows)
    keys = ["file_id", "fold"]
    reruns = density_peaks(
        points.select("file_id", "id", "season", "features"),
        cutoff,
        clusters,
        _FILE_KEYS,
        folds=folds,
    )
    truth_expr = unpivot(
        [f"{name == 'season'} AS by_season", f"{name} AS truth"]
        for name in ("full_cluster", "season")
    )
    cell_counts = aggregate(
        reruns.selectExpr("*", truth_expr),
        [*keys, "by_season", "cluster", "truth"],
        "count(1) AS n",
        "count_if(is_center AND full_is_center) AS centers",
    )
    contingency_tables = aggregate(
        cell_counts,
        keys,
        "collect_list(struct(cluster, truth, n)) FILTER (WHERE by_season) AS cells",
        "collect_list(struct(cluster, truth, n)) FILTER (WHERE NOT by_season) AS full_cells",
        "int(sum(centers) FILTER (WHERE NOT by_season)) AS same_centers",
    )
    full_run_comparison = with_ari(contingency_tables).selectExpr(
        *keys, "same_centers", "ari AS season_ari", "full_cells AS cells"
    )
    return with_ari(full_run_comparison).selectExpr(
        *keys,
        "points",
        "same_centers",
        f"{count_where_expr('cell.cluster IS NULL')} AS unassigned",
        "ari",
        "season_ari",
    )


def kmeans_random_restarts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    runs: int = 10,
    clusters: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Run Euclidean k-means on each file with several random initializations and flag the lowest-cost run.

    Writes ``best_centers``.
    """
    points = exports.select_valid_readings(_load_parsed_exports(spark, source).rows)
    run_ranges = feature_ranges(points, _FILE_KEYS, DIMENSIONS).selectExpr(
        "*", f"explode(sequence(1, {runs}, 1)) AS run_no"
    )
    init_expr = random_centers_expr(
        clusters, FEATURES, make_independent_rng(seed, ["file_id", "run_no"])
    )
    models = fit_groups(
        points,
        _FILE_KEYS,
        run_ranges.selectExpr("file_id", "run_no", f"{init_expr} AS start"),
        [EUCLIDEAN],
    )
    ranked = models.selectExpr(
        "*", f"{TOTAL_COST} AS run_cost", f"{count_where_expr('true')} AS points"
    ).selectExpr(
        "* EXCEPT (cells)",
        "row_number() OVER (PARTITION BY file_id ORDER BY run_cost, run_no) = 1 AS is_best",
    )
    extra_columns = [
        "file_id",
        "run_no",
        "points",
        "start[place] AS start_center",
        "run_cost",
        "is_best",
    ]
    centers = model_centers(checkpoint(ranked), *extra_columns).selectExpr(
        "file_id",
        "run_no",
        "cluster",
        "points",
        "start_center",
        "center",
        "members",
        "run_cost AS cost",
        "is_best",
    )
    best_centers = centers.where("is_best").drop("is_best")
    (
        output_folder(spark, output, "kmeans_random_restarts") / "best_centers"
    ).write_table(best_centers)
    return centers


def _load_parsed_exports(
    spark: SparkSession, source: str, strict: bool = False
) -> _ParsedExports:
    rows = exports.parse_exports(exports.read_lines(spark, source))
    parsed, stats = checkpoint_with_metrics(
        rows, count="count(1)", last_id="coalesce(max(id), 0)"
    )
    if strict:
        exports.require_valid(parsed)
    return _ParsedExports(parsed, **stats)


def _score_files(labeled: DataFrame) -> Lookup:
    return measure(
        score_clusters(collect_cells(labeled, _FILE_KEYS, "cluster", "season"), SEASONS)
    )


def _shared_initial_centers(points: DataFrame, clusters: int, seed: int) -> DataFrame:
    init_expr = random_centers_expr(clusters, FEATURES, make_shared_rng(seed))
    return feature_ranges(points, _FILE_KEYS, DIMENSIONS).selectExpr(
        "file_id", f"{init_expr} AS start"
    )


def _fit_files(
    points: DataFrame,
    clusters: int,
    metrics: Sequence[Metric],
    seed: int,
    rules: UpdateRules,
) -> DataFrame:
    return fit_groups(
        points,
        _FILE_KEYS,
        _shared_initial_centers(points, clusters, seed),
        metrics,
        rules,
        truth="season",
    )


def _label(
    points: DataFrame, models: Lookup, clusters: int, metrics: Sequence[Metric]
) -> DataFrame:
    """Return one row per point and metric with the assigned ``cluster`` and model scores, using a single join."""
    order_expr = (
        f"array_position({array(text(metric.name) for metric in metrics)}, metric)"
    )
    model_expr = f"struct({order_expr} AS place, metric, updates, converged, ari, choices, centers)"
    models_by_file = aggregate(
        models.rows, _FILE_KEYS, f"sort_array(collect_list({model_expr})) AS models"
    )
    cluster_columns = {
        f"cluster_{i}": nearest_cluster(
            f"get(models, {i}).centers", clusters, DIMENSIONS, metric
        )
        for i, metric in enumerate(metrics)
    }
    labeled = join_lookup(
        points, Lookup(models_by_file, models.count, models.size), _FILE_KEYS
    ).withColumns(cluster_columns)
    unpivot_expr = unpivot(
        [f"{name} AS cluster", f"models[{i}] AS model"]
        for i, name in enumerate(cluster_columns)
    )
    return labeled.selectExpr(*points.columns, unpivot_expr).selectExpr("*", "model.*")


def _match_seasons(labeled: DataFrame) -> DataFrame:
    return labeled.selectExpr(
        "*", f"{matched_class_expr('cluster', SEASONS)} AS matched_season"
    )
