"""Approximate jobs with known accuracy, for tables where exact computation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airstrata.defaults import CLUSTERS, CUTOFF, SEED
from airstrata.functions.sql import aggregate, matrix, unpack_vector
from airstrata.operators import estimates
from airstrata.operators.blocks import create_local_dataframe
from airstrata.operators.centers import (
    CenterSet,
    distance,
    map_center_set_batches,
    nearest_fixed_cluster,
)
from airstrata.operators.density_peaks import find_approximate_parents
from airstrata.operators.outlines import approx_farthest_neighbors
from airstrata.sources.center_sets import SEASON_CENTERS, read_centers
from airstrata.sources.readings import DIMENSIONS, FEATURES, read_points
from airstrata.sources.vectors import SURVEY_POINTS


def approx_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 2, 5),
    seed: int = SEED,
) -> DataFrame:
    """Estimate cutoffs at which a reading has on average the given percentages of all readings as neighbours."""
    percentiles_df = estimates.distance_percentiles(
        read_points(spark, data_dir), percents, seed
    )
    return percentiles_df.withColumnRenamed("distance", "cutoff")


def approx_local_density(
    spark: SparkSession, data_dir: str, *, cutoff: float = CUTOFF, seed: int = SEED
) -> DataFrame:
    """Estimate each reading's local density across the network, when there are too many neighbour pairs to count."""
    return estimates.estimate_density(
        read_points(spark, data_dir), cutoff, seed
    ).withColumnRenamed("id", "reading_id")


def approx_nearest_denser(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: float = CUTOFF,
    tolerance: float = 1.25,
) -> DataFrame:
    """Approximate the decision graph. Parents beyond the cutoff are within ``tolerance`` times the exact distance."""
    return find_approximate_parents(
        SURVEY_POINTS.read_points(spark, data_dir), cutoff, tolerance
    ).selectExpr(
        "id AS point_id", "rho", "parent_id IS NULL AS is_root", "parent_id", "delta"
    )


def approx_farthest_distance(
    spark: SparkSession, data_dir: str, *, accuracy: float = 0.95
) -> DataFrame:
    """For each reading, find one from the same station that is at least ``accuracy`` times as far as the farthest."""
    return approx_farthest_neighbors(
        read_points(spark, data_dir), DIMENSIONS, accuracy, ["station_id"]
    ).selectExpr("id AS reading_id", "station_id", "farthest_id", "distance")


def approx_density_peaks(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = CLUSTERS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Cluster all readings by density peaks at full resolution, using estimated densities and parents."""
    labeled_df = estimates.estimate_density_peaks(
        read_points(spark, data_dir), cutoff, clusters, seed
    )
    return labeled_df.withColumnRenamed("id", "reading_id")


def approx_kmeans(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Sequence[Sequence[float]] = SEASON_CENTERS,
    seed: int = SEED,
) -> DataFrame:
    """Closely approximate full k-means in three scans, returning the centres with exact member counts and costs."""
    points = read_points(spark, data_dir)
    centers = estimates.estimate_centers(points, start, seed)
    labeled_df = points.select(
        "features", nearest_fixed_cluster(centers).alias("cluster")
    )
    distances_df = labeled_df.selectExpr(
        "*", f"{matrix(centers)}[cluster - 1] AS center"
    ).withColumn("distance", distance("features", "center", DIMENSIONS))
    totals = aggregate(
        distances_df,
        ["cluster"],
        "count(1) AS members",
        "sum(distance * distance) AS cost",
    ).collect()
    stats_by_cluster = {row.cluster: row.asDict() for row in totals}
    num_points = sum(row.members for row in totals)
    rows = [
        {
            "cluster": cluster,
            "center": center,
            "members": 0,
            "cost": 0.0,
            "points": num_points,
        }
        | stats_by_cluster.get(cluster, {})
        for cluster, center in enumerate(centers, start=1)
    ]
    summary_df = create_local_dataframe(
        spark,
        rows,
        "cluster int, center array<double>, members bigint, cost double, points bigint",
    )
    return summary_df.selectExpr(
        "cluster", *unpack_vector("center", FEATURES), "members", "cost", "points"
    )


def approx_silhouette(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Estimate the silhouette score of every stored centre set. No season labels are required."""

    def score_batch(center_sets: Sequence[CenterSet]) -> DataFrame:
        key_rows = [
            {"set_no": set_idx, **center_set.key}
            for set_idx, center_set in enumerate(center_sets)
        ]
        scores_df = estimates.estimate_silhouettes(
            read_points(spark, data_dir),
            [center_set.centers for center_set in center_sets],
            seed,
        )
        joined_df = create_local_dataframe(
            spark, key_rows, "set_no int, set_id bigint"
        ).join(scores_df, "set_no", "left")
        return joined_df.selectExpr(
            "set_id", "coalesce(clusters, 0) AS clusters", "silhouette"
        )

    return map_center_set_batches(
        read_centers(spark, data_dir, only_in_use=False), ["set_id"], score_batch
    )
