"""Jobs that score, compare, profile and extend cluster labelings of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.calendar import SEASONS
from airstrata.functions.sql import aggregate, array, text
from airstrata.limits import TASK_ROWS
from airstrata.operators import scoring
from airstrata.operators.centers import assign_nearest, mean_vector
from airstrata.operators.joins import cross_join
from airstrata.operators.ordering import describe_values, add_row_number
from airstrata.operators.reports import explode_by_conditions
from airstrata.sources.center_sets import read_centers
from airstrata.sources.labelings import (
    read_labeled_points,
    read_labeled_readings,
    read_labels,
)
from airstrata.sources.readings import DIMENSIONS, FEATURES, read_points
from airstrata.sources.tables import read_table
from airstrata.storage.checkpoints import checkpoint
from airstrata.storage.folders import output_folder

_LABELING_KEYS = ["labeling_id"]
_LABELING_PAIR_KEYS = ["labeling_a", "labeling_b"]


def contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label-by-season contingency table for each labeling, including zero-count cells."""
    return scoring.contingency(
        read_labeled_readings(spark, data_dir),
        _LABELING_KEYS,
        "label_no",
        "season",
        SEASONS,
    )


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each labeling's clusters one-to-one to seasons and relabel every reading."""
    labeled = read_labeled_readings(spark, data_dir).selectExpr(
        "labeling_id", "reading_id", "label_no", "season"
    )
    return scoring.align_labels(
        checkpoint(labeled), _LABELING_KEYS, "label_no", "season", SEASONS
    )


def adjusted_rand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labeling's adjusted Rand index (ARI) against the seasons, with the underlying pair counts."""
    cells = scoring.count_cells(
        read_labeled_readings(spark, data_dir), _LABELING_KEYS, "label_no", "season"
    )
    return scoring.adjusted_rand_index(
        cells, _LABELING_KEYS, "label_no", "season"
    ).selectExpr(
        "labeling_id",
        "n",
        "same_both",
        "same_label",
        "same_class AS same_season",
        "ari",
    )


def station_season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the active center sets against the seasons per station and year, to show where they fit poorly."""
    points = read_points(spark, data_dir).selectExpr(
        "id", "station_id", "year(ts) AS year", "season", "features"
    )
    assigned = assign_nearest(
        points, read_centers(spark, data_dir, only_in_use=True), DIMENSIONS, ["set_id"]
    )
    keys = ["set_id", "station_id", "year"]
    cells = scoring.count_cells(
        assigned.selectExpr("*", "nearest.cluster"), keys, "cluster", "season"
    )
    return scoring.adjusted_rand_index(cells, keys, "cluster", "season").selectExpr(
        *keys,
        "n AS points",
        "int(labels) AS clusters",
        "int(classes) AS seasons",
        "ari",
    )


def assignment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each labeling's coverage: its cluster count and total, unassigned, unknown and uncovered readings."""
    known_ids = read_table(spark, data_dir, "sensor_readings").selectExpr(
        "reading_id", "true AS is_known"
    )
    label_counts = aggregate(
        read_labels(spark, data_dir).join(known_ids, "reading_id", "left"),
        ["labeling_id", "label_no"],
        "count(1) AS n",
        "count(is_known) AS known",
    )
    return aggregate(
        label_counts,
        _LABELING_KEYS,
        "sum(n) AS readings",
        "sum(if(label_no IS NULL, n, 0)) AS unassigned",
        "count(label_no) AS clusters",
        "sum(n - known) AS unknown_ids",
        f"{known_ids.count()} - sum(known) AS uncovered",
    )


def _pairwise_contingency(labels: DataFrame) -> DataFrame:
    """Build the contingency table for each pair of labelings over their shared readings."""
    left = labels.selectExpr(
        "reading_id", "labeling_id AS labeling_a", "label_no AS label_a"
    )
    right = labels.selectExpr(
        "reading_id", "labeling_id AS labeling_b", "label_no AS label_b"
    )
    return scoring.count_cells(
        left.join(right, "reading_id").where("labeling_a < labeling_b"),
        _LABELING_PAIR_KEYS,
        "label_a",
        "label_b",
    )


def assignment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared, reassigned and unshared readings for each pair of labelings, without aligning their labels."""
    labels = read_labels(spark, data_dir)
    sizes = checkpoint(aggregate(labels, _LABELING_KEYS, "count(1) AS size"))
    sizes_a, sizes_b = (
        sizes.selectExpr(f"labeling_id AS labeling_{side}", f"size AS size_{side}")
        for side in "ab"
    )
    moved_expr = "sum(n) FILTER (WHERE label_a IS DISTINCT FROM label_b) AS moved"
    overlaps = aggregate(
        _pairwise_contingency(labels),
        _LABELING_PAIR_KEYS,
        "sum(n) AS shared",
        moved_expr,
    )
    pairs = (
        cross_join(sizes_a, sizes_b)
        .where("labeling_a < labeling_b")
        .join(overlaps, _LABELING_PAIR_KEYS, "left")
    )
    return pairs.fillna({"shared": 0, "moved": 0}).selectExpr(
        *_LABELING_PAIR_KEYS,
        "shared",
        "moved",
        "size_a - shared AS only_a",
        "size_b - shared AS only_b",
    )


def labeling_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index for each pair of labelings over their shared readings."""
    cells = _pairwise_contingency(read_labels(spark, data_dir))
    return scoring.adjusted_rand_index(
        cells, _LABELING_PAIR_KEYS, "label_a", "label_b"
    ).selectExpr(
        *_LABELING_PAIR_KEYS,
        "n AS shared",
        "labels AS labels_a",
        "classes AS labels_b",
        "ari",
    )


def cluster_members(
    spark: SparkSession, data_dir: str, *, cluster: int = 2, season: int = 1
) -> DataFrame:
    """Select four subsets of each labeling's readings: in ``cluster``, in ``season``, unassigned and assigned."""
    conditions = {
        "cluster": f"label_no = {cluster:d}",
        "season": f"season = {season:d}",
        "unassigned": "label_no IS NULL",
        "assigned": "label_no IS NOT NULL",
    }
    labeled = read_labeled_readings(spark, data_dir)
    return explode_by_conditions(
        labeled.selectExpr(
            "labeling_id", "reading_id", "station_id", "label_no", "season"
        ),
        conditions,
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and exact median of each feature per labeling and cluster."""
    keys = ["labeling_id", "label_no"]
    values = read_labeled_points(spark, data_dir).selectExpr(
        *keys, "posexplode(features) AS (feature, value)"
    )
    stats = describe_values(values, [*keys, "feature"], "value")
    return stats.withColumn("feature", F.expr(f"{array(map(text, FEATURES))}[feature]"))


def cluster_listing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign row numbers to each labeling's readings, ordered by cluster with unassigned readings last.

    Writes ``listing``, partitioned by labeling and cluster.
    """
    labels = read_labels(spark, data_dir).selectExpr(
        "labeling_id", "reading_id", "label_no"
    )
    listing = add_row_number(
        labels, _LABELING_KEYS, [F.asc_nulls_last("label_no"), "reading_id"], "position"
    )
    # Repartition first: in sorted order, one task would write all of a labeling's small cluster partitions serially.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = listing.repartition(
        num_partitions,
        "labeling_id",
        "label_no",
        F.expr(f"position DIV {TASK_ROWS.of(listing)}"),
    )
    ordered = repartitioned.sortWithinPartitions("labeling_id", "label_no", "position")
    (output_folder(spark, output, "cluster_listing") / "listing").write_table(
        ordered, ["labeling_id", "label_no"]
    )
    return listing


def extend_outside_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a center per label and assign each labeling's unlabeled readings to the nearest center.

    Writes ``centers``.
    """
    training_points = read_labeled_points(spark, data_dir).where("label_no IS NOT NULL")
    means = aggregate(
        training_points,
        ["labeling_id", "label_no AS cluster"],
        f"{mean_vector(DIMENSIONS)} AS center",
    )
    centers = (output_folder(spark, output, "extend_outside_labels") / "centers").save(
        means
    )
    existing_labels = read_table(spark, data_dir, "outside_labels").where(
        "label_no IS NOT NULL"
    )
    labelings_by_reading = aggregate(
        existing_labels, ["reading_id AS id"], "collect_set(labeling_id) AS covering"
    )
    points = (
        read_points(spark, data_dir)
        .select("id", "features")
        .join(labelings_by_reading, "id", "left")
    )
    predictions = assign_nearest(points, centers, DIMENSIONS, _LABELING_KEYS)
    return predictions.where(
        "array_contains(covering, labeling_id) IS NOT TRUE"
    ).selectExpr(
        "labeling_id",
        "id AS reading_id",
        "nearest.cluster AS predicted_label",
        "nearest.distance",
    )
