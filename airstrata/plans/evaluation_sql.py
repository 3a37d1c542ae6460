"""DuckDB reference queries for cross-checking the Spark evaluation jobs."""

from airstrata.plans.distances_sql import assigned_ctes, distance, mean
from airstrata.plans.ingest_sql import READING_CTES, SEASON
from airstrata.sources.readings import FEATURES


def ari_subquery(table: str, keys: str, label_col: str, truth_col: str) -> str:
    """Build a subquery that computes the pair counts and adjusted Rand index for each group in ``table``."""
    return f"""(
    SELECT *, coalesce(2 * CAST(pairs * s - a * b AS DOUBLE) / nullif(pairs * (a + b) - 2 * a * b, 0), 1) AS ari
    FROM (
        SELECT {keys}, count(*) AS n, CAST(count(*) AS HUGEINT) * (count(*) - 1) // 2 AS pairs,
            sum(in_cell - 1) // 2 AS s, sum(in_label - 1) // 2 AS a, sum(in_class - 1) // 2 AS b
        FROM (
            SELECT {keys}, count(*) OVER (PARTITION BY {keys}, {label_col}, {truth_col}) AS in_cell,
                count(*) OVER (PARTITION BY {keys}, {label_col}) AS in_label,
                count(*) OVER (PARTITION BY {keys}, {truth_col}) AS in_class
            FROM {table})
        GROUP BY ALL))"""


def matching_ctes(table: str, keys: str, cluster_col: str) -> str:
    """Build CTEs that greedily match each group's clusters 1-4 to seasons (``matching.taken``). Requires WITH RECURSIVE."""
    return f"""
votes AS (SELECT {keys}, {cluster_col} AS turn, season, count(*) AS n FROM {table} GROUP BY ALL),
choosing AS (
    SELECT DISTINCT {keys}, 1 AS turn, CAST([] AS INT[]) AS taken FROM votes
    UNION ALL
    SELECT {keys}, turn + 1, list_append(taken, first(season ORDER BY coalesce(n, 0) DESC, season))
    FROM choosing CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS season) LEFT JOIN votes USING ({keys}, turn, season)
    WHERE NOT list_contains(taken, season) GROUP BY {keys}, turn, taken),
matching AS (SELECT {keys}, taken FROM choosing WHERE turn = 5)"""


LABEL_CTES = f"""
given AS (SELECT DISTINCT labeling_id, reading_id, label_no FROM outside_labels),
dated AS (
    SELECT given.*, station_id, {SEASON} AS season FROM given JOIN sensor_readings USING (reading_id)
    WHERE ts IS NOT NULL),
overlap AS (
    SELECT a.labeling_id AS labeling_a, b.labeling_id AS labeling_b, a.label_no AS label_a, b.label_no AS label_b
    FROM given a JOIN given b USING (reading_id) WHERE a.labeling_id < b.labeling_id)"""

CONTINGENCY = f"""WITH {LABEL_CTES}
SELECT labeling_id, label_no, wanted AS season, count(*) FILTER (WHERE dated.season = wanted) AS n
FROM dated, (SELECT unnest([1, 2, 3, 4]) AS wanted) GROUP BY labeling_id, label_no, wanted"""

ALIGNED_LABELS = f"""WITH RECURSIVE {LABEL_CTES},
ranked AS (
    SELECT *, if(label_no IS NULL, NULL, dense_rank() OVER (PARTITION BY labeling_id ORDER BY label_no)) AS place
    FROM dated),
{matching_ctes("ranked", "labeling_id", "place")}
SELECT labeling_id, reading_id, label_no, season, CAST(coalesce(taken[place], place) AS INT) AS "matched"
FROM ranked JOIN matching USING (labeling_id)"""

SEASON_AGREEMENT = f"""WITH {LABEL_CTES}
SELECT labeling_id, n, CAST(s AS BIGINT) AS same_both, CAST(a AS BIGINT) AS same_label,
    CAST(b AS BIGINT) AS same_season, ari
FROM {ari_subquery("dated", "labeling_id", "label_no", "season")}"""

STATION_SCORES = f"""WITH {assigned_ctes()},
yearly AS (SELECT *, CAST(year(ts) AS INT) AS year FROM assigned)
SELECT set_id, station_id, year, n AS points, CAST(count(DISTINCT cluster_no) AS INT) AS clusters,
    CAST(count(DISTINCT season) AS INT) AS seasons, ari
FROM yearly NATURAL JOIN {ari_subquery("yearly", "set_id, station_id, year", "cluster_no", "season")} GROUP BY ALL"""

LABELING_COVERAGE = f"""WITH {LABEL_CTES}
SELECT labeling_id, count(*) AS readings, count(*) - count(label_no) AS unassigned,
    count(DISTINCT label_no) AS clusters, count(*) - count(station_id) AS unknown_ids,
    (SELECT count(*) FROM sensor_readings) - count(station_id) AS uncovered
FROM given LEFT JOIN sensor_readings USING (reading_id) GROUP BY labeling_id"""

LABEL_CHANGES = f"""WITH {LABEL_CTES},
sizes AS (SELECT labeling_id, count(*) AS size FROM given GROUP BY ALL)
SELECT a.labeling_id AS labeling_a, b.labeling_id AS labeling_b, count(overlap.labeling_a) AS shared,
    count(*) FILTER (WHERE label_a IS DISTINCT FROM label_b) AS moved,
    a.size - shared AS only_a, b.size - shared AS only_b
FROM sizes a JOIN sizes b ON a.labeling_id < b.labeling_id
LEFT JOIN overlap ON overlap.labeling_a = a.labeling_id AND overlap.labeling_b = b.labeling_id
GROUP BY a.labeling_id, b.labeling_id, a.size, b.size"""

LABELING_AGREEMENT = f"""WITH {LABEL_CTES}
SELECT labeling_a, labeling_b, n AS shared, count(DISTINCT [label_a]) AS labels_a,
    count(DISTINCT [label_b]) AS labels_b, ari
FROM overlap NATURAL JOIN {ari_subquery("overlap", "labeling_a, labeling_b", "label_a", "label_b")} GROUP BY ALL"""

SELECTED_MEMBERS = f"""WITH {LABEL_CTES},
members AS (SELECT labeling_id, reading_id, station_id, label_no, season FROM dated)
SELECT 'cluster' AS selection, * FROM members WHERE label_no = 2
UNION ALL SELECT 'season', * FROM members WHERE season = 1
UNION ALL SELECT 'unassigned', * FROM members WHERE label_no IS NULL
UNION ALL SELECT 'assigned', * FROM members WHERE label_no IS NOT NULL"""

CLUSTER_PROFILES = f"""WITH {LABEL_CTES}, {READING_CTES}
SELECT labeling_id, label_no, feature, count(*) AS n, min(value) AS min_value, avg(value) AS mean_value,
    median(value) AS median_value, max(value) AS max_value
FROM (
    SELECT labeling_id, label_no, unnest({list(FEATURES)}) AS feature, unnest(features) AS value
    FROM given JOIN readings ON id = reading_id)
GROUP BY ALL"""

CLUSTER_LISTING = f"""WITH {LABEL_CTES}
SELECT *, row_number() OVER (PARTITION BY labeling_id ORDER BY label_no NULLS LAST, reading_id) AS position
FROM given"""

EXTENDED_LABELS = f"""WITH {LABEL_CTES}, {READING_CTES},
taught AS (SELECT * FROM given JOIN readings ON id = reading_id WHERE label_no IS NOT NULL),
centers AS (SELECT labeling_id, label_no, {mean()} AS center FROM taught GROUP BY ALL),
nearest AS (
    SELECT labeling_id, id, min({{'distance': {distance("features", "center")}, 'label_no': label_no}}) AS best
    FROM readings, centers GROUP BY ALL)
SELECT labeling_id, id AS reading_id, best.label_no AS predicted_label, best.distance AS distance
FROM nearest ANTI JOIN taught USING (labeling_id, id)"""
