"""DuckDB SQL reference queries for validating the Spark k-means jobs, using one full scan per update."""

from airstrata.plans.distances_sql import (
    EMBEDDING_CTES,
    METRICS,
    SEASON_INITIAL_CENTERS,
    assigned_ctes,
    distance,
    mean,
    named_coordinates,
)
from airstrata.plans.evaluation_sql import ari_subquery, matching_ctes
from airstrata.plans.ingest_sql import READING_CTES
from airstrata.sources.readings import FEATURES

_EUCLIDEAN = distance("features", "center")
DISTANCE_BY_METRIC = f"""CASE metric {" ".join(f"WHEN '{name}' THEN {distance('features', 'center', name)}" for name in METRICS)}
    END"""


def lloyd_ctes(
    points_table: str,
    init_query: str,
    distance_expr: str = _EUCLIDEAN,
    max_updates: int = 300,
    dimensions: int = 4,
    target: str = "mean",
    turns: int = 1,
) -> str:
    """Build CTEs that run k-means for each ``(grp, metric, centers)`` row of ``init_query``.

    ``metric`` identifies the run. ``steps`` holds the centers after each step, ``models`` the final centers
    per run, ``labeled`` the final point assignments, and ``fitted`` one row per final center. Each update
    takes ``turns`` steps; if ``turns`` is greater than 1, each step updates a single center.

    The enclosing query must use WITH RECURSIVE.
    """

    def build_assignment_query(centers_relation: str) -> str:
        return f"""
            SELECT *, list_transform(centers, lambda center: {distance_expr}) AS distances, list_min(distances) AS distance,
                if(distance IS NULL, NULL, list_position(distances, distance)) AS cluster
            FROM {centers_relation} JOIN {points_table} USING (grp)"""

    return f"""
steps AS (
    SELECT grp, metric, 0 AS step, centers, CAST(NULL AS INT[]) AS labels, false AS converged, false AS done
    FROM ({init_query})
    UNION ALL (
        WITH active AS (SELECT * FROM steps WHERE NOT done),
        placed AS MATERIALIZED (
            SELECT grp, metric, id, features, cluster FROM ({build_assignment_query("(SELECT grp, metric, centers FROM active)")})),
        fresh AS (SELECT grp, metric, list(coalesce(cluster, 0) ORDER BY id) AS now FROM placed GROUP BY ALL),
        means AS (SELECT grp, metric, cluster, {mean(dimensions)} AS mean FROM placed GROUP BY ALL),
        moved AS (
            SELECT grp, metric, list(
                if(mean IS NOT NULL AND ({turns} = 1 OR cluster = step % {turns} + 1), {target}, center)
                ORDER BY cluster) AS targets
            FROM (SELECT grp, metric, step, unnest(centers) AS center, generate_subscripts(centers, 1) AS cluster
                FROM active) LEFT JOIN means USING (grp, metric, cluster)
            GROUP BY ALL),
        judged AS (
            SELECT *, step % {turns} = 0 AND step > 0 AND now IS NOT DISTINCT FROM labels AS same,
                same OR step = {turns * max_updates} AS stops
            FROM active LEFT JOIN fresh USING (grp, metric) JOIN moved USING (grp, metric))
        SELECT grp, metric, if(stops, step, step + 1), if(stops, centers, targets),
            if(step % {turns} = 0, now, labels), same, stops
        FROM judged)),
models AS (SELECT grp, metric, CAST(step // {turns} AS INT) AS updates, centers, converged FROM steps WHERE done),
replayed AS ({build_assignment_query("(SELECT grp, metric, step, centers FROM steps WHERE NOT done)")}),
labeled AS ({build_assignment_query("models")}),
fitted AS (
    SELECT * EXCLUDE (found), coalesce(found, 0) AS members
    FROM (SELECT *, unnest(centers) AS center, CAST(generate_subscripts(centers, 1) AS INT) AS cluster FROM models)
    NATURAL LEFT JOIN (SELECT grp, metric, cluster, count(*) AS found FROM labeled GROUP BY ALL))"""


def _init_from_seasons(run_names: object = "euclidean") -> str:
    run_names = [run_names] if isinstance(run_names, str) else list(run_names)
    return f"SELECT 0 AS grp, unnest({run_names}) AS metric, {SEASON_INITIAL_CENTERS} AS centers"


def _init_from_first_points(points_table: str, num_clusters: int) -> str:
    return f"""SELECT grp, '' AS metric, list(features ORDER BY id) AS centers
        FROM (SELECT * FROM {points_table} ORDER BY id LIMIT {num_clusters}) GROUP BY grp"""


_NETWORK_CTE = "network AS (SELECT 0 AS grp, id, ts, season, features FROM readings)"
_WITH_NETWORK = f"WITH RECURSIVE {READING_CTES}, {_NETWORK_CTE}"
_SCORES_SUBQUERY = f"""(SELECT metric, coalesce(ari, 1) AS ari
    FROM models LEFT JOIN {ari_subquery("labeled", "metric", "cluster", "season")} USING (metric))"""
_CENTER_COLUMNS = f"cluster, members, {named_coordinates('center')}"
_SQUARED_DIFFS = [f"pow(features[{i}] - center[{i}], 2)" for i in range(1, 5)]
_STANDARDIZED_SQUARED_DISTANCE = " + ".join(
    f"coalesce({squared_diff} / variances[{i}], 0)"
    for i, squared_diff in enumerate(_SQUARED_DIFFS, start=1)
)
_DISTANCE_BY_FEATURE_SET = f"""sqrt(CASE metric WHEN 'all' THEN {" + ".join(_SQUARED_DIFFS)}
    WHEN 'weather' THEN {" + ".join(_SQUARED_DIFFS[:3])} ELSE {_SQUARED_DIFFS[0]} + {_SQUARED_DIFFS[3]} END)"""

FEATURE_BOUNDS = f"""WITH {READING_CTES}
SELECT station_id, feature, min(value) AS min_value, max(value) AS max_value,
    TRY_CAST(round(min(value)) AS BIGINT) AS lo, TRY_CAST(round(max(value)) AS BIGINT) AS hi
FROM (SELECT station_id, unnest({list(FEATURES)}) AS feature, unnest(features) AS value FROM readings) GROUP BY ALL"""

SEASON_TABLE = f"""{_WITH_NETWORK}, {lloyd_ctes("network", _init_from_first_points("network", 4), max_updates=5)}
SELECT cluster, season, count(id) AS n
FROM (SELECT cluster, unnest([1, 2, 3, 4]) AS season FROM fitted) LEFT JOIN labeled USING (cluster, season)
GROUP BY ALL"""

NETWORK_LABELS = f"""{_WITH_NETWORK}, {lloyd_ctes("network", _init_from_seasons())},
{matching_ctes("labeled", "metric", "cluster")}
SELECT id AS reading_id, season, cluster, taken[cluster] AS matched_season, ari
FROM labeled JOIN matching USING (metric) JOIN {_SCORES_SUBQUERY} USING (metric)"""

CENTERS_BY_METRIC = f"""{_WITH_NETWORK}, {lloyd_ctes("network", _init_from_seasons(METRICS), DISTANCE_BY_METRIC)}
SELECT metric, {_CENTER_COLUMNS}, updates, converged, ari FROM fitted JOIN {_SCORES_SUBQUERY} USING (metric)"""

CANBERRA_CENTERS = f"""{_WITH_NETWORK},
{lloyd_ctes("network", _init_from_seasons(), distance("features", "center", "canberra"))}
SELECT {_CENTER_COLUMNS}, updates, converged FROM fitted"""

_INIT_FROM_CENTER_SETS = "SELECT 0 AS grp, set_id AS metric, list(center ORDER BY cluster_no) AS centers FROM centers GROUP BY ALL"
RUNS_BY_START_SET = f"""WITH RECURSIVE {assigned_ctes("true")}, {_NETWORK_CTE}, {lloyd_ctes("network", _INIT_FROM_CENTER_SETS)}
SELECT metric AS set_id, CAST(len(centers) AS INT) AS k, CAST(count(DISTINCT cluster) AS INT) AS clusters,
    updates, converged, coalesce(sum(distance * distance), 0) AS cost, ari
FROM models JOIN {_SCORES_SUBQUERY} USING (metric) LEFT JOIN (SELECT metric, cluster, distance FROM labeled) USING (metric)
GROUP BY ALL"""

CENTERS_BY_STATION = f"""WITH RECURSIVE {READING_CTES},
stations AS (SELECT station_id AS grp, id, features FROM readings),
{lloyd_ctes("stations", f"SELECT DISTINCT grp, '' AS metric, {SEASON_INITIAL_CENTERS} AS centers FROM stations")}
SELECT grp AS station_id, {_CENTER_COLUMNS}, updates, converged FROM fitted"""

STANDARDIZED_CENTERS = f"""{_WITH_NETWORK},
scaled AS (
    SELECT *, [{", ".join(f"nullif(var_pop(features[{i}]) OVER (), 0)" for i in range(1, 5))}] AS variances
    FROM network),
{lloyd_ctes("scaled", _init_from_seasons(), f"sqrt({_STANDARDIZED_SQUARED_DISTANCE})")}
SELECT {_CENTER_COLUMNS}, ari FROM fitted JOIN {_SCORES_SUBQUERY} USING (metric)"""

CENTERS_BY_FEATURE_SET = f"""{_WITH_NETWORK},
{lloyd_ctes("network", _init_from_seasons(["all", "weather", "temperature_pm1"]), _DISTANCE_BY_FEATURE_SET)}
SELECT metric AS feature_set, cluster, members,
    CASE metric WHEN 'all' THEN center WHEN 'weather' THEN center[1:3] ELSE [center[1], center[4]] END AS center, ari
FROM fitted JOIN {_SCORES_SUBQUERY} USING (metric)"""

CONVERGENCE_TRACE = f"""{_WITH_NETWORK}, {lloyd_ctes("network", _init_from_seasons())}
SELECT step AS round_no, count(*) FILTER (WHERE cluster IS DISTINCT FROM earlier) AS moved,
    sum(distance * distance) AS cost
FROM (SELECT step, cluster, distance, lag(cluster) OVER (PARTITION BY id ORDER BY step) AS earlier FROM replayed)
GROUP BY step"""

MONTHLY_CENTERS = f"""WITH RECURSIVE {READING_CTES},
monthly AS (
    SELECT id, features, CAST(date_trunc('month', ts) AS DATE) AS month_start,
        dense_rank() OVER (ORDER BY month_start) AS nth
    FROM readings),
states AS (
    SELECT 0 AS step, CAST(NULL AS DATE) AS month_start, unnest([1, 2, 3, 4]) AS cluster, CAST(0 AS BIGINT) AS added,
        CAST(0 AS BIGINT) AS members, CAST([0, 0, 0, 0] AS DOUBLE[]) AS sums, unnest({SEASON_INITIAL_CENTERS}) AS center
    UNION ALL (
        WITH offered AS (
            SELECT states.* EXCLUDE (month_start), monthly.month_start, features,
                CAST(row_number() OVER (PARTITION BY id ORDER BY {_EUCLIDEAN}, cluster) = 1 AS INT) AS won
            FROM states JOIN monthly ON nth = step + 1),
        grown AS (
            SELECT step, month_start, cluster, center, sum(won) AS gained, any_value(members) + sum(won) AS size,
                [{", ".join(f"any_value(sums)[{i}] + sum(won * features[{i}])" for i in range(1, 5))}] AS totals
            FROM offered GROUP BY step, month_start, cluster, center)
        SELECT step + 1, month_start, cluster, gained, size, totals,
            if(size = 0, center, list_transform(totals, lambda total: total / size))
        FROM grown))
SELECT month_start, cluster, added, members, {named_coordinates("center")} FROM states WHERE step > 0"""

EMBEDDING_LABELS = f"""WITH RECURSIVE {EMBEDDING_CTES},
{lloyd_ctes("embedded", _init_from_first_points("embedded", 10), distance("features", "center", "cosine", 64), dimensions=64)}
SELECT id AS vec_id, cluster, ari
FROM labeled JOIN {ari_subquery("labeled", "metric", "cluster", "label")} USING (metric)"""
