"""Brute-force DuckDB SQL reference queries for validating the Spark density peaks jobs.

The queries compare all pairs of points and propagate labels one hop at a time, so they only suit small tables.
"""

from airstrata.defaults import (
    CLUSTERS,
    CUTOFF,
    EMBEDDING_CLUSTERS,
    EMBEDDING_CUTOFF,
    TRAINING_END,
)
from airstrata.plans.distances_sql import EMBEDDING_CTES, SURVEY_CTES, distance
from airstrata.plans.evaluation_sql import ari_subquery, matching_ctes
from airstrata.plans.ingest_sql import READING_CTES, SEASON
from airstrata.plans.peaks import MIN_DELTA, MIN_RHO

_PAIR_DISTANCE = "list_distance(a.features, b.features)"


def peak_ctes(
    points_table: str,
    cutoff: object = CUTOFF,
    is_center: str = f"place <= {CLUSTERS}",
    rho: str = "count(*) - 1",
    delta: str = "coalesce(parent.apart, farthest)",
) -> str:
    """Build CTEs that run density peaks clustering for each ``grp`` in ``points_table``.

    ``graph`` holds the decision graph and ``clustered`` adds the cluster assignments.
    The enclosing query must use WITH RECURSIVE.
    """
    return f"""
density AS (
    SELECT grp, a.id, CAST({rho} AS BIGINT) AS rho
    FROM {points_table} a JOIN {points_table} b USING (grp) WHERE {_PAIR_DISTANCE} < {cutoff} GROUP BY grp, a.id),
dense AS MATERIALIZED (SELECT * FROM {points_table} JOIN density USING (grp, id)),
reaches AS MATERIALIZED (
    SELECT grp, a.id, min({_PAIR_DISTANCE}) FILTER (WHERE b.rho > a.rho) AS nearest, max({_PAIR_DISTANCE}) AS farthest
    FROM dense a JOIN dense b USING (grp) GROUP BY grp, a.id),
parent AS (
    SELECT grp, a.id, nearest AS apart, min(b.id) AS parent_id
    FROM (SELECT * FROM dense JOIN reaches USING (grp, id)) a JOIN dense b USING (grp)
    WHERE b.rho > a.rho AND {_PAIR_DISTANCE} = nearest GROUP BY ALL),
graph AS MATERIALIZED (
    SELECT *, {is_center} AS is_center FROM (
        SELECT dense.*, parent_id, {delta} AS delta, rho * delta AS gamma,
            CAST(row_number() OVER (PARTITION BY grp ORDER BY gamma DESC, id) AS INT) AS place
        FROM dense JOIN reaches USING (grp, id) LEFT JOIN parent USING (grp, id))),
reached AS (
    SELECT grp, id, id AS center_id, place AS cluster, 0 AS hops FROM graph WHERE is_center
    UNION ALL
    SELECT child.grp, child.id, center_id, cluster, hops + 1
    FROM graph child JOIN reached ON child.grp = reached.grp AND child.parent_id = reached.id WHERE NOT is_center),
clustered AS (SELECT * FROM graph LEFT JOIN reached USING (grp, id))"""


def _sweep_scores_query(sweep_query: str, param_column: str) -> str:
    return f"""WITH RECURSIVE
dated AS (
    SELECT {param_column}, cluster, surveyed_on AS ts, {SEASON} AS season
    FROM ({sweep_query}) JOIN survey_points USING (point_id) WHERE ts IS NOT NULL),
{matching_ctes("dated", param_column, "cluster")}
SELECT {param_column}, n AS points, CAST(count(DISTINCT cluster) AS INT) AS clusters,
    count(*) - count(cluster) AS unassigned, count(*) FILTER (WHERE taken[cluster] = season) AS correct, ari
FROM dated NATURAL JOIN matching NATURAL JOIN {ari_subquery("dated", param_column, "cluster", "season")} GROUP BY ALL"""


_WITH_PEAKS_BY_RANK = f"WITH RECURSIVE {SURVEY_CTES}, {peak_ctes('surveyed')}"
_WITH_PEAKS_BY_THRESHOLD = f"""WITH RECURSIVE {SURVEY_CTES},
{peak_ctes("surveyed", is_center=f"rho >= {MIN_RHO} AND delta >= {MIN_DELTA}")}"""
_IS_AUTO_CENTER = (
    "place = 1 OR gamma > avg(gamma) OVER () + 3 * stddev_pop(gamma) OVER ()"
)

LOCAL_DENSITY = f"{_WITH_PEAKS_BY_RANK} SELECT id AS point_id, rho FROM density"

DECISION_GRAPH = f"{_WITH_PEAKS_BY_RANK} SELECT id AS point_id, rho, parent_id, delta, gamma FROM graph"

PEAKS = f"""{_WITH_PEAKS_BY_RANK}
SELECT place AS cluster, id AS point_id, rho, delta, gamma, parent_id, features, surveyed_on
FROM graph WHERE is_center"""

DECISION_GRAPH_BINS = f"""{_WITH_PEAKS_BY_RANK}
SELECT rho // 5 AS rho_bin, CAST(floor(delta / 5) AS BIGINT) AS delta_bin, count(*) AS n,
    CAST(count(*) FILTER (WHERE is_center) AS INT) AS centers
FROM graph GROUP BY ALL"""

CLUSTERED_POINTS = f"{_WITH_PEAKS_BY_RANK} SELECT id AS point_id, center_id, cluster, hops FROM clustered"

CLUSTERS_BY_CUTOFF = f"""WITH RECURSIVE {SURVEY_CTES},
swept AS (SELECT CAST(range AS INT) AS grp, id, features FROM surveyed, range(12, 19)),
{peak_ctes("swept", cutoff="grp")}
SELECT grp AS cutoff, id AS point_id, rho, is_center, cluster FROM clustered"""

CLUSTERS_BY_COUNT = f"""{_WITH_PEAKS_BY_RANK},
counts AS (SELECT CAST(range AS INT) AS k FROM range(1, 9)),
spread AS (
    SELECT k, id, place AS cluster FROM graph, counts WHERE place <= k
    UNION ALL
    SELECT k, child.id, cluster FROM graph child JOIN spread ON child.parent_id = spread.id WHERE place > k)
SELECT k, id AS point_id, cluster FROM graph CROSS JOIN counts LEFT JOIN spread USING (k, id)"""

SCORES_BY_CUTOFF = _sweep_scores_query(CLUSTERS_BY_CUTOFF, "cutoff")

SCORES_BY_COUNT = _sweep_scores_query(CLUSTERS_BY_COUNT, "k")

SWEEP_BINS = f"""
SELECT sweep, setting, cluster, TRY_CAST(floor(features[3] / 2) AS BIGINT) AS x_bin,
    TRY_CAST(floor(features[4] / 10) AS BIGINT) AS y_bin, count(*) AS n
FROM (
    SELECT 'cutoff' AS sweep, cutoff AS setting, point_id, cluster FROM ({CLUSTERS_BY_CUTOFF})
    UNION ALL SELECT 'clusters', k, point_id, cluster FROM ({CLUSTERS_BY_COUNT}))
JOIN survey_points USING (point_id) GROUP BY ALL"""

CLUSTERS_BY_THRESHOLD = f"""{_WITH_PEAKS_BY_THRESHOLD}
SELECT id AS point_id, CASE WHEN is_center THEN 'center' WHEN delta >= {MIN_DELTA} THEN 'outlier' ELSE 'member' END
    AS role, center_id, nullif(count(center_id) OVER (PARTITION BY center_id), 0) AS cluster_size
FROM clustered"""

HALO = f"""{_WITH_PEAKS_BY_THRESHOLD},
border AS (
    SELECT DISTINCT a.id, a.rho AS border_rho FROM clustered a, clustered b
    WHERE a.center_id != b.center_id AND {_PAIR_DISTANCE} < {CUTOFF})
SELECT id AS point_id, center_id, rho, border_rho IS NOT NULL AS is_border,
    center_id IS NULL OR rho <= coalesce(max(border_rho) OVER (PARTITION BY center_id), -1) AS is_halo
FROM clustered LEFT JOIN border USING (id)"""

AUTOMATIC_CLUSTERS = f"""WITH RECURSIVE {SURVEY_CTES}, {peak_ctes("surveyed", is_center=_IS_AUTO_CENTER)}
SELECT id AS point_id, CAST(count(*) FILTER (WHERE is_center) OVER () AS INT) AS k, is_center, cluster FROM clustered"""

EXTENDED_CLUSTERS = f"""WITH RECURSIVE {SURVEY_CTES},
earlier AS (SELECT * FROM surveyed WHERE surveyed_on < DATE '{TRAINING_END}'),
{peak_ctes("earlier")},
nearest AS (
    SELECT a.id, min({{'apart': {distance("a.features", "b.features")}, 'other': b.id, 'cluster': cluster}}) AS best
    FROM (SELECT * FROM surveyed ANTI JOIN earlier USING (id)) a LEFT JOIN clustered b USING (grp) GROUP BY a.id)
SELECT id AS point_id, best.other AS nearest_id, best.apart AS distance, best.cluster AS cluster FROM nearest"""

STATION_YEAR_CLUSTERS = f"""WITH RECURSIVE {READING_CTES},
yearly AS (SELECT dense_rank() OVER (ORDER BY station_id, year(ts)) AS grp, * FROM readings),
{peak_ctes("yearly")}
SELECT id AS reading_id, station_id, CAST(year(ts) AS INT) AS year, rho, parent_id, delta, cluster FROM clustered"""

GRID_CLUSTERS = f"""WITH RECURSIVE {READING_CTES},
cells AS (
    SELECT 0 AS grp, min(id) AS id, corner AS features, count(*) AS points
    FROM (SELECT id, list_transform(features, lambda value: floor(value / 5) * 5 + 0) AS corner FROM readings)
    GROUP BY corner),
{peak_ctes("cells", rho="sum(b.points) - 1")}
SELECT id AS cell_id, features, points, rho, parent_id, delta, cluster FROM clustered"""

EMBEDDING_PEAK_CLUSTERS = f"""WITH RECURSIVE {EMBEDDING_CTES},
{peak_ctes("embedded", EMBEDDING_CUTOFF, f"place <= {EMBEDDING_CLUSTERS}")}
SELECT id AS vec_id, rho, parent_id, delta, cluster FROM clustered"""
