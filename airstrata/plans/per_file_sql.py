"""DuckDB reference queries used to cross-check the per-file Spark clustering jobs."""

from airstrata.plans.distances_sql import METRICS, named_coordinates
from airstrata.plans.evaluation_sql import ari_subquery, matching_ctes
from airstrata.plans.ingest_sql import EXPORT_CTES
from airstrata.plans.kmeans_sql import DISTANCE_BY_METRIC, lloyd_ctes
from airstrata.plans.peaks_sql import peak_ctes
from airstrata.sources.readings import FEATURES

_WITH_FILES = f"""WITH RECURSIVE {EXPORT_CTES},
files AS MATERIALIZED (SELECT file_id AS grp, id, season, features FROM loaded),
bounds AS (
    SELECT grp, feature, place, round(min(value)) AS lo, round(max(value)) AS hi
    FROM (SELECT grp, unnest({list(FEATURES)}) AS feature, unnest([1, 2, 3, 4]) AS place, unnest(features) AS value
        FROM files)
    GROUP BY ALL),
drawn AS (
    SELECT grp, cluster, list(
        lo + if(hi = lo, 0, CAST('0x' || left(md5('42:' || cluster || ':' || feature), 8) AS BIGINT) % (hi - lo))
        ORDER BY place) AS center
    FROM bounds, (SELECT unnest([1, 2, 3, 4]) AS cluster) GROUP BY ALL)"""

_INITIAL_CENTERS_QUERY = f"""SELECT grp, metric, list(center ORDER BY cluster) AS centers
    FROM drawn, (SELECT unnest({list(METRICS)}) AS metric) GROUP BY ALL"""


def _listing_query(
    table: str, keys: str, leading_columns: str, trailing_columns: str = ""
) -> str:
    return f"""{matching_ctes(table, keys, "cluster")}
SELECT grp AS file_id, {leading_columns}, cluster, taken[cluster] AS matched_season, ari,
    row_number() OVER (PARTITION BY {keys} ORDER BY matched_season NULLS LAST, id) AS position{trailing_columns}
FROM {table} JOIN matching USING ({keys}) JOIN {ari_subquery(table, keys, "cluster", "season")} USING ({keys})"""


_PEAK_LISTING = _listing_query(
    "clustered", "grp", "id, season, rho, delta, parent_id, is_center"
)
_KMEANS_LISTING = _listing_query(
    "labeled", "grp, metric", "metric, id, season", ", updates, converged"
)

STARTING_CENTERS = f"{_WITH_FILES} SELECT grp AS file_id, cluster, {named_coordinates('center')} FROM drawn"

DENSITY_PEAKS_LISTING = f"{_WITH_FILES}, {peak_ctes('files')}, {_PEAK_LISTING}"

LEGACY_DENSITY_PEAKS_LISTING = f"{_WITH_FILES}, {peak_ctes('files', rho='count(*)', delta='farthest')}, {_PEAK_LISTING}"

KMEANS_LISTING = f"{_WITH_FILES}, {lloyd_ctes('files', _INITIAL_CENTERS_QUERY, DISTANCE_BY_METRIC)}, {_KMEANS_LISTING}"

LEGACY_KMEANS_LISTING = f"""{_WITH_FILES},
{lloyd_ctes("files", _INITIAL_CENTERS_QUERY, DISTANCE_BY_METRIC, target="[mean[1], center[2], center[3], mean[4]]", turns=4)},
{_KMEANS_LISTING}"""

METHOD_RANKING = f"""
SELECT *, CAST(rank() OVER (PARTITION BY file_id ORDER BY ari DESC) AS INT) AS place FROM (
    SELECT file_id, method, count(*) AS points, CAST(count(DISTINCT cluster) AS INT) AS clusters,
        count(*) - count(cluster) AS unassigned, count(*) FILTER (WHERE matched_season = season) AS correct, ari
    FROM (
        SELECT file_id, 'density_peaks' AS method, season, cluster, matched_season, ari FROM ({DENSITY_PEAKS_LISTING})
        UNION ALL SELECT file_id, metric, season, cluster, matched_season, ari FROM ({KMEANS_LISTING}))
    GROUP BY ALL)"""

READINGS_LISTING = f"""WITH RECURSIVE {EXPORT_CTES}
SELECT file_id, method, id, position, matched_season, temperature, humidity, pressure, pm1, day_of_year,
    rho, delta, parent_id
FROM (
    SELECT 'density_peaks' AS method, * FROM ({DENSITY_PEAKS_LISTING})
    UNION ALL BY NAME SELECT metric AS method, * FROM ({KMEANS_LISTING}))
JOIN loaded USING (file_id, id)"""

DUST_BINS = f"""WITH RECURSIVE {EXPORT_CTES}
SELECT file_id, measure, CAST(day_of_year // 7 AS BIGINT) AS x_bin,
    value // 10 - CAST(value % 10 < 0 AS INT) AS y_bin, count(*) AS n
FROM (SELECT *, unnest(['pm1', 'pm25', 'pm10']) AS measure, unnest([pm1, pm25, pm10]) AS value FROM loaded)
GROUP BY ALL"""

FOLD_STABILITY = f"""WITH RECURSIVE {EXPORT_CTES},
runs AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY file_id, range) AS grp, file_id, CAST(range AS INT) AS fold, id, season, features
    FROM loaded, range(6) WHERE id % 5 != range),
{peak_ctes("runs")},
compared AS MATERIALIZED (
    SELECT rerun.*, whole.cluster AS full_cluster, rerun.is_center AND whole.is_center AS center_in_both
    FROM clustered rerun JOIN clustered whole USING (file_id, id) WHERE whole.fold = 5 AND rerun.fold < 5)
SELECT file_id, fold, count(*) AS points, CAST(count(*) FILTER (WHERE center_in_both) AS INT) AS same_centers,
    count(*) - count(cluster) AS unassigned, with_full.ari AS ari, with_season.ari AS season_ari
FROM compared JOIN {ari_subquery("compared", "file_id, fold", "cluster", "full_cluster")} with_full USING (file_id, fold)
JOIN {ari_subquery("compared", "file_id, fold", "cluster", "season")} with_season USING (file_id, fold) GROUP BY ALL"""
