"""DuckDB reference queries used to cross-check the Spark reporting jobs."""

from airstrata.plans.distances_sql import (
    SEASON_INITIAL_CENTERS,
    assigned_ctes,
    distance,
)
from airstrata.plans.evaluation_sql import LABEL_CTES
from airstrata.plans.ingest_sql import READING_CTES
from airstrata.plans.reports import BIN_WIDTHS, CLUSTER_VIEWS, SEASON_VIEWS
from airstrata.sources.readings import MEASURES


def daily_series_query(day_column: str) -> str:
    """Build a query for the count, min, mean and max of each measure, grouped by ``day_column``."""
    return f"""WITH {READING_CTES}
SELECT {day_column}, measure, count(*) AS n, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT {day_column}, unnest({list(MEASURES)}) AS measure, unnest([{", ".join(MEASURES)}]) AS value FROM readings)
GROUP BY ALL"""


DAILY_SERIES = daily_series_query("day_of_year")

LABELED_SCATTER = f"""WITH {LABEL_CTES}, {READING_CTES}
SELECT labeling_id, label_no, TRY_CAST(floor(temperature / 2) AS BIGINT) AS x_bin,
    TRY_CAST(floor(pm1 / 10) AS BIGINT) AS y_bin, count(*) AS n
FROM given JOIN readings ON id = reading_id GROUP BY ALL"""

_VIEWS = " UNION ALL ".join(
    f"""SELECT '{label}' AS label_kind, '{x}' AS x_name, '{y}' AS y_name, {label} AS label_no,
        TRY_CAST(floor({x} / {BIN_WIDTHS[x]}) AS BIGINT) AS x_bin,
        TRY_CAST(floor({y} / {BIN_WIDTHS[y]}) AS BIGINT) AS y_bin, count(*) AS n
    FROM labeled GROUP BY ALL"""
    for label, x, y in SEASON_VIEWS + CLUSTER_VIEWS
)

STANDARD_SCATTERS = f"""WITH {READING_CTES},
labeled AS (
    SELECT *, list_transform({SEASON_INITIAL_CENTERS}, lambda center: {distance("features", "center")}) AS distances,
        list_position(distances, list_min(distances)) AS cluster
    FROM readings)
{_VIEWS}"""

CLUSTER_SPELLS = f"""WITH {assigned_ctes()},
changes AS (
    SELECT *, cluster_no IS DISTINCT FROM lag(cluster_no) OVER (PARTITION BY set_id, station_id ORDER BY ts, id)
        AS opens
    FROM assigned),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY set_id, station_id ORDER BY ts, id) AS spell FROM changes)
SELECT set_id, station_id, CAST(spell AS BIGINT) AS spell_no, cluster_no, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS points, lead(cluster_no) OVER (PARTITION BY set_id, station_id ORDER BY spell) AS next_cluster
FROM numbered GROUP BY set_id, station_id, spell, cluster_no"""
