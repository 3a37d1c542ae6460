"""Brute-force DuckDB SQL reference queries for validating the Spark distance jobs."""

from airstrata.defaults import CUTOFF, EMBEDDING_CUTOFF
from airstrata.plans.ingest_sql import READING_CTES
from airstrata.sources.center_sets import SEASON_CENTERS
from airstrata.sources.readings import FEATURES

METRICS = ("euclidean", "cityblock", "chebyshev", "cosine")


def distance(a: str, b: str, metric: str = "euclidean", dimensions: int = 4) -> str:
    """Build a SQL expression for the distance between two lists, with its terms in feature order."""

    def join_terms(template: str, separator: str = " + ") -> str:
        return separator.join(
            template.format(x=f"{a}[{i}]", y=f"{b}[{i}]")
            for i in range(1, dimensions + 1)
        )

    return {
        "euclidean": f"sqrt({join_terms('({x} - {y}) * ({x} - {y})')})",
        "cityblock": f"({join_terms('abs({x} - {y})')})",
        "chebyshev": f"greatest({join_terms('abs({x} - {y})', ', ')})",
        "cosine": f"(1 - ({join_terms('{x} * {y}')}) / nullif(sqrt({join_terms('{x} * {x}')}) * sqrt({join_terms('{y} * {y}')}), 0))",
        "canberra": f"({join_terms('coalesce(abs({x} - {y}) / nullif(abs({x}) + abs({y}), 0), 0)')})",
    }[metric]


def mean(dimensions: int = 4) -> str:
    """Build a SQL aggregate for the element-wise mean of ``features``."""
    return f"[{', '.join(f'sum(features[{i}]) / count(*)' for i in range(1, dimensions + 1))}]"


def named_coordinates(vector: str) -> str:
    """Build a select list that aliases a vector's four coordinates to their feature names."""
    return ", ".join(
        f"{vector}[{i}] AS {name}" for i, name in enumerate(FEATURES, start=1)
    )


def assigned_ctes(condition: str = "in_use") -> str:
    """Build the CTEs ``readings``, ``centers`` (filtered by ``condition``) and ``assigned`` (nearest centre per set)."""
    return f"""{READING_CTES},
centers AS (
    SELECT set_id, cluster_no, [temperature, humidity, pressure_hpa, pm1] AS center FROM center_sets
    WHERE {condition} AND isfinite(temperature) AND isfinite(humidity) AND isfinite(pressure_hpa) AND isfinite(pm1)),
assigned AS (
    SELECT *, {distance("features", "center")} AS distance FROM readings, centers
    QUALIFY row_number() OVER (PARTITION BY id, set_id ORDER BY distance, cluster_no) = 1)"""


SEASON_INITIAL_CENTERS = (
    f"CAST({[list(center) for center in SEASON_CENTERS]} AS DOUBLE[][])"
)

SURVEY_CTES = """
surveyed AS (
    SELECT 0 AS grp, point_id AS id, features, surveyed_on FROM survey_points
    WHERE len(features) = 4 AND len(list_filter(features, lambda value: isfinite(value))) = 4)"""

EMBEDDING_CTES = """
embedded AS (
    SELECT 0 AS grp, vec_id AS id, CAST(embedding AS DOUBLE[]) AS features, label FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda value: isfinite(value))) = 64)"""

CENTER_DISTANCES = f"""WITH {assigned_ctes()}
SELECT id AS reading_id, set_id, cluster_no,
    {", ".join(f"{distance('features', 'center', metric)} AS {metric}" for metric in METRICS)}
FROM readings, centers"""

CANBERRA_DISTANCES = f"""WITH {assigned_ctes()}
SELECT id AS reading_id, set_id, cluster_no, {distance("features", "center", "canberra")} AS distance
FROM readings, centers"""

_NEAREST_CLUSTER_TEMPLATE = "first(cluster_no ORDER BY {0}, cluster_no) FILTER (WHERE {0} IS NOT NULL) AS {0}_cluster"
NEAREST_CENTERS = f"""
SELECT reading_id, set_id, {", ".join(map(_NEAREST_CLUSTER_TEMPLATE.format, METRICS))} FROM ({CENTER_DISTANCES}) GROUP BY ALL"""

UPDATED_CENTERS = f"""WITH {assigned_ctes("true")},
means AS (SELECT set_id, cluster_no, count(*) AS found, {mean()} AS mean FROM assigned GROUP BY ALL),
moved AS (SELECT *, coalesce(mean, center) AS target FROM centers LEFT JOIN means USING (set_id, cluster_no))
SELECT set_id, cluster_no, coalesce(found, 0) AS members, {named_coordinates("target")},
    {distance("center", "target")} AS shift
FROM moved"""

FARTHEST_MEMBERS = f"""WITH {assigned_ctes()}
SELECT set_id, cluster_no,
    CAST(row_number() OVER (PARTITION BY set_id, cluster_no ORDER BY distance DESC, id) AS INT) AS place,
    id AS reading_id, station_id, distance
FROM assigned QUALIFY place <= 100"""

CLOSE_PAIRS = f"""WITH {SURVEY_CTES}
SELECT a.id AS point_id, b.id AS neighbor_id, {distance("a.features", "b.features")} AS distance
FROM surveyed a, surveyed b WHERE a.id != b.id AND distance < {CUTOFF}"""

CLOSE_EMBEDDING_PAIRS = f"""WITH {EMBEDDING_CTES}
SELECT a.id AS vec_id, b.id AS neighbor_id, list_distance(a.features, b.features) AS distance
FROM embedded a, embedded b WHERE a.id != b.id AND distance < {EMBEDDING_CUTOFF}"""

FARTHEST_POINTS = f"""WITH {SURVEY_CTES},
best AS (
    SELECT a.id, min({{'score': -{distance("a.features", "b.features")}, 'other': b.id}}) AS partner
    FROM surveyed a, surveyed b WHERE a.id != b.id GROUP BY a.id)
SELECT id AS point_id, partner.other AS farthest_id, coalesce(-partner.score, 0) AS distance
FROM surveyed LEFT JOIN best USING (id)"""
