"""DuckDB reference queries for cross-checking the Spark ingest jobs.

Constants ending in ``_CTES`` are lists of common table expressions reused by other queries.
"""

from airstrata.sources.exports import REQUIRED_COLUMNS
from airstrata.sources.readings import DUST, MEASURES, WEATHER

SEASON = "CAST(month(ts) % 12 // 3 + 1 AS INT)"

_CALENDAR_COLUMNS = f"""CAST(ts AS DATE) AS date, strftime(ts, '%H:%M:%S') AS time_of_day,
    CAST(dayofyear(ts) AS INT) AS day_of_year, {SEASON} AS season"""
_PIVOTED_TEXT_COLUMNS = ", ".join(
    f"max(cell) FILTER (WHERE column_name = '{name}') AS {name}_text"
    for name in REQUIRED_COLUMNS
)
_PIVOTED_NUMERIC_COLUMNS = ", ".join(
    f"max(number) FILTER (WHERE column_name = '{name}') AS {name}" for name in MEASURES
)
_INVALID_WEATHER_CASES = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'" for name in WEATHER
)
_INVALID_DUST_CASES = " ".join(
    f"WHEN TRY_CAST(trunc({name}) AS BIGINT) IS NULL THEN '{name}'" for name in DUST
)
_TRUNCATED_DUST_COLUMNS = ", ".join(
    f"TRY_CAST(trunc({name}) AS BIGINT) AS {name}" for name in DUST
)

EXPORT_CTES = rf"""
split AS (
    SELECT file_id, line_text, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) - 2 AS id,
        CASE WHEN line_text = '' THEN [] ELSE list_transform(
            regexp_extract_all(';' || line_text, ';("(?:[^"]|"")*"?[^;]*|[^;]*)', 1),
            lambda raw: CASE WHEN raw LIKE '"%'
                THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(raw, '^"(?:[^"]|"")*"?', '')
                ELSE raw END) END AS cells
    FROM export_lines),
headers AS (SELECT file_id, cells AS names FROM split WHERE id = -1),
placed AS (
    SELECT file_id, id, unnest(names) AS column_name, unnest(cells) AS cell, generate_subscripts(names, 1) AS place
    FROM split JOIN headers USING (file_id) WHERE id >= 0),
named AS (
    SELECT file_id, id, column_name, arg_max(cell, place) AS cell FROM placed
    WHERE column_name IS NOT NULL AND cell IS NOT NULL GROUP BY ALL),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS number
    FROM named),
wide AS (SELECT file_id, id, {_PIVOTED_TEXT_COLUMNS}, {_PIVOTED_NUMERIC_COLUMNS} FROM typed GROUP BY ALL),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d?-\d\d?T\d\d?:\d\d?:[0-5]?\d(\.\d+)?')
        AND time_text NOT LIKE '0000%' THEN try_strptime(split_part(time_text, '.', 1), '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM split JOIN headers USING (file_id) LEFT JOIN wide USING (file_id, id) WHERE id >= 0),
checked AS (
    SELECT *, CASE WHEN len(cells) > len(names) THEN 'too_many_cells' WHEN ts IS NULL THEN 'time'
        {_INVALID_WEATHER_CASES} {_INVALID_DUST_CASES} END AS reason
    FROM timed),
loaded AS (
    SELECT file_id, id, ts, {_CALENDAR_COLUMNS}, temperature, humidity, pressure / 100 AS pressure, {_TRUNCATED_DUST_COLUMNS},
        [temperature, humidity, checked.pressure / 100, trunc(checked.pm1)] AS features
    FROM checked WHERE reason IS NULL)"""

READING_CTES = f"""
readings AS (
    SELECT reading_id AS id, station_id, ts, received_at, {_CALENDAR_COLUMNS}, temperature, humidity,
        pressure / 100 AS pressure, trunc(pm1) AS pm1, trunc(pm25) AS pm25, trunc(pm10) AS pm10,
        [temperature, humidity, raw.pressure / 100, trunc(raw.pm1)] AS features
    FROM sensor_readings raw WHERE ts IS NOT NULL AND {" AND ".join(f"isfinite(raw.{name})" for name in MEASURES)})"""

SCANNED_ROWS = f"""WITH {EXPORT_CTES}
SELECT file_id, id, CAST(len(cells) AS INT) AS cell_count, time_text,
    {", ".join(f"{name}_text AS {name}" for name in MEASURES)}
FROM checked"""

LOADED_READINGS = f"WITH {EXPORT_CTES} SELECT * FROM loaded"

REJECTED_ROWS = f"WITH {EXPORT_CTES} SELECT file_id, id, line_text, reason FROM checked WHERE reason IS NOT NULL"

VALIDATION_REPORT = f"""WITH {EXPORT_CTES},
files AS (
    SELECT file_id, file_name, coalesce(array_to_string(list_filter(
        {list(REQUIRED_COLUMNS)}, lambda name: NOT list_contains(coalesce(names, []), name)), ','), '') AS missing
    FROM headers FULL JOIN export_files USING (file_id))
SELECT file_id, file_name, count(id) AS data_rows, count(reason) AS invalid_rows,
    min(id) FILTER (WHERE reason IS NOT NULL) AS first_invalid_id, missing AS missing_columns,
    missing = '' AND count(reason) = 0 AS accepted
FROM files LEFT JOIN checked USING (file_id) GROUP BY file_id, file_name, missing"""

COLUMN_TYPES = f"""WITH {EXPORT_CTES},
counted AS (
    SELECT file_id, column_name, count(nullif(cell, '')) AS filled, count(number) AS numbers
    FROM (SELECT DISTINCT file_id, unnest(names) AS column_name FROM headers)
    LEFT JOIN typed USING (file_id, column_name) GROUP BY ALL)
SELECT *, CASE WHEN filled > 0 AND filled = numbers THEN 'double' ELSE 'string' END AS column_type,
    column_type = 'double' AND contains(column_name, 'pressure') AS rescaled
FROM counted"""

EXTRA_VALUES = f"""WITH {EXPORT_CTES}
SELECT file_id, id, column_name, number / if(contains(column_name, 'pressure'), 100, 1) AS number_value,
    CASE WHEN number IS NULL THEN cell END AS text_value
FROM typed SEMI JOIN loaded USING (file_id, id) WHERE column_name NOT IN {REQUIRED_COLUMNS}"""

MERGED_READINGS = f"""WITH {EXPORT_CTES}
SELECT station_id, ts, file_id, id, {", ".join(MEASURES)} FROM loaded JOIN export_files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY delivered_at DESC, file_id DESC, id DESC) = 1"""

POINT_TABLE = f"""WITH {READING_CTES}
SELECT id AS reading_id, station_id, date_trunc('second', ts) AS ts, date, time_of_day, day_of_year, season, features,
    TRY_CAST(pm25 AS BIGINT) AS pm25, TRY_CAST(pm10 AS BIGINT) AS pm10
FROM readings"""
