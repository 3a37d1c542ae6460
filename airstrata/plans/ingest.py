"""Jobs that load, validate and merge export files and sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.calendar import truncate_to_seconds
from airstrata.functions.numbers import to_bigint
from airstrata.functions.sql import aggregate, array, text
from airstrata.operators.joins import join_lookup, checkpoint_and_measure_subset
from airstrata.session import run_concurrently
from airstrata.sources import exports
from airstrata.sources.exports import IS_DATA_ROW, REQUIRED_COLUMNS
from airstrata.sources.readings import (
    MEASURES,
    PASCALS_PER_HECTOPASCAL,
    invalid_readings,
    to_points,
)
from airstrata.sources.tables import read_table
from airstrata.storage.checkpoints import checkpoint, checkpoint_with_metrics
from airstrata.storage.folders import Location, output_folder
from airstrata.storage.tables import AppendTable, KeyedTable

_REQUIRED_COLUMNS_ARRAY = array(map(text, REQUIRED_COLUMNS))
_IS_PRESSURE_COLUMN = "contains(column_name, 'pressure')"


def scan_exports(spark: SparkSession, source: str) -> DataFrame:
    """Read raw exports, returning each data row's id, cell count and the seven required columns as strings."""
    rows = exports.split_lines(exports.read_lines(spark, source)).where(IS_DATA_ROW)
    return rows.selectExpr(
        "file_id",
        "id",
        "size(cells) AS cell_count",
        f"{exports.cell('time')} AS time_text",
        *(f"{exports.cell(name)} AS {name}" for name in MEASURES),
    )


def load_readings(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Load exports into a typed table with calendar fields, season and feature vector.

    Writes valid rows to ``readings`` and invalid rows to ``quarantine``. With ``strict``, an invalid row
    raises ``InvalidRowError`` before anything is written.
    """
    folder = output_folder(spark, output, "load_readings")
    parsed = checkpoint(exports.parse_exports(exports.read_lines(spark, source)))
    if strict:
        exports.require_valid(parsed)
    readings, _ = run_concurrently(
        spark,
        lambda: (folder / "readings").save(exports.select_valid_readings(parsed)),
        lambda: (folder / "quarantine").write_table(exports.invalid_rows(parsed)),
    )
    return readings


def rejected_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each invalid export row with its raw text and first validation failure. Writes ``quarantine``."""
    rejected = exports.invalid_rows(
        exports.parse_exports(exports.read_lines(spark, source))
    )
    return (output_folder(spark, output, "rejected_rows") / "quarantine").save(rejected)


def validate_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    log: str | None = None,
) -> DataFrame:
    """Report whether each delivered or logged file would pass a strict load, and its first invalid row.

    ``log`` is the path to a delivery log, which adds the original file names and any undelivered files.
    If ``source`` is a directory of tables, its own log is used. Writes ``validation``.
    """
    validated = exports.validate_rows(
        exports.split_lines(exports.read_lines(spark, source))
    )
    is_invalid = f"{IS_DATA_ROW} AND reason IS NOT NULL"
    missing_exprs = (
        f"if(bool_or(array_contains(header, '{name}')), NULL, '{name}')"
        for name in REQUIRED_COLUMNS
    )
    file_stats = aggregate(
        validated,
        ["file_id"],
        f"count_if({IS_DATA_ROW}) AS data_rows",
        f"count_if({is_invalid}) AS invalid_rows",
        f"min(id) FILTER (WHERE {is_invalid}) AS first_invalid_id",
        f"concat_ws(',', {', '.join(missing_exprs)}) AS missing_columns",
    )
    deliveries = exports.read_delivery_log(spark, source, log)
    with_names = (
        file_stats.selectExpr("*", "string(NULL) AS file_name")
        if deliveries is None
        else file_stats.join(deliveries, "file_id", "full")
    )
    report = with_names.selectExpr(
        "file_id",
        "file_name",
        "coalesce(data_rows, 0) AS data_rows",
        "coalesce(invalid_rows, 0) AS invalid_rows",
        "first_invalid_id",
        f"coalesce(missing_columns, array_join({_REQUIRED_COLUMNS_ARRAY}, ',')) AS missing_columns",
        "(missing_columns = '' AND invalid_rows = 0) IS TRUE AS accepted",
    )
    return (output_folder(spark, output, "validate_exports") / "validation").save(
        report
    )


def infer_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each file's schema. A column is 'double' if it has non-empty cells and all of them are numeric."""
    cells = exports.unpivot_cells(
        exports.split_lines(exports.read_lines(spark, source)), "array_distinct(header)"
    )
    counts = aggregate(
        cells,
        ["file_id", "column_name"],
        "count_if(cell != '') AS filled",
        "count(number) AS numbers",
    )
    is_numeric = "filled > 0 AND filled = numbers"
    return counts.selectExpr(
        "*",
        f"if({is_numeric}, 'double', 'string') AS column_type",
        f"{is_numeric} AND {_IS_PRESSURE_COLUMN} AS rescaled",
    )


def extra_column_values(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the optional columns of valid rows into numeric or text values, converting pressures to hectopascals."""
    rows = exports.split_lines(exports.read_lines(spark, source))
    extra_columns = f"array_except(header, {_REQUIRED_COLUMNS_ARRAY})"
    valid_rows = exports.validate_rows(rows.where(f"size({extra_columns}) > 0")).where(
        "reason IS NULL"
    )
    non_null_cells = exports.unpivot_cells(valid_rows, extra_columns).where(
        "cell IS NOT NULL"
    )
    return non_null_cells.selectExpr(
        "file_id",
        "id",
        "column_name",
        f"if({_IS_PRESSURE_COLUMN}, number / {PASCALS_PER_HECTOPASCAL}, number) AS number_value",
        "if(number IS NULL, cell, NULL) AS text_value",
    )


def merge_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    log: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert the valid rows of logged exports into a table keyed by station and timestamp.

    ``log`` is the path to the delivery log; a directory of tables uses its own log. Duplicates are resolved by
    latest delivery, then highest file and row id. Deliveries are split into ``batches`` delivery-time ranges, each
    upserted into ``readings`` and ``quarantine`` and then recorded in ``applied``. A rerun with the same ``output``
    parses and writes only unapplied deliveries, and replaying a delivery after an interruption is idempotent.
    """
    if (deliveries := exports.read_delivery_log(spark, source, log)) is None:
        raise ValueError(
            "merging needs a delivery log, which gives each file's station"
        )
    folder = output_folder(spark, output, "merge_exports")
    file_id_ddl = f"file_id {dict(deliveries.dtypes)['file_id']}"
    (readings, quarantine), applied = _open_merge_targets(
        folder, file_id_ddl
    ), AppendTable(folder / "applied", file_id_ddl)
    _, pending, id_bounds = checkpoint_and_measure_subset(
        deliveries.join(applied.read(), "file_id", "left_anti"),
        "true",
        first="min(file_id)",
    )
    if pending.count:
        # File ids mostly increase with arrival order, so this filter prunes earlier files from the scan.
        lines = exports.read_lines(spark, source).where(
            F.col("file_id") >= id_bounds["first"]
        )
        rows = exports.parse_exports(
            join_lookup(lines, pending, ["file_id"], "left_semi")
        )
        epoch_seconds = (
            "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', delivered_at)"
        )
        parsed, time_bounds = checkpoint_with_metrics(
            join_lookup(rows, pending.select("* EXCEPT (file_name)"), ["file_id"]),
            first=f"min({epoch_seconds})",
            last=f"max({epoch_seconds})",
        )
        for batch in range(0 if time_bounds["first"] is None else batches):
            batch_rows = parsed.where(
                f"({epoch_seconds} - {time_bounds['first']}) * {batches} DIV {time_bounds['last'] - time_bounds['first'] + 1} = {batch}"
            )
            _upsert_deliveries(batch_rows, readings, quarantine)
            applied.add(batch_rows.select("file_id").distinct())
    return readings.read().drop("delivered_at")


def _open_merge_targets(
    folder: Location, file_id_ddl: str
) -> tuple[KeyedTable, KeyedTable]:
    readings = KeyedTable(
        folder / "readings",
        f"""station_id bigint, ts timestamp_ntz, delivered_at timestamp_ntz, {file_id_ddl}, id bigint,
        temperature double, humidity double, pressure double, pm1 bigint, pm25 bigint, pm10 bigint""",
        keys=["station_id", "ts"],
        version=["delivered_at", "file_id", "id"],
    )
    quarantine = KeyedTable(
        folder / "quarantine",
        f"{file_id_ddl}, id bigint, line_text string, reason string",
        keys=["file_id", "id"],
        version=["line_text"],
    )
    return readings, quarantine


def _upsert_deliveries(
    parsed: DataFrame, readings: KeyedTable, quarantine: KeyedTable
) -> None:
    valid_readings = exports.select_valid_readings(parsed, "station_id", "delivered_at")
    updates = valid_readings.selectExpr(
        "station_id", "ts", "delivered_at", "file_id", "id", *MEASURES
    )
    run_concurrently(
        parsed.sparkSession,
        lambda: readings.upsert(readings.next_batch(), updates),
        lambda: quarantine.upsert(
            quarantine.next_batch(), exports.invalid_rows(parsed)
        ),
    )


def prepare_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert sensor readings into the point table used for clustering.

    Writes ``points``. Readings with a null timestamp or a null or non-finite measure go to ``quarantine``.
    """
    folder = output_folder(spark, output, "prepare_points")
    readings = read_table(spark, data_dir, "sensor_readings")
    points = to_points(readings).selectExpr(
        "id AS reading_id",
        "station_id",
        f"{truncate_to_seconds('ts')} AS ts",
        "date",
        "time_of_day",
        "day_of_year",
        "season",
        "features",
        f"{to_bigint('pm25')} AS pm25",
        f"{to_bigint('pm10')} AS pm10",
    )
    saved_points, _ = run_concurrently(
        spark,
        lambda: (folder / "points").save(points),
        lambda: (folder / "quarantine").write_table(invalid_readings(readings)),
    )
    return saved_points
