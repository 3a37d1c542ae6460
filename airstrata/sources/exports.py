"""Read and validate station exports: ';'-delimited text files, each with its own header.

Files are loaded into a table of lines ``(file_id, block, line_no, line_text)``. A block is a bounded
chunk of one file, and ``(block, line_no)`` orders the lines within a file. All later steps shuffle by
block, so one large file gets the same parallelism as many small ones.
"""

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions.calendar import parse_timestamp
from airstrata.functions.delimited import (
    get_field_by_name,
    reverse_header_names,
    split_fields,
)
from airstrata.functions.numbers import fits_bigint, is_finite, parse_decimal
from airstrata.functions.sql import aggregate, text, unpivot
from airstrata.sources.readings import (
    DUST,
    MEASURES,
    WEATHER,
    first_failed_check_expr,
    normalize,
)
from airstrata.sources.tables import SCHEMAS, read_table, table_path
from airstrata.storage.folders import Location

REQUIRED_COLUMNS = ("time", *MEASURES)
IS_DATA_ROW = "id >= 0"

# Columns that a batch or streaming text reader must select for ``lines_of_text``.
TEXT_COLUMNS = (
    "_metadata.file_path AS file_id",
    "_metadata.file_block_start AS block",
    "value AS line_text",
)

_BLOCK_BYTES = 1 << 20
_VALIDATION_RULES = (
    {"too_many_cells": "size(cells) <= size(header)", "time": "ts IS NOT NULL"}
    | {measure: is_finite(measure) for measure in WEATHER}
    | {measure: fits_bigint(measure) for measure in DUST}
)


class InvalidRowError(ValueError):
    """Raised when a strict load encounters an invalid row."""


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the lines of the exports at ``source``.

    ``source`` is a data directory containing the ``export_lines`` table, a delimited file, a directory
    of delimited files, or a glob. Delimited files are identified by their path.
    """
    if _is_table_folder(spark, source):
        return lines_of_table(read_table(spark, source, "export_lines"))
    return lines_of_text(
        spark.read.text(str(source), recursiveFileLookup=True).selectExpr(*TEXT_COLUMNS)
    )


def _is_table_folder(spark: SparkSession, source: str) -> bool:
    return Location(spark, table_path(source, "export_lines")).exists()


def read_delivery_log(
    spark: SparkSession, source: str, log: str | None
) -> DataFrame | None:
    """Read the delivery log, keyed by the same file ids as ``read_lines``. Return None if there is no log.

    ``log`` is the path of a table with the ``export_files`` schema; a data directory defaults to its own. Delimited
    files are joined to their latest log entry by file name. A logged file that is missing uses its name as its id.
    """
    if _is_table_folder(spark, source):
        log_location = Location(spark, str(log or table_path(source, "export_files")))
        return (
            log_location.read_table(SCHEMAS["export_files"])
            if log or log_location.exists()
            else None
        )
    if log is None:
        return None
    log_entries = Location(spark, str(log)).read_table(SCHEMAS["export_files"])
    latest_entries = aggregate(
        log_entries, ["file_name"], "max(struct(delivered_at, station_id)) AS entry"
    )
    files = spark.read.load(str(source), format="binaryFile", recursiveFileLookup=True)
    file_ids = files.selectExpr(
        "_metadata.file_path AS file_id", "substring_index(path, '/', -1) AS file_name"
    )
    return latest_entries.join(file_ids, "file_name", "left").selectExpr(
        "coalesce(file_id, file_name) AS file_id", "file_name", "entry.*"
    )


def lines_of_table(export_lines: DataFrame) -> DataFrame:
    """Convert a ``(file_id, byte_offset, line_text)`` table to the lines schema."""
    return export_lines.selectExpr(
        "file_id",
        f"byte_offset DIV {_BLOCK_BYTES} AS block",
        "byte_offset AS line_no",
        "line_text",
    )


def lines_of_text(scanned: DataFrame) -> DataFrame:
    """Number the lines of an unshuffled text scan with ``TEXT_COLUMNS``. Relies on tasks reading each block in order."""
    return scanned.selectExpr(
        "file_id", "block", "monotonically_increasing_id() AS line_no", "line_text"
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Number lines and split them into cells, returning ``(file_id, id, line_text, header, cells, backwards)``.

    Data rows are numbered from 0 in file order. The header line is retained with id -1 and no cells,
    so files without data rows still appear in the output.
    """
    # Spark infers this filter on only one side of the join below. Applying it here lets both sides reuse one shuffle.
    partitioned = lines.where("block IS NOT NULL").repartition("file_id", "block")
    block_stats = aggregate(
        partitioned,
        ["file_id", "block"],
        "count(1) AS lines",
        "min_by(line_text, line_no) AS opening",
    )
    running_window = "OVER (PARTITION BY file_id ORDER BY block)"
    block_offsets = block_stats.selectExpr(
        "file_id",
        "block",
        f"sum(lines) {running_window} - lines AS lines_before",
        f"first(opening) {running_window} AS heading",
    ).selectExpr(
        "file_id", "block", "lines_before", f"{split_fields('heading')} AS header"
    )
    numbered = partitioned.selectExpr(
        "*", "row_number() OVER (PARTITION BY file_id, block ORDER BY line_no) AS nth"
    )
    rows = numbered.join(block_offsets.hint("merge"), ["file_id", "block"]).selectExpr(
        "file_id", "lines_before + nth - 2 AS id", "line_text", "header"
    )
    with_cells = rows.selectExpr(
        "*", f"if({IS_DATA_ROW}, {split_fields('line_text')}, array()) AS cells"
    )
    return with_cells.selectExpr(
        "*", f"{reverse_header_names('header', 'cells')} AS backwards"
    )


def cell(column_name: str) -> str:
    """Build a SQL expression for the raw value of ``column_name`` in a ``split_lines`` row, or null if missing."""
    return get_field_by_name("cells", "backwards", text(column_name))


def unpivot_cells(rows: DataFrame, names: str) -> DataFrame:
    """Unpivot split rows to ``(file_id, id, column_name, cell, number)``, one row per name in the array ``names``.

    ``number`` is null unless the cell is a finite decimal.
    """
    exploded = rows.selectExpr(
        "file_id", "id", "cells", "backwards", f"explode({names}) AS column_name"
    )
    cells = exploded.selectExpr(
        "file_id",
        "id",
        "column_name",
        f"{get_field_by_name('cells', 'backwards', 'column_name')} AS cell",
    )
    parsed = cells.selectExpr("*", f"{parse_decimal('cell')} AS parsed")
    return parsed.selectExpr(
        "* EXCEPT (parsed)", f"if({is_finite('parsed')}, parsed, NULL) AS number"
    )


def validate_rows(rows: DataFrame) -> DataFrame:
    """Add ``ts``, the six unconverted measures, and ``reason``: the first failed validation rule, or null."""
    parse_exprs = [
        f"{parse_timestamp('time_text')} AS ts",
        *(f"{parse_decimal(f'{name}_text')} AS {name}" for name in MEASURES),
    ]
    raw_fields = rows.selectExpr(
        "*", *(f"{cell(name)} AS {name}_text" for name in REQUIRED_COLUMNS)
    )
    # The generator blocks predicate pushdown, so filtering on ``reason`` does not parse each line twice.
    typed = raw_fields.selectExpr(*rows.columns, unpivot([parse_exprs]))
    return typed.selectExpr(
        "*", f"{first_failed_check_expr(_VALIDATION_RULES)} AS reason"
    )


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse and validate the data rows in ``lines``. Only invalid rows keep their ``line_text``."""
    validated = validate_rows(split_lines(lines).where(IS_DATA_ROW))
    return validated.selectExpr(
        "file_id",
        "id",
        "ts",
        *MEASURES,
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
    )


def select_valid_readings(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid rows from ``parse_exports`` as typed readings, passing ``extra_columns`` through."""
    readings = normalize(
        parsed.where("reason IS NULL"), "file_id", "id", *extra_columns
    )
    return readings.selectExpr(
        *(
            f"bigint({name}) AS {name}" if name in DUST else name
            for name in readings.columns
        )
    )


def invalid_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_exports`` as ``(file_id, id, line_text, reason)``."""
    return parsed.where("reason IS NOT NULL").selectExpr(
        "file_id", "id", "line_text", "reason"
    )


def require_valid(parsed: DataFrame) -> None:
    """Raise ``InvalidRowError`` for the first invalid row, if any."""
    row = invalid_rows(parsed).orderBy("file_id", "id").first()
    if row is not None:
        raise InvalidRowError(
            f"file {row.file_id}, row {row.id} is invalid ({row.reason}): {row.line_text!r}"
        )
