"""Tests for delimited file ingestion. All rows, including malformed ones, are synthetic."""

import gzip
from datetime import date, datetime

import pytest

from airstrata.plans import ingest
from airstrata.sources import exports
from airstrata.sources.exports import InvalidRowError
from tests.tables import assert_same_rows, export_line_rows, collect_rows, write_table

HEADER = "time;temperature;humidity;pressure;pm1;pm25;pm10"
MIXED_FILE = [
    f"{HEADER};sea_pressure;station",
    "2017-01-01T00:00:00;-2.5;80;101325;41.9;60.2;88.7;102000;north",
    "2016-12-31T23:59:59.987;0;90;99800;-0.9;1e1;12;n/a",
    "2017-09-01T00:00:00;15;55;101200;;9;14;101800;north",
    "2017-11-30T12:00:00+01:00;3;85;100100;30;44;70;100700;north",
    "",
    "2017-06-01T00:00:00;1;50;101100;5;7;9;101700;south;",
    "2017-06-01T00:00:00;1;50;101100;5;1e19;9",
]


def test_loads_directory_using_per_file_headers(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "older").mkdir(parents=True)
    (landing_dir / "mixed.csv").write_text("\r\n".join(MIXED_FILE))
    reordered_csv = '"pm10";pm25;pm1;pressure;humidity;temperature;time\n6;4;3;101000;40;24.25;2017-7-4T5:6:7\n'
    (landing_dir / "older" / "reordered.csv.gz").write_bytes(
        gzip.compress(reordered_csv.encode())
    )

    readings_df = ingest.load_readings(spark, str(landing_dir), tmp_path / "out")
    file_name_expr = "substring_index(file_id, '/', -1)"
    assert_same_rows(
        readings_df.selectExpr(
            file_name_expr,
            "id",
            "date",
            "time_of_day",
            "day_of_year",
            "season",
            "features",
            "pm25",
            "pm10",
        ),
        [
            (
                "mixed.csv",
                0,
                date(2017, 1, 1),
                "00:00:00",
                1,
                1,
                [-2.5, 80, 1013.25, 41],
                60,
                88,
            ),
            (
                "mixed.csv",
                1,
                date(2016, 12, 31),
                "23:59:59",
                366,
                1,
                [0, 90, 998, 0],
                10,
                12,
            ),
            (
                "reordered.csv.gz",
                0,
                date(2017, 7, 4),
                "05:06:07",
                185,
                3,
                [24.25, 40, 1010, 3],
                4,
                6,
            ),
        ],
    )
    reasons = {2: "pm1", 3: "time", 4: "time", 5: "too_many_cells", 6: "pm25"}
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).drop("file_id"),
        [
            (row_id, MIXED_FILE[row_id + 1], reason)
            for row_id, reason in reasons.items()
        ],
    )


def test_strict_load_reports_first_invalid_row_and_writes_nothing(spark, tmp_path):
    (tmp_path / "mixed.csv").write_text("\n".join(MIXED_FILE))
    with pytest.raises(InvalidRowError, match=r"mixed.csv, row 2 is invalid \(pm1\)"):
        ingest.load_readings(
            spark, str(tmp_path / "mixed.csv"), tmp_path / "out", strict=True
        )
    assert not (tmp_path / "out").exists()


def test_preserves_row_order_across_input_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join(["pm1", *map(str, range(5000))]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        scanned_rows = collect_rows(
            ingest.scan_exports(spark, str(tmp_path)).select("id", "pm1")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(scanned_rows) == [(row_id, str(row_id)) for row_id in range(5000)]


def test_preserves_row_order_across_blocks_of_large_file(spark, tmp_path):
    lines = [
        (7, i * 300_000, text) for i, text in enumerate(["pm1", *map(str, range(99))])
    ]
    scanned_df = ingest.scan_exports(
        spark, write_table(tmp_path, "export_lines", lines[::-1])
    )
    assert_same_rows(
        scanned_df.select("id", "pm1"), [(row_id, str(row_id)) for row_id in range(99)]
    )


def test_duplicate_column_name_uses_last_field_present(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "export_lines",
        export_line_rows({1: ["pm1;time;pm1", "a;b;c", "a;b;", "a;b", ""]}),
    )
    assert_same_rows(
        ingest.scan_exports(spark, data_dir).select("id", "cell_count", "pm1", "pm10"),
        [(0, 3, "c", None), (1, 3, "", None), (2, 2, "a", None), (3, 0, None, None)],
    )


def test_optional_column_types_are_inferred_per_value(spark, tmp_path):
    data_dir = write_table(tmp_path, "export_lines", export_line_rows({1: MIXED_FILE}))
    assert_same_rows(
        ingest.extra_column_values(spark, data_dir).drop("file_id"),
        [
            (0, "sea_pressure", 1020.0, None),
            (0, "station", None, "north"),
            (1, "sea_pressure", None, "n/a"),
        ],
    )


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    def make_line(hour, temperature):
        return f"2023-01-01T{hour}:00:00;{temperature};50;100000;1;2;3"

    files = {
        1: [HEADER, make_line(1, 10), make_line(2, 10), make_line(3, 10)],
        2: [HEADER, make_line(1, 20), make_line(2, "n/a"), make_line(1, 21)],
    }
    log_rows = {
        file_id: (file_id, 5, "january.csv", datetime(2023, 2, file_id))
        for file_id in files
    }
    for delivered_ids in ([2], [1], [1, 2]):
        batch_dir = tmp_path / "-".join(map(str, delivered_ids))
        batch_dir.mkdir()
        write_table(batch_dir, "export_lines", export_line_rows(files))
        data_dir = write_table(
            batch_dir, "export_files", [log_rows[file_id] for file_id in delivered_ids]
        )
        merged_df = ingest.merge_exports(spark, data_dir, tmp_path / "store")
    assert_same_rows(
        merged_df.selectExpr("hour(ts)", "file_id", "temperature"),
        [(1, 2, 21.0), (2, 1, 10.0), (3, 1, 10.0)],
    )


def write_files_and_log(data_dir, files, logged_names):
    (data_dir / "exports").mkdir(exist_ok=True)
    for name, lines in files.items():
        (data_dir / "exports" / name).write_text("\n".join(lines))
    write_table(
        data_dir,
        "export_files",
        [
            (day, 5, name, datetime(2023, 2, day))
            for day, name in enumerate(logged_names, start=1)
        ],
    )
    return str(data_dir / "exports"), str(data_dir / "export_files.parquet")


def test_validates_delimited_files_with_or_without_log(spark, tmp_path):
    exports_dir, log_path = write_files_and_log(
        tmp_path,
        {"good one": MIXED_FILE[:3], "bad": MIXED_FILE},
        ["good one", "missing"],
    )
    columns = ["file_name", "data_rows", "first_invalid_id", "accepted"]
    assert_same_rows(
        ingest.validate_exports(spark, exports_dir).select(columns),
        [(None, 2, None, True), (None, 7, 2, False)],
    )
    assert_same_rows(
        ingest.validate_exports(spark, exports_dir, log=log_path).select(columns),
        [("good one", 2, None, True), (None, 7, 2, False), ("missing", 0, None, False)],
    )


def test_incremental_merge_parses_and_writes_only_new_files(
    spark, tmp_path, monkeypatch
):
    lines_by_file = {
        name: [HEADER, f"2023-01-01T{hour}:00:00;1;50;100000;1;2;3", "bad"]
        for hour, name in enumerate("acb")
    }
    exports_dir, log_path = write_files_and_log(tmp_path, lines_by_file, "ac")
    assert (
        ingest.merge_exports(
            spark, exports_dir, tmp_path / "store", log=log_path
        ).count()
        == 2
    )
    parsed_counts = []
    original_parse = exports.parse_exports
    monkeypatch.setattr(
        exports,
        "parse_exports",
        lambda df: parsed_counts.append(df.count()) or original_parse(df),
    )
    write_files_and_log(tmp_path, {}, "acb")
    for _ in range(2):
        assert (
            ingest.merge_exports(
                spark, exports_dir, tmp_path / "store", log=log_path
            ).count()
            == 3
        )
    assert parsed_counts == [len(lines_by_file["b"])]
    for table in ("readings", "quarantine"):
        assert (
            spark.read.parquet(
                str(tmp_path / "store" / table), recursiveFileLookup=True
            ).count()
            == 3
        )
