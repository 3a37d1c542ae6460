"""Two small synthetic sensor network datasets for tests: one with edge cases and one with no valid rows."""

import random
from datetime import date, datetime, timedelta

from tests.brute_force import make_edge_case_points
from tests.tables import export_line_rows, write_table

NAN, INF = float("nan"), float("inf")
HEADER = "time;temperature;humidity;pressure;pm1;pm25;pm10"
NEW_YEAR = datetime(2023, 1, 1)
TYPICAL_MEASUREMENTS = (5.0, 70.0, 101_300.0, 20.5, 30.5, 40.5)

INVALID_READINGS = [
    (1, None, *TYPICAL_MEASUREMENTS),
    (1, NEW_YEAR, NAN, *TYPICAL_MEASUREMENTS[1:]),
    (8, NEW_YEAR, *TYPICAL_MEASUREMENTS[:5], -INF),
    (8, NEW_YEAR, *TYPICAL_MEASUREMENTS[:5], None),
]
INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0, 3.0],
    [1.0, None, 3.0, 4.0],
    [NAN, 2.0, 3.0, 4.0],
    [1.0, 2.0, 3.0, INF],
]
FILES_WITHOUT_VALID_ROWS = {
    11: [HEADER],
    12: [HEADER.upper(), "2023-01-01T00:00:00;1;2;3;4;5;6"],
    13: ["", "", "a;b"],
    14: ["time;pm1; note;", "2023-01-01T00:00:00;1; ;", HEADER],
}
CENTER_SETS = [
    (1, 1, True, 0.0, 0.0, 0.0, 0.0),
    (1, 2, True, 5.0, 70.0, 1013.0, 20.0),
    (1, 3, False, 9.0, 70.0, 1013.0, 20.0),
    (1, 5, True, 5.0, 70.0, 1013.0, 20.0),
    (1, 7, True, 15.0, 70.0, 1013.0, 20.0),
    (2, 1, True, 0.0, 0.0, 0.0, 0.0),
    (2, 2, True, NAN, 70.0, 1013.0, 20.0),
    (3, 1, False, 5.0, 70.0, 101_300.0, 20.0),
    (3, 2, False, -5.0, 90.0, 1020.0, 60.0),
    (4, 1, True, INF, 0.0, 0.0, 0.0),
]


def _random_measurement(rng):
    ts = NEW_YEAR + timedelta(
        days=rng.choice([0, 89, 200, 290, 365, 424, 730]),
        seconds=rng.uniform(0, 86_000),
    )
    weather = (
        rng.randrange(-9, 20, 3) / 2,
        rng.randrange(40, 100, 10) * 1.0,
        rng.randrange(1000, 1030, 10) * 100.0,
    )
    return (
        ts,
        *weather,
        rng.choice([-0.9, -1.5, 0.0, 9.9, 30.0]),
        rng.random() * 50,
        rng.random() * 90,
    )


def _write_readings(folder, rows):
    rows_with_ids = (
        (2**40 + 3 * i, station, ts, NEW_YEAR, *values)
        for i, (station, ts, *values) in enumerate(rows)
    )
    write_table(folder, "sensor_readings", rows_with_ids)


def _generate_export_files(rng):
    def generate_line():
        ts, *measures = _random_measurement(rng)
        return ";".join([ts.isoformat(), *map(str, measures)])

    shared_lines = [generate_line() for _ in range(30)]
    edge_case_lines = [
        '"2023-3-1T6:0:0";" 7. ";+.5e2;1e5;-0.9;1;2;"a;""b""";101325;9',
        "2023-03-01T06:00:00.5;7;50;1e5;1;1;2;;n/a",
        '2023-03-01T06:00:00;8;50;1e5;1;1;2;"never closed;1;2',
        "2023-03-01T06:00:00;1e999;50;1e5;1;1;2",
        "2023-03-01T06:00:00;7;50;1e5;9223372036854775808;1;2",
        "0001-01-01T00:00:00;7;50;1e5;1;1;2",
        "2023-02-30T06:00:00;7;50;1e5;1;1;2",
        "2023-03-01T24:00:00;7;50;1e5;1;1;2",
        "2023-03-01T06:00:00;7;50;1e5;1;1;2;;;;",
        "",
    ]
    return FILES_WITHOUT_VALID_ROWS | {
        1: [
            HEADER,
            *shared_lines,
            *(generate_line() for _ in range(40)),
            "2023-01-01T00:00:00;0;0;0;0;0;0",
        ],
        2: [HEADER, *shared_lines[:10], *shared_lines[:10]],
        3: [f"{HEADER};note;sea_pressure;temperature", *edge_case_lines],
        4: [HEADER, generate_line()],
        5: [HEADER, *["2023-06-01T00:00:00;0;0;0;0;0;0"] * 6],
        6: [HEADER, generate_line(), "2023-06-01T00:00:00;1e20;-2.5;250;0;0;0"],
    }


def write_edge_case_network(folder):
    """Write tables with ties, duplicates, zero vectors, extreme values, small groups, nulls and orphaned IDs."""
    rng = random.Random(26)
    edge_cases = [(2, NEW_YEAR, *TYPICAL_MEASUREMENTS)] * 60 + [
        (3, NEW_YEAR, *[0.0] * 6),
        (4, NEW_YEAR, *TYPICAL_MEASUREMENTS[:4], 1e19, -1e19),
    ]
    readings = (
        edge_cases[:2]
        + [(rng.choice([1, 1, 5]), *_random_measurement(rng)) for _ in range(120)]
        + edge_cases
        + INVALID_READINGS
    )
    _write_readings(folder, readings)

    labels = [
        (2**40 + 3 * i, 1, rng.choice([None, 2, 5, -1]))
        for i in range(len(readings) + 3)
    ]
    labels += [(2**40 + 3 * i, 2, rng.randrange(9)) for i in range(0, 100, 2)]
    labels += [(2**40, 3, None), (7, 4, 1)]
    write_table(folder, "outside_labels", labels + labels[:20])

    files = _generate_export_files(rng)
    write_table(folder, "export_lines", export_line_rows(files))
    write_table(
        folder,
        "export_files",
        [(file_id, 1, "same.csv", NEW_YEAR) for file_id in (1, 2, 3, 5, 11, 99)],
    )

    vectors = [
        [4 * value for value in vector]
        for vector in make_edge_case_points(27, 200, 4).values()
    ] + INVALID_VECTORS
    dates = [None, date(2023, 12, 31), date(2024, 1, 1)]
    write_table(
        folder,
        "survey_points",
        [(50 - i, rng.choice(dates), vector) for i, vector in enumerate(vectors)],
    )

    random_embeddings = [[rng.gauss(0, 0.11) for _ in range(64)] for _ in range(40)]
    embeddings = [
        [0.0] * 64,
        *random_embeddings[:3],
        *random_embeddings,
        [NAN] * 64,
        *INVALID_VECTORS,
    ]
    labeled_embeddings = [
        (i, vector, rng.choice([None, 0, 1])) for i, vector in enumerate(embeddings)
    ]
    write_table(folder, "embeddings", labeled_embeddings)
    return write_table(folder, "center_sets", CENTER_SETS)


def write_unclusterable_network(folder):
    """Write tables with no valid rows to cluster."""
    _write_readings(folder, INVALID_READINGS)
    write_table(folder, "outside_labels", [])
    write_table(folder, "export_lines", export_line_rows(FILES_WITHOUT_VALID_ROWS))
    write_table(folder, "export_files", [])
    write_table(
        folder,
        "survey_points",
        [(i, None, vector) for i, vector in enumerate(INVALID_VECTORS)],
    )
    write_table(folder, "embeddings", [])
    return write_table(folder, "center_sets", CENTER_SETS)
