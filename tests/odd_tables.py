"""Small test tables of edge-case rows. All data is synthetic, including the malformed text."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from celltally import schema
from celltally.sources.tables import TABLES
from tests.support import make_line, make_record, write_rows

NUMBERS = [f"0{prefix}00000{n:02}" for prefix in (10, 42, 67) for n in range(6)] + [
    None,
    "",
    " ",
    "7",
    "anonymous",
    " 0100000001",
    "０１２３",
    "😀" * 20,
    "￮1",
    'a"b',
    "#1",
    "\\N",
    "9" * 21,
]
STATIONS = [
    "BTS-001",
    "BTS-002",
    "BTS-1234",
    "BTS-002 ",
    "bts-002",
    "",
    None,
    "BTS-003-temporary-mast-north",
]
SERVICES = ["Call"] * 5 + [
    "SMS",
    "Data",
    "Data",
    "call",
    "SMS ",
    "",
    None,
    "Data-Roaming-Partner",
]
DURATIONS = [None, -1, 0, 4, 5, 60, 61, 1800, 1801, 86400, 2**31 - 1]
COSTS = [
    None,
    0.0,
    -0.0,
    0.1,
    0.2,
    -0.3,
    149.5,
    149.49,
    250.0,
    350.5,
    400.51,
    -250.0,
    1200.0,
    12345678.91,
]
INVALID_NAMES = [
    "Telecom-1-20250229-00.csv",
    "Telecom-1-20250601-24.csv",
    "Telecom-1-18991231-00.csv",
    "Telecom-.csv",
    "Telecom-1234567890-20250601-00.csv",
    "Telecom-ALL-20250601-00.csv",
    "Telecom-1-20250601.csv",
    "telecom-1-20250601-00.csv",
    "Telecom-1-20250601-00.csv.tmp",
    "Telecom-1-20250601-00 (1).csv",
    "Telecom-１-20250601-00.csv",
    "Telecom-1-20250601-00.csv\n",
    "Telecom-a+b%20[c]#?.csv",
    "Telecom-10:30.csv",
    "_hidden.csv",
    ".hidden",
    "plain.gz",
    "year=2025",
]
BROKEN_LINES = [
    "",
    " ",
    ",,,,,,",
    ",,,,,,,",
    "a,b",
    ",".join(schema.RECORD),
    '1,"2,3,4,Call,5,"BTS-001',
    " ,\x85,\x00",
    *(
        f"1,2,3,{text},Call,5,BTS-001"
        for text in ("+5", " 5", "5.0", "５", "2147483648", "-2147483648", "-0")
    ),
    *(f"1,2,3,{text},Call,x,BTS-001" for text in ("0000000000007", "-", "5 ")),
    *(
        f"1,2,3,4,Call,{text},BTS-001"
        for text in ("1e3", "NaN", ".5", "5.", "0.125", "-007.50", "5d", "5\x85")
    ),
]
DAYS = [date(2024, 2, 29), date(2024, 12, 31), date(2025, 3, 9), date(2025, 11, 2)] + [
    date(2025, 5, 4) + timedelta(days)
    for days in (0, 7, 14, 21, 27, 28, 29, 35, 57, 58, 63)
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all six tables with nulls, ties, duplicates, unusual strings and timestamps around DST transitions."""
    rng = random.Random(seed)
    curated = [
        _generate_fields(rng)
        | {
            "year": rng.choice(["2025", "2023", "", None]),
            "month": rng.choice(["06", "6", None]),
        }
        for _ in range(60)
    ]
    raw = _generate_raw_records(rng)
    curated += [
        row | {"year": "2025", "month": "06"}
        for row in raw[::2]
        if "-202506" in row["file_name"]
    ]
    months = ["2025-06", "2025-05", "2021-01", "2025-6", "2025-06 ", "", None]
    rows_by_table = {
        "cdr_raw": raw,
        "cdr": curated,
        "landing_files": _generate_deliveries(rng),
        "station_reports": [
            (
                rng.choice(months),
                rng.choice(STATIONS),
                rng.choice([None, 1.5]),
                rng.choice([None, 2]),
            )
            for _ in range(80)
        ],
        "caller_reviews": [
            (
                n,
                rng.choice([*NUMBERS, "0999"]),
                rng.choice(DAYS),
                rng.choice([True, False, False, None]),
            )
            for n in range(30)
        ],
        "tariffs": [
            (1, "Call", 60, 150.0, 400.0),
            (2, "Call", 60, 140.0, 160.0),
            (3, "SMS", None, 250.0, 250.0),
            (4, "SMS", 0, 350.0, 350.0),
            (5, "Data", 1, 20.0, 60.0),
        ],
    }
    for name, columns in TABLES.items():
        for part in range(2):
            write_rows(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                rows_by_table[name][part::2],
                columns,
            )
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write all six tables with no rows."""
    for name, columns in TABLES.items():
        write_rows(data_dir / f"{name}.parquet", [], columns)
    return str(data_dir)


def _generate_fields(rng: random.Random) -> dict:
    value_pools = [
        ["1" * 18, "2" * 18, "3", "", None],
        NUMBERS,
        NUMBERS,
        DURATIONS,
        SERVICES,
        COSTS,
        STATIONS,
    ]
    return {name: rng.choice(pool) for name, pool in zip(schema.RECORD, value_pools)}


def _file(rng: random.Random) -> tuple[str, datetime]:
    day = rng.choice(DAYS)
    hour = rng.choice([0, 1, 2, 5, 9, 23])
    delay = timedelta(
        seconds=rng.choice([-0.5, 0, 3600, 3600.000001, 3601, 9000, 40 * 86400])
    )
    arrival_time = (
        datetime(day.year, day.month, day.day, hour) + timedelta(hours=1) + delay
    )
    if day.day in (2, 29) and rng.random() < 0.2:
        return f"Telecom-ALL-{day:%Y%m%d}.csv", arrival_time
    return (
        f"Telecom-{rng.choice(['1', '01', '2', '1234'])}-{day:%Y%m%d}-{hour:02}.csv",
        arrival_time,
    )


def _generate_raw_records(rng: random.Random) -> list[dict]:
    rows = [
        _generate_fields(rng) | dict(zip(("file_name", "loaded_at"), _file(rng)))
        for _ in range(500)
    ]
    rows += rng.choices(rows, k=60)
    rows += [row | {"file_name": _file(rng)[0]} for row in rng.choices(rows, k=60)]
    rows += [make_record(file_name=name) for name in INVALID_NAMES]
    rows += [make_record(file_name="Telecom-1-20250610-12.csv")] * 110
    rows += [make_record(**dict.fromkeys(schema.RECORD))] * 2
    # Add a month whose revenue sums to zero and whose call durations are all null.
    rows += [
        make_record(
            file_name="Telecom-1-20230101-00.csv",
            duration=None,
            cost=cost,
            station_id=station,
        )
        for cost, station in (
            (0.1, "A"),
            (0.2, "A"),
            (0.3, "B"),
            (-0.6, "C"),
            (None, "D"),
        )
    ]
    return [
        *rows,
        make_record(
            file_name="Telecom-ALL-20251215.csv", station_id=None, caller_prefix=None
        ),
    ]


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    line_pool = [
        make_line(**_generate_fields(rng)).rstrip("\r\n") for _ in range(60)
    ] + BROKEN_LINES

    def generate_content(n_lines: int) -> str:
        text = "".join(
            rng.choice(line_pool) + rng.choice(["\r\n", "\n", "\r"])
            for _ in range(n_lines)
        )
        return text if rng.random() < 0.7 else text.rstrip("\r\n")

    rows = [(*_file(rng), generate_content(rng.choice([0, 3, 20]))) for _ in range(50)]
    for name, arrival_time, text in rng.choices(rows, k=25):
        redelivery_time = arrival_time + timedelta(hours=rng.choice([0, 0.1, 900]))
        rows.append(
            (
                name,
                redelivery_time,
                rng.choice(
                    [text, "", text.replace("\r\n", "\n"), text + generate_content(3)]
                ),
            )
        )
    noon = datetime(2025, 6, 1, 12)
    rows += [(name, noon, generate_content(4)) for name in INVALID_NAMES]
    rows += [
        ("Telecom-7-20250620-00.csv", noon, "\n".join(BROKEN_LINES)),
        ("Telecom-7-20250621-00.csv", noon, generate_content(5)),
        ("Telecom-ALL-20250621.csv", noon, ""),
        ("Telecom-7-20250622-00.csv", noon, "\r\n"),
    ]
    rng.shuffle(rows)
    return [(delivery_id, *row) for delivery_id, row in enumerate(rows)]
