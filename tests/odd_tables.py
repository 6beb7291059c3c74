"""A tiny dataset in which nearly every row is an edge case. All data, including malformed text, is synthetic."""

import csv
import io
import json
import random

from flatcast import schemas
from tests.support import parse_utc_timestamp, make_message, make_request, sale

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TOWNS = [
    "NORTH",
    "NORTH ",
    "north",
    "T10",
    "T2",
    "UPPER, EAST",
    "\N{FULLWIDTH TILDE}",
    "\N{HOUSE BUILDING}",
]
STOREYS = [
    "10 TO 12",
    "01 TO 04",
    "05 TO 00",
    "07",
    "GROUND",
    None,
    "12-10",
    "03 TO 99999999999",
    "99999999999 TO 03",
]
AREAS = [69.9, 70.0, 99.9, 100.0, 45.0, 130.5, 0.0, -1.0, -0.5, None]
LEASE_YEARS = [1990, 1975, 2010, 1900, 2031, -(2**31), None]
MODELS = ["Standard", "STANDARD", "Walk-up", "walk  up", "", None]
STREETS = [
    "NORTH ST 1",
    ' PADDED "MEWS" ',
    "BACK\\SLASH",
    "TWO\nLINES",
    "LONG " * 900,
    None,
]
MONTHS = [
    "2023-01",
    "2023-02-17",
    "2023-03",
    "2023-06",
    "2023-12",
    "2024-01",
    "2024-02",
    "2024-03",
    "2024-06-30",
]

RAW_VALUES = {
    "month": [
        "2024-06",
        "2024-03-09",
        " 2024-07 ",
        "2024-13",
        "2023-02-30",
        "2024/06",
        "0000-01",
        "month",
        "",
        None,
    ],
    "town": ["NORTH", "UPPER, EAST", " NA", "NA", "null", "", None],
    "flat_type": ["4 ROOM", "TWIN-KEY", "#N/A", None],
    "block": ["0012", "12", "None", None],
    "street_name": ["NORTH ST 1", ' PADDED "MEWS" ', "BACK\\", "#HASH", "n/a", None],
    "storey_range": ["10 TO 12", "NaN", ""],
    "floor_area_sqm": [
        "90",
        "90.0",
        " 9e1 ",
        ".5",
        "-1",
        "90 sqm",
        "5d",
        "inf",
        "1e999",
        None,
    ],
    "flat_model": ["Standard", "Loft, Double", "NULL"],
    "lease_commence_date": [
        "1990",
        "1990.9",
        "-3.7",
        "2147483647.5",
        "2147483648",
        "1e12",
        "19x3",
        "nan",
    ],
    "resale_price": [
        "450000",
        "4.5e+05",
        "+450000.",
        "0",
        "-7",
        "1,000",
        "Infinity",
        "0x10",
        " NA ",
        None,
    ],
}


def make_edge_case_tables():
    """Return ``(rows, schema)`` for all ten tables, keyed by table name."""
    rng = random.Random(7)
    historical_sales = _make_sales(rng)
    feed_schema = schemas.REGISTERED_SALE_SCHEMA | {
        "first_resale": "boolean",
        "remarks": "array<string>",
        "origin": "struct<office:string,counter_no:int>",
    }
    files, lines = _make_deliveries(rng)
    return {
        "resales": (historical_sales, schemas.KEYED_SALE_SCHEMA),
        "new_resales": (_make_new_sales(rng, historical_sales), feed_schema),
        "candidate_flats": (_make_flats(rng), schemas.CANDIDATE_FLAT_SCHEMA),
        "delivery_files": (files, schemas.DELIVERY_FILE_SCHEMA),
        "delivery_lines": (lines, schemas.DELIVERY_LINE_SCHEMA),
        "request_messages": (_make_messages(), schemas.MESSAGE_SCHEMA),
        "prediction_log": (
            _make_logged_predictions(rng),
            schemas.PREDICTION_LOG_SCHEMA,
        ),
        **_make_extracts(rng),
    }


def _make_edge_case_sale(rng, row_id, month, town):
    return sale(
        row_id,
        month,
        town,
        rng.choice([0, *range(200000, 900000, 12345)]),
        flat_type=rng.choice(["4 ROOM", "TWIN-KEY", "TWIN KEY"]),
        block=rng.choice(["12", "0012", None]),
        street_name=rng.choice(STREETS),
        storey_range=rng.choice(STOREYS),
        floor_area_sqm=rng.choice(AREAS),
        flat_model=rng.choice(MODELS),
        lease_commence_date=rng.choice(LEASE_YEARS),
    )


def _make_sales(rng):
    random_sales = [
        _make_edge_case_sale(rng, row_id, rng.choice(MONTHS), rng.choice(TOWNS))
        for row_id in range(200)
    ]
    hot_key_sales = [sale(row_id, "2024-06") for row_id in range(200, 300)]
    short_history_sales = [sale(300, "2024-05", "BRIEF"), sale(301, "2024-06", "BRIEF")]
    missing_fields = {
        "flat_type": "UNCLASSED",
        "floor_area_sqm": None,
        "lease_commence_date": None,
        "storey_range": None,
    }
    incomplete_sales = [
        sale(310 + i, month, "BLANK", 0, **missing_fields)
        for i, month in enumerate(MONTHS)
    ]
    return random_sales + hot_key_sales + short_history_sales + incomplete_sales


def _make_new_sales(rng, historical_sales):
    months = [*MONTHS, "2019-05", "2024-07", "2024-08"]
    towns = [*TOWNS, "BRIEF", "A NEW ONE"]
    new_sales = [
        _make_edge_case_sale(rng, 5 * 10**9 + i, rng.choice(months), rng.choice(towns))
        for i in range(60)
    ]
    existing_id_sales = [
        historical_sales[3],
        sale(historical_sales[4]["row_id"], "2024-09", resale_price=1),
    ]
    feed = [
        row
        | {
            "registered_at": parse_utc_timestamp(
                rng.choice(
                    ["2025-05-31 23:59:59.999999", "2025-06-01", "2024-12-31 19:00"]
                )
            ),
            "first_resale": rng.choice([True, False, None]),
            "remarks": rng.choice([[], ["corner", None], ["a, b"], None]),
            "origin": rng.choice(
                [
                    {"office": "online", "counter_no": 4},
                    {"office": None, "counter_no": None},
                    None,
                ]
            ),
        }
        for row in new_sales + existing_id_sales
    ]
    return feed + feed[:5] + [feed[0]] * 25


def _make_flats(rng):
    categorical_values = (
        [*TOWNS, "BLANK", "NOWHERE", "", None],
        ["4 ROOM", "UNCLASSED", "4 room", None],
        [*MODELS, ' "A",\nB '],
    )
    numeric_values = (AREAS, [5, None], [30, -3, None])
    flats = [
        (
            "2026-01",
            2026,
            1,
            *(rng.choice(values) for values in (*categorical_values, *numeric_values)),
        )
        for _ in range(60)
    ]
    return [*flats, *flats[:3], (None,) * 9]


def _make_raw_sale(rng):
    return {
        name: values[0] if rng.random() < 0.7 else rng.choice(values)
        for name, values in RAW_VALUES.items()
    }


def _make_extracts(rng):
    layouts = {
        "extract_early": list(schemas.SALE_SCHEMA),
        "extract_middle": [
            *list(schemas.SALE_SCHEMA)[:-1],
            "remaining_lease",
            "resale_price",
        ],
        "extract_recent": ["remaining_lease", *reversed(schemas.SALE_SCHEMA)],
    }
    valid_row = {name: values[0] for name, values in RAW_VALUES.items()}
    shared_rows = [
        {},
        {name: name for name in schemas.SALE_SCHEMA},
        valid_row | {"street_name": "TWO\nLINES"},
    ]
    shared_rows += [
        valid_row | {"resale_price": "450000\n"},
        valid_row | {"month": "2024-06\n"},
    ]
    return {
        name: (
            [_make_raw_sale(rng) for _ in range(90)] + shared_rows,
            dict.fromkeys(columns, "string"),
        )
        for name, columns in layouts.items()
    }


def _make_deliveries(rng):
    columns = list(schemas.SALE_SCHEMA)
    file_specs = [
        (1, "2024-08-03", columns, columns),
        (
            2,
            "2024-08-03",
            [f" {name.replace('_', ' ').title()} " for name in reversed(columns)],
            columns[::-1],
        ),
        (
            3,
            "2024-07-03",
            ["a, note", *columns[:3], "RESALE_PRICE", "town"],
            ["block", *columns[:3], "resale_price"],
        ),
    ]
    files = [
        (
            file_id,
            f"issue_{file_id}.csv",
            parse_utc_timestamp(timestamp),
            _format_csv_line(header),
        )
        for file_id, timestamp, header, _ in file_specs
    ]
    files.append(
        (4, "empty.csv", parse_utc_timestamp("2024-09-03"), _format_csv_line(columns))
    )
    lines = [
        (99, "2024-06,UNLISTED,4 ROOM,,,,,,,1"),
        (3, ",2023-01,NORTH,4 ROOM,5,IGNORED"),
    ]
    for file_id, _, header, source_columns in file_specs:
        records = [
            [row[name] for name in source_columns]
            for row in (_make_raw_sale(rng) for _ in range(40))
        ]
        lines += [
            (
                file_id,
                _format_csv_line(
                    record, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
                ),
            )
            for record in records
        ]
        lines += [
            (file_id, text)
            for text in (
                "",
                " ",
                "2024-06,SHORT",
                _format_csv_line(header),
                lines[-1][1] + ",x,y",
            )
        ]
    return files, [(line_id, *line) for line_id, line in enumerate(lines)]


def _format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_messages():
    valid_json = json.dumps(make_request())
    payloads = [
        *[valid_json] * 5,
        make_request(
            town="NOWHERE", town_index=3.0, timestamp="2025-04-27", floor_area_sqm=1e6
        ),
        make_request(
            town="T2",
            town_index=5,
            timestamp="2025-05-03",
            resale_price="pending",
            psm=-1e9,
        ),
        make_request(
            town="", timestamp="01/05/2025", resale_price=None, sender={"town": 5}
        ),
        make_request(timestamp="2025-02-30", resale_price=float("nan")),
        *(
            make_request(**{name: None})
            for name in ("timestamp", "town", "lag_2", "town_index")
        ),
        make_request(town=7),
        make_request(psm=float("inf")),
        make_request(flat_age="35"),
        *[
            None,
            "",
            " ",
            "{}",
            "null",
            "heartbeat",
            valid_json[:50],
            f"[{valid_json}]",
            f"{valid_json} x",
            valid_json.replace('"', "'"),
        ],
    ]
    timestamps = ["2025-05-01 23:59:59.999999", "2025-05-02", "2025-05-01 23:00"]
    return [
        make_message(i, payload, timestamps[i % len(timestamps)])
        for i, payload in enumerate(payloads)
    ]


def _make_logged_predictions(rng):
    rows = [
        make_request(
            timestamp=rng.choice(
                [
                    "2025-01-31",
                    "2025-02-01",
                    "2025-02-30",
                    " 2025-01-05",
                    "2025-01",
                    None,
                ]
            ),
            town=rng.choice(["NORTH", "north", "", None]),
            lag_2=rng.choice([440000.0, None]),
            resale_price=rng.choice([0.0, 300000.0, 500000.0, 450000.0, 9e9, None]),
            predicted_resale_price=rng.choice([400000.0, 425000.5, 0.0]),
        )
        for _ in range(200)
    ]
    return [
        *rows,
        *rows[:20],
        make_request(town="FREE", resale_price=0.0, predicted_resale_price=1.0),
    ]
