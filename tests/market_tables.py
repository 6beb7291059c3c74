"""A small synthetic market dataset with a known price formula that models can learn, plus all edge-case rows."""

import random

from flatcast import schemas
from tests.odd_tables import TOWNS, make_edge_case_tables
from tests.support import day, make_message, make_request, sale

TYPICAL_AREAS_SQM = {"3 ROOM": 68, "4 ROOM": 92, "5 ROOM": 118}
MONTHS = [f"{year}-{month:02}" for year in range(2008, 2025) for month in range(1, 13)][
    :-6
]


def market_price(town, month, area):
    """Return a price proportional to floor area, using a per-town base rate that grows 7% a year."""
    base_price_per_sqm = 1200 + 90 * (
        TOWNS.index(town) * 3 % len(TOWNS) if town in TOWNS else 4
    )
    elapsed_years = month.year - 2008 + month.month / 12
    return (
        base_price_per_sqm * 1.07**elapsed_years * (area if area and area > 0 else 90)
    )


def make_market_tables():
    """Return ``(rows, schema)`` for all ten tables, keyed by table name."""
    rng = random.Random(13)
    tables = make_edge_case_tables()

    def with_market_price(row):
        noise = random.Random(row["row_id"]).gauss(1, 0.03)
        return row | {
            "resale_price": noise
            * market_price(row["town"], row["month"], row["floor_area_sqm"])
        }

    def append_rows(name, rows):
        tables[name][0].extend(rows)

    historical_sales = [
        with_market_price(_make_typical_sale(rng, row_id, MONTHS))
        for row_id in range(1000, 3500)
    ]
    recent_sales = [
        with_market_price(_make_typical_sale(rng, row_id, ["2024-07"]))
        for row_id in range(4000, 4400)
    ]
    for name in ("resales", "new_resales"):
        tables[name][0][:] = map(with_market_price, tables[name][0])
    append_rows("resales", historical_sales)
    append_rows("new_resales", recent_sales[:100])
    append_rows("candidate_flats", map(_to_candidate_flat, recent_sales))
    append_rows(
        "request_messages",
        (make_message(row["row_id"], _to_request(row)) for row in recent_sales),
    )
    append_rows(
        "prediction_log",
        (
            _to_request(row) | {"predicted_resale_price": 400000.0}
            for row in recent_sales
        ),
    )
    for i, name in enumerate(("extract_early", "extract_middle", "extract_recent")):
        append_rows(
            name,
            (
                {column: str(row[column]) for column in schemas.SALE_SCHEMA}
                for row in historical_sales[i::3]
            ),
        )
    return tables


def _make_typical_sale(rng, row_id, months):
    flat_type = rng.choice(list(TYPICAL_AREAS_SQM))
    storey_low = rng.randrange(1, 20, 3)
    return sale(
        row_id,
        rng.choice(months),
        rng.choice(TOWNS),
        flat_type=flat_type,
        street_name=f"ST {rng.randrange(3)}",
        storey_range=f"{storey_low:02} TO {storey_low + 2:02}",
        floor_area_sqm=float(TYPICAL_AREAS_SQM[flat_type] + rng.randint(-6, 6)),
        lease_commence_date=rng.randint(1970, 2005),
    )


def _to_candidate_flat(row):
    return row | {
        "month": "2026-01",
        "year": 2026,
        "month_num": 1,
        "storey_median": 8,
        "flat_age": 30,
    }


def _to_request(row):
    months = map(day, reversed(MONTHS))
    return make_request(
        town=row["town"],
        **{
            lag: market_price(row["town"], month, None)
            for lag, month in zip(schemas.LAG_COLUMNS, months)
        },
        floor_area_sqm=row["floor_area_sqm"],
        psm=row["resale_price"] / row["floor_area_sqm"],
        resale_price=row["resale_price"],
    )
