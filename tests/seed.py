"""The three-store seed: 30 rentals over two seasons, with their expected payments.

Names, contact details, sizes and reviews are made up for the tests; the
prices, stock, staff, dates, lines, ratings and amounts are the values the
expected results depend on.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from piste.schema import SCHEMAS
from piste.sources.tables import Tables

D = Decimal

# Item id: (category, day price, opening stock).
EQUIPMENT = {
    11: ("HELMET", "20"), 12: ("HELMET", "22.5"), 13: ("HELMET", "18"), 14: ("HELMET", "25"),
    21: ("GOGGLES", "15"), 22: ("GOGGLES", "18"), 23: ("GOGGLES", "20"), 24: ("GOGGLES", "17.5"),
    31: ("SKIS", "40"), 32: ("SKIS", "45"), 33: ("SKIS", "42"), 34: ("SKIS", "48"),
    41: ("SKI BOOTS", "30"), 42: ("SKI BOOTS", "32"), 43: ("SKI BOOTS", "28"), 44: ("SKI BOOTS", "35"),
    45: ("SKI BOOTS", "28"), 46: ("SKI BOOTS", "30"), 47: ("SKI BOOTS", "26"), 48: ("SKI BOOTS", "34"),
    51: ("SNOWBOARD", "50"), 52: ("SNOWBOARD", "55"), 53: ("SNOWBOARD", "53"), 54: ("SNOWBOARD", "52"),
    61: ("SNOWBOARD BOOTS", "35"), 62: ("SNOWBOARD BOOTS", "37"), 63: ("SNOWBOARD BOOTS", "33"),
    64: ("SNOWBOARD BOOTS", "38"), 65: ("SNOWBOARD BOOTS", "32"), 66: ("SNOWBOARD BOOTS", "39"),
    67: ("SNOWBOARD BOOTS", "30"), 68: ("SNOWBOARD BOOTS", "36"),
}
OPENING = {"HELMET": 20, "GOGGLES": 15, "SKIS": 30, "SKI BOOTS": 25, "SNOWBOARD": 25, "SNOWBOARD BOOTS": 25}
SMALLER_STOCK = {42: 20, 47: 20, 48: 20, 62: 20, 66: 20, 68: 20}
BRANDS = ("SALOMON", "ATOMIC", "HEAD", "ROSSIGNOL")

# Store id: maintenance cost per season; employees 1-4, 5-8 and 9-12.
STORES = {1: 6000, 2: 9500, 3: 1200}

# Rental: customer, employee, start, days, lines "item x qty", rating or None, expected amount.
RENTALS = [
    (1, 1, 2, "2022-12-22", 5, "11x1 22x1 31x1 43x1", 5, "530.00"),
    (2, 2, 11, "2022-12-23", 6, "32x1 42x1", 4, "462.00"),
    (3, 3, 8, "2023-01-02", 6, "12x2 45x2 33x2 21x2", 3, "1290.00"),
    (4, 4, 10, "2023-01-10", 5, "14x1 33x1 47x1", 4, "465.00"),
    (5, 5, 3, "2023-01-18", 7, "52x3 62x3", 5, "1932.00"),
    (6, 6, 4, "2023-02-01", 4, "22x2 44x2 34x1", 2, "616.00"),
    (7, 7, 12, "2023-02-10", 4, "12x1 31x1 46x1", 5, "370.00"),
    (8, 8, 6, "2023-03-01", 6, "13x1 42x1 53x1", None, "618.00"),
    (9, 9, 7, "2023-03-10", 6, "11x2 41x2", 3, "600.00"),
    (10, 10, 8, "2023-04-01", 7, "12x1 32x1 21x1", 4, "577.50"),
    (11, 11, 2, "2023-04-12", 5, "21x4 43x3 34x5", 5, "1920.00"),
    (12, 12, 6, "2023-05-01", 4, "14x1 53x1 67x1", 3, "432.00"),
    (13, 13, 3, "2023-05-12", 3, "13x1 45x1 23x1", 4, "198.00"),
    (14, 14, 12, "2023-05-15", 8, "11x2 31x2 43x2", 5, "1408.00"),
    (15, 13, 11, "2023-12-20", 6, "22x1 48x1 32x1", 4, "582.00"),
    (16, 15, 10, "2023-12-22", 6, "31x1 41x1", None, "420.00"),
    (17, 16, 4, "2024-01-05", 5, "13x1 21x1 33x1", 3, "375.00"),
    (18, 17, 7, "2024-01-15", 5, "12x1 42x1 53x1 63x1", 5, "702.50"),
    (19, 18, 6, "2024-02-01", 6, "14x2 33x2 64x2", 4, "1260.00"),
    (20, 1, 3, "2024-02-10", 5, "11x2 52x1 68x1", 5, "655.00"),
    (21, 19, 12, "2024-03-01", 5, "22x1 44x1 31x1", 3, "465.00"),
    (22, 14, 2, "2024-03-15", 7, "12x2 31x2 47x2 21x2", 4, "1449.00"),
    (23, 20, 8, "2024-04-01", 6, "13x1 42x1 53x1 61x1", 5, "828.00"),
    (24, 21, 11, "2024-04-10", 5, "11x2 41x2 33x2", 4, "920.00"),
    (25, 6, 4, "2024-04-20", 5, "12x1 32x1 22x1", 5, "427.50"),
    (26, 22, 7, "2024-05-01", 4, "21x2 43x2 31x2", 3, "664.00"),
    (27, 23, 10, "2024-05-10", 5, "14x1 53x1 62x1", 5, "575.00"),
    (28, 24, 3, "2024-05-12", 6, "13x1 45x1 24x1", None, "381.00"),
    (29, 25, 6, "2024-05-17", 3, "11x2 31x2 46x2 23x2", 5, "660.00"),
    (30, 11, 12, "2024-05-24", 2, "22x1 44x1 31x1", 3, "186.00"),
]
# Rental 29 was recorded as returned on this date instead of its booked return date.
LATE_RETURN = {29: "2024-12-20"}


def _day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def seed_rows() -> dict[str, list[tuple]]:
    shop = [(sid, f"Store {sid}", None, cost) for sid, cost in STORES.items()]
    staff = [
        (e, f"First{e}", f"Last{e}", None if e in (1, 5, 9) else (1 + 4 * ((e - 1) // 4)), 1 + (e - 1) // 4)
        for e in range(1, 13)
    ]
    gear = []
    for i, (item, (cat, price)) in enumerate(sorted(EQUIPMENT.items())):
        stock = SMALLER_STOCK.get(item, OPENING[cat])
        gear.append((item, cat, BRANDS[i % 4], f"size {item}", D(price), stock))
    # Accented text as real customer data would have it.
    renter = [
        (c, "Zoë" if c == 7 else f"Name{c}", "Müller" if c == 3 else f"Family{c}", f"customer{c}@example.test", f"+351 9{c:08d}")
        for c in range(1, 26)
    ]
    rental, lines, rating, returns = [], [], [], []
    for rid, cust, emp, start, days, items, score, _ in RENTALS:
        s = _day(start)
        r = s + dt.timedelta(days=days)
        rental.append((rid, cust, s, r, emp))
        for k, part in enumerate(items.split()):
            item, qty = part.split("x")
            lines.append((rid, int(item), int(qty), _midnight(s) + dt.timedelta(minutes=k)))
        if score is not None:
            rating.append((rid, emp, score, f"review {rid}"))
        back = _day(LATE_RETURN[rid]) if rid in LATE_RETURN else r
        returns.append((_midnight(back), rid, "RETURN"))
    return {
        "shop": shop,
        "staff": staff,
        "gear": gear,
        "gear_price_change": [],
        "renter": renter,
        "rental": rental,
        "rental_line": lines,
        "rating": rating,
        "return_log": returns,
    }


def arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(schema), strict=True)], schema.names)


def seed_tables(spark, rows: dict[str, list[tuple]] | None = None) -> Tables:
    rows = seed_rows() if rows is None else rows
    # From Arrow tables, Spark knows how small they are and joins them without shuffles.
    return Tables(**{name: spark.createDataFrame(arrow_table(rows[name], SCHEMAS[name]), SCHEMAS[name]) for name in SCHEMAS})


def expected_amounts() -> dict[int, Decimal]:
    return {r[0]: D(r[7]) for r in RENTALS}
