"""Every remaining report and check on a business small enough to work out its answers by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from piste.operators import (
    billing,
    demand,
    inventory,
    maintenance,
    quality,
    reports,
    returns,
    staff,
)
from piste.plans import export

from oracle import normalized
from seed import seed_tables

D, day, at = Decimal, dt.date, dt.datetime

# Made up for the tests. Payments: booking 1 (10 + 20) x 2 days, 2 (2 x 20) x 3, 3 (3 x 10) x 1, 4 none.
ROWS = {
    "shop": [(1, "North", None, 100), (2, "South", 5, 50)],
    "staff": [(1, "Ann", "A", None, 1), (2, "Bo", "B", 1, 1), (5, "Cy", "C", None, 2), (6, "Di", "D" * 26, 9, 7)],
    "gear": [
        (11, "HELMET", "HEAD", "M", D("10.00"), 5),
        (31, "SKIS", "ATOMIC", "170cm", D("20.00"), 1),
        (51, "SLED", "HEAD", None, None, None),
    ],
    "gear_price_change": [(31, at(2023, 6, 1), D("18.00"))],
    "renter": [(1, "Eva", "E", "e@example.test", None), (2, "Flo", "F", None, None), (2, "Flo", "F", None, None)],
    "rental": [
        (1, 1, day(2023, 1, 2), day(2023, 1, 4), 2),
        (2, 1, day(2024, 1, 10), day(2024, 1, 13), 5),
        (3, 2, day(2024, 1, 11), day(2024, 1, 12), 2),
        (4, 2, day(2024, 2, 1), day(2024, 2, 2), 5),
    ],
    "rental_line": [
        (1, 11, 1, at(2023, 1, 1, 10)),
        (1, 31, 1, at(2023, 1, 1, 11)),
        (2, 31, 2, at(2024, 1, 9, 10)),
        (3, 11, 3, at(2024, 1, 10, 10)),
        (4, 51, 1, at(2024, 1, 31)),
        (9, 99, None, at(2024, 1, 31)),
    ],
    "rating": [(1, 2, 5, "good"), (2, 2, 3, "fair"), (3, 2, 9, "odd")],
    "return_log": [
        (at(2023, 1, 5, 9), 1, "RETURN"),
        (at(2024, 1, 13, 9), 2, "return "),
        (at(2024, 1, 14, 9), 2, "RETURN"),
        (at(2024, 1, 14, 9), 8, "LOST"),
    ],
}


@pytest.fixture(scope="module")
def t(spark):
    return seed_tables(spark, ROWS)


NEW_YEAR, WINTER = at(2023, 1, 2), day(2024, 1, 1)
CASES = {
    "upsert_payments": (
        lambda t: billing.upsert_payments(t, "2024-01-10 00:00:00", f"{tempfile.mkdtemp(prefix='piste-run-')}/payment"),
        [(1, NEW_YEAR, D(60), False), (2, at(2024, 1, 10), D(120), False), (3, at(2024, 1, 11), D(30), True)],
    ),
    "price_drift": (billing.price_drift, [(2, at(2024, 1, 9, 10), D(108), D(120), D(12))]),
    "stock_after_rentals": (inventory.stock_after_rentals, [(11, 1), (31, -2), (51, None)]),
    "returned_units": (inventory.returned_units, [(11, 1), (31, 1 + 2 + 2)]),
    "season_revenue_by_store": (
        reports.season_revenue_by_store, [(1, 1, D(60), 1), (1, 2, D(30), 1), (2, 2, D(120), 1)]
    ),
    "monthly_revenue": (reports.monthly_revenue, [(day(2023, 1, 1), 1, D(60)), (WINTER, 2, D(150))]),
    "customer_spend": (
        reports.customer_spend,
        [(1, 2, D(180), day(2023, 1, 2), day(2024, 1, 10)), (2, 1, D(30), day(2024, 1, 11), day(2024, 1, 11))],
    ),
    "returning_renters": (reports.returning_renters, [(1, 1, 1, D(60), D(120))]),
    "employee_scorecard": (
        reports.employee_scorecard,
        [(1, 1, 0, D(0), 0, None), (2, 1, 2, D(90), 2, D(4)), (5, 2, 2, D(120), 0, None), (6, 7, 0, D(0), 0, None)],
    ),
    "rating_not_booking_employee": (reports.rating_not_booking_employee, [(2, 2, 5, 1, 2, 3)]),
    "category_revenue_by_season": (
        reports.category_revenue_by_season,
        [("HELMET", 1, 1, D(20)), ("HELMET", 2, 3, D(30)), ("SKIS", 1, 1, D(40)), ("SKIS", 2, 2, D(120))],
    ),
    "daily_booked_units": (
        demand.daily_booked_units,
        [(item, day(2023, 1, d), 1) for item in (11, 31) for d in (2, 3)]
        + [(11, day(2024, 1, 11), 3)]
        + [(31, day(2024, 1, d), 2) for d in (10, 11, 12)],
    ),
    "peak_demand_vs_stock": (
        demand.peak_demand_vs_stock, [(11, 3, day(2024, 1, 11), 5, 0), (31, 2, day(2024, 1, 10), 1, 1)]
    ),
    # The first season has 182 days and the second 183.
    "gear_utilization": (
        demand.gear_utilization,
        [(11, 1, 2, 2 / (5 * 182)), (11, 2, 3, 3 / (5 * 183)), (31, 1, 2, 2 / 182), (31, 2, 6, 6 / 183)],
    ),
    "weekly_category_demand": (
        demand.weekly_category_demand,
        [(day(2023, 1, 2), "HELMET", 1, 1), (day(2023, 1, 2), "SKIS", 1, 1)]
        + [(day(2024, 1, 8), "HELMET", 3, 1), (day(2024, 1, 8), "SKIS", 2, 1)],
    ),
    "category_pairs": (demand.category_pairs, [("HELMET", "SKIS", 1)]),
    "top_items_per_category": (
        lambda t: demand.top_items_per_category(t, 1), [("HELMET", 1, 11, 4), ("SKIS", 1, 31, 3)]
    ),
    "late_returns": (returns.late_returns, [(1, day(2023, 1, 4), at(2023, 1, 5, 9), 1)]),
    "open_rentals": (returns.open_rentals, [(3, 2, day(2024, 1, 11), day(2024, 1, 12), 3, True)]),
    "key_violations": (quality.key_violations, [("renter", "2", 2)]),
    "missing_required_values": (
        quality.missing_required_values,
        [("gear", "price_per_day", 1), ("rental_line", "quantity", 1), ("renter", "email", 2)],
    ),
    "enum_violations": (
        quality.enum_violations, [("gear", "category", "SLED", 1), ("return_log", "event_type", "LOST", 1)]
    ),
    "type_domain_violations": (quality.type_domain_violations, [("staff", "last_name", 1)]),
    "orphan_references": (
        quality.orphan_references,
        [("rental_line", "equipment_id", 99, 1), ("rental_line", "rental_id", 9, 1)]
        + [("return_log", "rental_id", 8, 1), ("staff", "shop_id", 7, 1)],
    ),
    "validate_tables": (
        quality.validate_tables,
        [("gear", "enum", 1), ("gear", "not_null", 1), ("rating", "range", 1), ("rental_line", "foreign_key", 1)]
        + [("rental_line", "not_null", 1), ("renter", "not_null", 2), ("renter", "primary_key", 2)]
        + [("return_log", "enum", 1), ("return_log", "foreign_key", 1), ("staff", "foreign_key", 1), ("staff", "domain", 1)],
    ),
    "assign_store_managers": (maintenance.assign_store_managers, [(1, "North", 1, 100), (2, "South", 5, 50)]),
    "current_gear_catalog": (
        maintenance.current_gear_catalog,
        [
            (11, "HELMET", "HEAD", "M", D(10), 5, None),
            (31, "SKIS", "ATOMIC", "170cm", D(18), 1, at(2023, 6, 1)),
            (51, "SLED", "HEAD", None, None, None, None),
        ],
    ),
    "staff_reporting_chain": (
        staff.staff_reporting_chain, [(1, 0, 1, "top"), (2, 1, 1, "top"), (5, 0, 5, "top"), (6, 0, 6, "missing")]
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_answers(t, name):
    job, expected = CASES[name]
    assert normalized(tuple(row) for row in job(t).collect()) == normalized(expected)


def test_monthly_invoices(t, scratch_dir):
    months = {r.month: (r.invoices, r.lines, r.total) for r in export.export_monthly_invoices(t, scratch_dir).collect()}
    assert months == {day(2023, 1, 1): (1, 2, D(60)), WINTER: (2, 2, D(150))}
