"""The reports on the three-store seed, against the answers worked out by hand."""

from decimal import Decimal

import pytest

from piste.operators import billing, events, inventory, invoices, reports
from seed import EQUIPMENT, OPENING, SMALLER_STOCK, expected_amounts, seed_tables

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return seed_tables(spark)


def test_payment_per_rental(t):
    got = {r.rental_id: r.amount for r in billing.rental_payments(t).collect()}
    assert got == expected_amounts()


def test_best_rated_store(t):
    rows = reports.store_rating_ranking(t).orderBy("rank").collect()
    assert [(r.shop_id, r.average_rating) for r in rows] == [(1, D("4.2222")), (3, D("4.1111")), (2, D("3.8889"))]
    best = reports.best_rated_store(t).collect()
    assert [(r.shop_id, r.average_rating) for r in best] == [(1, D("4.2222"))]


def test_most_rented_category_counts_units(t):
    ranking = reports.category_demand_ranking(t).orderBy("rank").collect()
    assert [(r.category, r.total_rented) for r in ranking] == [
        ("SKI BOOTS", 32), ("SKIS", 31), ("HELMET", 29), ("GOGGLES", 23), ("SNOWBOARD BOOTS", 10), ("SNOWBOARD", 9)
    ]
    assert [tuple(r) for r in reports.most_rented_category(t).collect()] == [("SKI BOOTS", 32)]


def test_rental_averages(t):
    row = reports.rental_averages(t).collect()[0]
    assert row.avg_rental_duration == D("5.2333")
    assert row.avg_payment_amount == D("732.283333")


def test_most_profitable_store(t):
    ranking = reports.store_profit_ranking(t).orderBy("rank").collect()
    assert [(r.shop_id, r.total_revenue) for r in ranking] == [(3, D("3453.00")), (1, D("-3516.50")), (2, D("-11368.00"))]
    top = reports.most_profitable_store(t).collect()
    assert [(r.shop_id, r.total_revenue) for r in top] == [(3, D("3453.00"))]


def test_season_revenue_change(t):
    row = reports.season_revenue_change(t).collect()[0]
    assert (row.season_1_revenue, row.season_2_revenue, row.percentage_increase) == (
        D("11418.50"), D("10550.00"), D("-7.61")
    )


def test_invoice_of_rental_one(t):
    header = invoices.invoice_header_lookup(t, 1).collect()
    assert len(header) == 1
    assert str(header[0].start_date) == "2022-12-22" and str(header[0].return_date) == "2022-12-27"
    assert header[0].total_amount == "530.00€"
    lines = {r.equipment_id: r.total_price for r in invoices.invoice_details_lookup(t, 1).collect()}
    assert lines == {11: D("100.00"), 22: D("90.00"), 31: D("200.00"), 43: D("140.00")}


def test_every_item_back_at_opening_stock(t):
    rows = inventory.stock_on_hand(t).collect()
    assert len(rows) == len(EQUIPMENT)
    for r in rows:
        cat = EQUIPMENT[r.equipment_id][0]
        assert r.stock == r.opening_stock == SMALLER_STOCK.get(r.equipment_id, OPENING[cat])


def test_log_has_one_payment_event_per_line(t):
    log = events.event_log(t).collect()
    kinds = {}
    for r in log:
        kinds[r.event_type] = kinds.get(r.event_type, 0) + 1
    assert kinds == {"RENTAL": 30, "PAYMENT": 92, "RETURN": 30}
    assert sorted(r.log_id for r in log) == list(range(1, 153))


def test_invoice_lines_sum_to_payment(t):
    from pyspark.sql import functions as F

    sums = invoices.invoice_details(t).groupBy("rental_id").agg(F.sum("total_price").alias("s")).collect()
    assert {r.rental_id: r.s for r in sums} == expected_amounts()
