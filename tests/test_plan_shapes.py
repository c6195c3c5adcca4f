"""Plan checks: no cartesian products, Python only where text is folded, filters and pruning reach the scans."""

import contextlib
import io
import os

import pytest

from piste import load_tables
from piste.operators import acceptance, billing, demand, events, inventory, invoices, quality, reports, returns


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def t(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.01"))


JOBS = {
    "rental_payments": lambda t: billing.rental_payments(t),
    "price_as_of_last_line": lambda t: billing.price_as_of_last_line(t),
    "most_profitable_store": lambda t: reports.most_profitable_store(t),
    "store_rating_ranking": lambda t: reports.store_rating_ranking(t),
    "stock_on_hand": lambda t: inventory.stock_on_hand(t),
    "stock_underflow": lambda t: inventory.stock_underflow(t),
    "log_events": lambda t: events.log_events(t),
    "category_pairs": lambda t: demand.category_pairs(t),
    "daily_booked_units": lambda t: demand.daily_booked_units(t),
    "record_returns": lambda t: returns.record_returns(t),
    "orphan_references": lambda t: quality.orphan_references(t),
    "invoice_details": lambda t: invoices.invoice_details(t),
    "line_status": lambda t: acceptance.line_status(t),
    "price_drift": lambda t: billing.price_drift(t),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_product_and_no_python(t, name):
    plan = plan_text(JOBS[name](t))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, (name, node)


def test_email_folding_is_the_only_python_step(t):
    plan = plan_text(quality.duplicate_emails(t))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_lookup_filter_reaches_the_scans(t):
    plan = plan_text(invoices.invoice_header_lookup(t, 42))
    assert plan.count("EqualTo(rental_id,42)") >= 2


def test_lookup_filters_customers_where_they_are_scanned(t):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        invoices.invoice_header_lookup(t, 42).explain()
    lines = buffer.getvalue().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "phone_number" in line)
    above = [line for line in lines[:scan] if "Filter" not in line and "Project" not in line]
    assert "BroadcastHashJoin" in above[-1] and "LeftSemi" in above[-1]


def test_payments_read_bookings_once(spark, t):
    """Also where no table is small enough to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(billing.paid_rentals(t))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scans = [part for part in plan.split("\n\n") if "Scan parquet" in part and "/rental.parquet" in part]
    assert len(scans) == 1


def test_payment_events_read_bookings_once(spark, t):
    """Also where no table is small enough to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(events.payment_events(t))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scans = [part for part in plan.split("\n\n") if "Scan parquet" in part and "/rental.parquet" in part]
    assert len(scans) == 1


def test_scans_read_only_needed_columns(t):
    plan = plan_text(reports.most_profitable_store(t))
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert "ReadSchema: struct<shop_id:bigint,shop_name:string,maintenance_cost:bigint>" in plan


def test_log_ids_do_not_sort_in_one_partition(t):
    plan = plan_text(events.log_events(t).orderBy("time_stamp"))
    assert "rangepartitioning" in plan
    assert "SinglePartition" not in plan


def test_line_decisions_sort_no_key_group(t):
    # Copies are counted and each key's winner is an aggregate, so no window sorts a key's rows.
    plan = plan_text(acceptance.line_status(t))
    assert "Window" not in plan


def test_running_stock_windows_are_per_item_and_hour(t):
    plan = plan_text(inventory.stock_underflow(t))
    assert "SinglePartition" not in plan
    assert "_chunk" in plan


@pytest.mark.parametrize("job", [inventory.stock_on_hand, inventory.stock_underflow])
def test_stock_jobs_derive_accepted_lines_once(t, job):
    stock = job(t)
    stock.collect()
    plan = stock._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("partial_min(struct(inserted_at") == 1, plan


def test_lines_are_dealt_out_before_they_are_expanded_to_dates(t):
    plan = plan_text(demand.overbooked_lines(t))
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "day#" in line]
