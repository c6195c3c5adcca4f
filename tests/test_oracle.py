"""Each job against the same query in SQL, on the small tables and on the odd ones.

The odd tables hold NULLs, repeated rows and repeated keys in every table.
"""

import os
import tempfile

import pytest

from oracle import assert_same_rows
from piste import load_tables, runs
from piste.operators import (
    acceptance as A,
    billing as B,
    demand as D,
    events as E,
    inventory as I,
    invoices as V,
    maintenance as M,
    prices as P,
    quality as Q,
    reports as R,
    returns as RT,
    reviews as RV,
    staff as S,
)

AS_OF = "2024-01-15 00:00:00"
CUTOFF = "2024-01-01 00:00:00"

CASES = {
    "quarantine_rental_lines": (lambda t: A.quarantine_rental_lines(t), A.QUARANTINE_RENTAL_LINES_SQL),
    "rental_payments": (lambda t: B.rental_payments(t), B.RENTAL_PAYMENTS_SQL),
    "upsert_payments": (lambda t: B.upsert_payments(t, CUTOFF, f"{tempfile.mkdtemp(prefix='piste-run-')}/payment"), B.upsert_payments_sql(CUTOFF)),
    "price_as_of_last_line": (lambda t: B.price_as_of_last_line(t), B.PRICE_AS_OF_LAST_LINE_SQL),
    "price_drift": (lambda t: B.price_drift(t), B.PRICE_DRIFT_SQL),
    "rental_events": (lambda t: E.rental_events(t), E.RENTAL_EVENTS_SQL),
    "payment_events": (lambda t: E.payment_events(t).drop("equipment_id"), E.PAYMENT_EVENTS_SQL),
    "event_log": (lambda t: E.event_log(t), E.EVENT_LOG_SQL),
    "gear_with_current_stock": (lambda t: M.gear_with_current_stock(t), M.GEAR_WITH_CURRENT_STOCK_SQL),
    "clean_return_log": (lambda t: M.clean_return_log(t), M.CLEAN_RETURN_LOG_SQL),
    "stock_after_rentals": (lambda t: I.stock_after_rentals(t), I.STOCK_AFTER_RENTALS_SQL),
    "returned_units": (lambda t: I.returned_units(t), I.RETURNED_UNITS_SQL),
    "stock_on_hand": (lambda t: I.stock_on_hand(t), I.STOCK_ON_HAND_SQL),
    "stock_at_time": (lambda t: I.stock_at_time(t, AS_OF), I.stock_at_time_sql(AS_OF)),
    "stock_underflow": (lambda t: I.stock_underflow(t), I.STOCK_UNDERFLOW_SQL),
    "store_rating_ranking": (lambda t: R.store_rating_ranking(t), R.STORE_RATING_RANKING_SQL),
    "best_rated_store": (lambda t: R.best_rated_store(t), R.BEST_RATED_STORE_SQL),
    "category_demand_ranking": (lambda t: R.category_demand_ranking(t), R.CATEGORY_DEMAND_RANKING_SQL),
    "most_rented_category": (lambda t: R.most_rented_category(t), R.MOST_RENTED_CATEGORY_SQL),
    "rental_averages": (lambda t: R.rental_averages(t), R.RENTAL_AVERAGES_SQL),
    "store_profit_ranking": (lambda t: R.store_profit_ranking(t), R.STORE_PROFIT_RANKING_SQL),
    "most_profitable_store": (lambda t: R.most_profitable_store(t), R.MOST_PROFITABLE_STORE_SQL),
    "season_revenue_change": (lambda t: R.season_revenue_change(t), R.SEASON_REVENUE_CHANGE_SQL),
    "season_revenue_by_store": (lambda t: R.season_revenue_by_store(t), R.SEASON_REVENUE_BY_STORE_SQL),
    "monthly_revenue": (lambda t: R.monthly_revenue(t), R.MONTHLY_REVENUE_SQL),
    "customer_spend": (lambda t: R.customer_spend(t), R.CUSTOMER_SPEND_SQL),
    "returning_renters": (lambda t: R.returning_renters(t), R.RETURNING_RENTERS_SQL),
    "employee_scorecard": (lambda t: R.employee_scorecard(t), R.EMPLOYEE_SCORECARD_SQL),
    "rating_not_booking_employee": (lambda t: R.rating_not_booking_employee(t), R.RATING_NOT_BOOKING_EMPLOYEE_SQL),
    "category_revenue_by_season": (lambda t: R.category_revenue_by_season(t), R.CATEGORY_REVENUE_BY_SEASON_SQL),
    "invoice_header": (lambda t: V.invoice_header(t), V.INVOICE_HEADER_SQL),
    "invoice_details": (lambda t: V.invoice_details(t), V.INVOICE_DETAILS_SQL),
    "invoice_header_lookup": (lambda t: V.invoice_header_lookup(t, 7), V.invoice_header_lookup_sql(7)),
    "invoice_details_lookup": (lambda t: V.invoice_details_lookup(t, 7), V.invoice_details_lookup_sql(7)),
    "daily_booked_units": (lambda t: D.daily_booked_units(t), D.DAILY_BOOKED_UNITS_SQL),
    "peak_demand_vs_stock": (lambda t: D.peak_demand_vs_stock(t), D.PEAK_DEMAND_VS_STOCK_SQL),
    "overbooked_lines": (lambda t: D.overbooked_lines(t), D.OVERBOOKED_LINES_SQL),
    "gear_price_periods": (lambda t: P.gear_price_periods(t), P.GEAR_PRICE_PERIODS_SQL),
    "review_words": (lambda t: RV.review_words(t), RV.REVIEW_WORDS_SQL),
    "gear_utilization": (lambda t: D.gear_utilization(t), D.GEAR_UTILIZATION_SQL),
    "weekly_category_demand": (lambda t: D.weekly_category_demand(t), D.WEEKLY_CATEGORY_DEMAND_SQL),
    "category_pairs": (lambda t: D.category_pairs(t), D.CATEGORY_PAIRS_SQL),
    "top_items_per_category": (lambda t: D.top_items_per_category(t, 3), D.top_items_per_category_sql(3)),
    "record_returns": (lambda t: RT.record_returns(t), RT.RECORD_RETURNS_SQL),
    "late_returns": (lambda t: RT.late_returns(t), RT.LATE_RETURNS_SQL),
    "repeated_returns": (lambda t: RT.repeated_returns(t), RT.REPEATED_RETURNS_SQL),
    "open_rentals": (lambda t: RT.open_rentals(t), RT.open_rentals_sql()),
    "open_rentals_at": (lambda t: RT.open_rentals(t, AS_OF), RT.open_rentals_sql(AS_OF)),
    "unpaid_rentals": (lambda t: RT.unpaid_rentals(t), RT.UNPAID_RENTALS_SQL),
    "key_violations": (lambda t: Q.key_violations(t), Q.KEY_VIOLATIONS_SQL),
    "missing_required_values": (lambda t: Q.missing_required_values(t), Q.MISSING_REQUIRED_VALUES_SQL),
    "enum_violations": (lambda t: Q.enum_violations(t), Q.ENUM_VIOLATIONS_SQL),
    "rating_range_violations": (lambda t: Q.rating_range_violations(t), Q.RATING_RANGE_VIOLATIONS_SQL),
    "type_domain_violations": (lambda t: Q.type_domain_violations(t), Q.TYPE_DOMAIN_VIOLATIONS_SQL),
    "orphan_references": (lambda t: Q.orphan_references(t), Q.ORPHAN_REFERENCES_SQL),
    "duplicate_emails": (lambda t: Q.duplicate_emails(t), Q.DUPLICATE_EMAILS_SQL),
    "validate_tables": (lambda t: Q.validate_tables(t), Q.VALIDATE_TABLES_SQL),
    "assign_store_managers": (lambda t: M.assign_store_managers(t), M.ASSIGN_STORE_MANAGERS_SQL),
    "delete_restrict_report": (lambda t: M.delete_restrict_report(t), M.DELETE_RESTRICT_REPORT_SQL),
    "delete_rentals_cascade": (lambda t: M.delete_rentals_cascade(t), M.DELETE_RENTALS_CASCADE_SQL),
    "merge_duplicate_renters": (lambda t: M.merge_duplicate_renters(t), M.MERGE_DUPLICATE_RENTERS_SQL),
    "current_gear_catalog": (lambda t: M.current_gear_catalog(t), M.current_gear_catalog_sql()),
    "current_gear_catalog_at": (lambda t: M.current_gear_catalog(t, AS_OF), M.current_gear_catalog_sql(AS_OF)),
    "staff_reporting_chain": (lambda t: S.staff_reporting_chain(t), S.STAFF_REPORTING_CHAIN_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def bundles(spark, data_root):
    return {f: (load_tables(spark, os.path.join(data_root, f)), os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(bundles, folder, name):
    t, path = bundles[folder]
    job, sql = CASES[name]
    assert_same_rows(job(t), path, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_item_ids_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(runs.renumber_gear(spark, path), path, M.RENUMBER_GEAR_SQL)
