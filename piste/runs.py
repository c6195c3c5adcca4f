"""Job entry points: each reads the nine tables from a folder and runs one job.

Every function takes ``(spark, folder)``: a SparkSession and the folder that
holds ``<name>.parquet`` for each raw table. Jobs that write tables write them
under a folder of their own (see ``run_folder``). Parameters that a job needs
beyond the tables take the defaults below; call the operator functions in
``piste.operators`` directly to choose others.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from piste.operators import (
    acceptance,
    approx,
    billing,
    demand,
    events,
    inventory,
    invoices,
    maintenance,
    models,
    prices,
    quality,
    reports,
    returns,
    reviews,
    staff,
)
from piste.plans import batches, export, invoice_views, refresh, typed
from piste.session import checkpoint_dir
from piste.sources.tables import load_tables
from piste.streaming import jobs as streams

# Default parameters of the parameterised jobs.
STOCK_AS_OF = "2024-01-31 23:59:59"
INVOICE_RENTAL_ID = 42
UPSERT_CUTOFF = "2024-03-01 00:00:00"
TOP_ITEMS_K = 5
BATCH_DAY = dt.date(2024, 12, 1)


def run_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """The folder for a job's written tables.

    With ``spark.piste.output.dir`` set it is the job's own folder there, so a
    rerun replaces what the last one wrote. Without it, or if ``fresh``, it is
    a new one below the shared checkpoint folder.
    """
    root = spark.conf.get("spark.piste.output.dir", None)
    if root and not fresh:
        return os.path.join(root, job)
    return os.path.join(checkpoint_dir(spark), "piste-runs", f"{job}-{uuid.uuid4().hex}")


# Acceptance, payments and the audit log


def quarantine_rental_lines(spark: SparkSession, folder: str) -> DataFrame:
    return acceptance.quarantine_rental_lines(load_tables(spark, folder), run_folder(spark, "quarantine"))


def rental_payments(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "payments")
    billing.rental_payments(load_tables(spark, folder), os.path.join(out, "payment"))
    return spark.read.parquet(os.path.join(out, "payment"))


def upsert_payments(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(run_folder(spark, "upsert"), "payment")
    return billing.upsert_payments(load_tables(spark, folder), UPSERT_CUTOFF, path)


def price_as_of_last_line(spark: SparkSession, folder: str) -> DataFrame:
    return billing.price_as_of_last_line(load_tables(spark, folder))


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return billing.price_drift(load_tables(spark, folder))


def rental_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.rental_events(load_tables(spark, folder))


def payment_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.payment_events(load_tables(spark, folder)).drop("equipment_id")


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(run_folder(spark, "log"), "log")
    events.event_log(load_tables(spark, folder), out)
    return spark.read.parquet(out)


# Stock


def stock_after_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_after_rentals(load_tables(spark, folder))


def returned_units(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.returned_units(load_tables(spark, folder))


def stock_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(run_folder(spark, "stock"), "stock")
    inventory.stock_on_hand(load_tables(spark, folder), out)
    return spark.read.parquet(out)


def stock_at_time(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_at_time(load_tables(spark, folder), STOCK_AS_OF)


def stock_underflow(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_underflow(load_tables(spark, folder))


# Reports


def best_rated_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_rated_store(load_tables(spark, folder))


def store_rating_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_rating_ranking(load_tables(spark, folder))


def most_rented_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_rented_category(load_tables(spark, folder))


def category_demand_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_demand_ranking(load_tables(spark, folder))


def rental_averages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rental_averages(load_tables(spark, folder))


def most_profitable_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_profitable_store(load_tables(spark, folder))


def store_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_profit_ranking(load_tables(spark, folder))


def season_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.season_revenue_change(load_tables(spark, folder))


def season_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.season_revenue_by_store(load_tables(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(load_tables(spark, folder))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_spend(load_tables(spark, folder))


def returning_renters(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returning_renters(load_tables(spark, folder))


def employee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employee_scorecard(load_tables(spark, folder))


def rating_not_booking_employee(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_not_booking_employee(load_tables(spark, folder))


def review_words(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_words(load_tables(spark, folder))


def category_revenue_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_revenue_by_season(load_tables(spark, folder))


# Invoices


def invoice_header(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.invoice_header(load_tables(spark, folder))


def invoice_details(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.invoice_details(load_tables(spark, folder))


def invoice_header_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.invoice_header_lookup(load_tables(spark, folder), INVOICE_RENTAL_ID)


def invoice_details_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.invoice_details_lookup(load_tables(spark, folder), INVOICE_RENTAL_ID)


def look_up_invoice(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "invoice-views")
    invoice_views.write_invoices(load_tables(spark, folder), out)
    invoice_views.name_views(spark, out)
    return invoice_views.look_up_invoice(spark, INVOICE_RENTAL_ID)


def export_monthly_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return export.export_monthly_invoices(load_tables(spark, folder), run_folder(spark, "invoices"))


# Demand


def daily_booked_units(spark: SparkSession, folder: str) -> DataFrame:
    return demand.daily_booked_units(load_tables(spark, folder))


def peak_demand_vs_stock(spark: SparkSession, folder: str) -> DataFrame:
    return demand.peak_demand_vs_stock(load_tables(spark, folder))


def overbooked_lines(spark: SparkSession, folder: str) -> DataFrame:
    return demand.overbooked_lines(load_tables(spark, folder))


def gear_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return demand.gear_utilization(load_tables(spark, folder))


def weekly_category_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.weekly_category_demand(load_tables(spark, folder))


def category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return demand.category_pairs(load_tables(spark, folder))


def top_items_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return demand.top_items_per_category(load_tables(spark, folder), TOP_ITEMS_K)


# Returns


def record_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.record_returns(load_tables(spark, folder), run_folder(spark, "returns"))


def late_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.late_returns(load_tables(spark, folder))


def repeated_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.repeated_returns(load_tables(spark, folder))


def open_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return returns.open_rentals(load_tables(spark, folder))


def unpaid_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return returns.unpaid_rentals(load_tables(spark, folder))


# Data quality


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(run_folder(spark, "keys"), "key_violations")
    quality.key_violations(load_tables(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def missing_required_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_required_values(load_tables(spark, folder))


def enum_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.enum_violations(load_tables(spark, folder))


def rating_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rating_range_violations(load_tables(spark, folder))


def type_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.type_domain_violations(load_tables(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_references(load_tables(spark, folder))


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_emails(load_tables(spark, folder))


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(run_folder(spark, "validate"), "violations")
    return quality.validate_tables(load_tables(spark, folder), out)


# Maintenance


def assign_store_managers(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(run_folder(spark, "managers"), "shop")
    maintenance.assign_store_managers(load_tables(spark, folder), out)
    return spark.read.parquet(out)


def current_gear_catalog(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(run_folder(spark, "catalog"), "gear")
    maintenance.current_gear_catalog(load_tables(spark, folder), out_path=out)
    return spark.read.parquet(out)


def gear_price_periods(spark: SparkSession, folder: str) -> DataFrame:
    return prices.gear_price_periods(load_tables(spark, folder), os.path.join(run_folder(spark, "prices"), "period"))


def renumber_gear(spark: SparkSession, folder: str) -> DataFrame:
    new_lines = batches.load_deliveries(spark, folder).rental_line
    counts = spark.read.parquet(os.path.join(folder, "stock_count.parquet"))
    return maintenance.renumber_gear(load_tables(spark, folder), new_lines, counts, run_folder(spark, "gear-ids"))


def gear_with_current_stock(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.gear_with_current_stock(load_tables(spark, folder))


def clean_return_log(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.clean_return_log(load_tables(spark, folder))


def delete_restrict_report(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.delete_restrict_report(load_tables(spark, folder))


def delete_rentals_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.delete_rentals_cascade(load_tables(spark, folder), run_folder(spark, "cascade"))


def merge_duplicate_renters(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.merge_duplicate_renters(load_tables(spark, folder), run_folder(spark, "merge"))


def staff_reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    return staff.staff_reporting_chain(load_tables(spark, folder))


# Approximate aggregates


def distinct_renters_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_renters_approx(load_tables(spark, folder))


def rental_duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.rental_duration_quantiles_approx(load_tables(spark, folder))


def payment_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.payment_amount_quantiles_approx(load_tables(spark, folder))


# Models


def weekly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.weekly_demand_forecast(load_tables(spark, folder))


def renter_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.renter_segments(load_tables(spark, folder))


def low_rating_risk(spark: SparkSession, folder: str) -> DataFrame:
    return models.low_rating_risk(load_tables(spark, folder))


# Whole runs


def load_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    return typed.load_typed_tables(spark, folder, run_folder(spark, "typed"))


def refresh_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh_all_tables(spark, folder, run_folder(spark, "refresh"))


def apply_rental_batch(spark: SparkSession, folder: str) -> DataFrame:
    new, counted = batches.load_deliveries(spark, folder), spark.read.parquet(os.path.join(folder, "stock_count.parquet"))
    return batches.apply_delivered_batch(load_tables(spark, folder), new, BATCH_DAY, counted, run_folder(spark, "batch"))


def apply_batches_in_sequence(spark: SparkSession, folder: str) -> DataFrame:
    new, counted = batches.load_deliveries(spark, folder), spark.read.parquet(os.path.join(folder, "stock_count.parquet"))
    return batches.apply_batches_in_sequence(load_tables(spark, folder), new, counted, run_folder(spark, "sequence"))


# Streams: each runs until its input is drained and returns the kept result.


def _drain(spark: SparkSession, folder: str, job, name: str):
    """Run a stream until its input is used up.

    With ``spark.piste.stream.dir`` set, its output and checkpoint stay there, and the next run goes on from them.
    """
    t = load_tables(spark, folder)
    kept = spark.conf.get("spark.piste.stream.dir", None)
    out = os.path.join(kept, name) if kept else run_folder(spark, name, fresh=True)
    streams.drain(job(t, folder, os.path.join(out, "data"), os.path.join(out, "checkpoint")))
    return t, os.path.join(out, "data")


def stream_payments(spark: SparkSession, folder: str) -> DataFrame:
    _, out = _drain(spark, folder, streams.stream_payments, "stream-payments")
    return streams.current_payments(spark, out)


def stream_season_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t, out = _drain(spark, folder, streams.stream_payments, "stream-seasons")
    return streams.current_season_revenue(t, out)


def stream_quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    _, out = _drain(spark, folder, streams.stream_quarantine_lines, "stream-quarantine")
    return streams.current_line_status(spark, out)


def stream_stock_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    t, out = _drain(spark, folder, streams.stream_stock_on_hand, "stream-stock")
    return streams.current_stock(t, out)


def stream_event_log(spark: SparkSession, folder: str) -> DataFrame:
    _, out = _drain(spark, folder, streams.stream_event_log, "stream-log")
    return streams.current_event_log(spark, out)


def stream_store_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t, out = _drain(spark, folder, streams.stream_store_ratings, "stream-ratings")
    return streams.current_store_ratings(t, out)
