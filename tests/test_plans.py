"""Whole runs: typed loading, the full refresh and the monthly export are complete and rerunnable."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, normalized
from piste import load_tables
from piste.operators import acceptance, billing, events, inventory, quality, reports
from piste.plans import export, invoice_views, refresh, typed
from piste.schema import SCHEMAS
from seed import seed_tables


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_typed_load_is_complete_and_rerunnable(spark, odd_dir, scratch_dir):
    summary = typed.load_typed_tables(spark, odd_dir, scratch_dir).collect()
    assert {r.table_name for r in summary} == set(SCHEMAS)
    assert all(r.rows_read == r.rows_written for r in summary)
    first = normalized(spark.read.parquet(os.path.join(scratch_dir, "gear")).collect())
    typed.load_typed_tables(spark, odd_dir, scratch_dir).collect()
    assert normalized(spark.read.parquet(os.path.join(scratch_dir, "gear")).collect()) == first
    raw = load_tables(spark, odd_dir).gear
    written = spark.read.parquet(os.path.join(scratch_dir, "gear"))
    fixed = written.join(raw.select("equipment_id", F.col("category").alias("raw")), "equipment_id")
    for r in fixed.collect():
        if r.raw is not None and r.raw.rstrip(" ").upper() in ("HELMET", "GOGGLES", "SKIS", "SKI BOOTS", "SNOWBOARD", "SNOWBOARD BOOTS"):
            assert r.category == r.raw.rstrip(" ").upper()
        else:
            assert r.category == r.raw


def test_refresh_writes_every_table_and_reruns_the_same(spark, odd_dir, scratch_dir):
    # A folder left by a run that stopped part way: a stale table that must be replaced.
    spark.range(3).write.parquet(os.path.join(scratch_dir, "payment"))
    counts = {r.table_name: r.rows for r in refresh.refresh_all_tables(spark, odd_dir, scratch_dir).collect()}
    t = load_tables(spark, odd_dir)
    status = acceptance.quarantine_rental_lines(t)
    assert counts["accepted_lines"] == status.where("status = 'accepted'").count()
    assert counts["quarantined_lines"] == status.where("status <> 'accepted'").count()
    assert counts["payment"] == billing.rental_payments(t).count()
    assert counts["stock"] == t.gear.count()
    assert counts["log"] == events.log_events(t).count()
    assert counts["violations"] == quality.validate_tables(t).agg(F.sum("violations")).first()[0]
    stock = spark.read.parquet(os.path.join(scratch_dir, "stock"))
    assert normalized(stock.collect()) == normalized(inventory.stock_on_hand(t).collect())
    again = {r.table_name: r.rows for r in refresh.refresh_all_tables(spark, odd_dir, scratch_dir).collect()}
    assert again == counts


def test_monthly_export_matches_and_reruns_without_duplicates(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    summary = export.export_monthly_invoices(t, scratch_dir)
    assert_same_rows(summary, odd_dir, export.EXPORT_MONTHLY_INVOICES_SQL)
    export.export_monthly_invoices(t, scratch_dir).collect()
    headers = spark.read.parquet(os.path.join(scratch_dir, "headers"))
    assert headers.count() == billing.rental_payments(t).count()
    assert headers.select("rental_id").distinct().count() == headers.count()


def test_merged_payments_rewrite_only_their_buckets(spark, scratch_dir):
    t, path = seed_tables(spark), f"{scratch_dir}/payment"
    billing.upsert_payments(t, "2099-01-01 00:00:00", path, bucket_bookings=10)
    files = lambda: {file: os.path.getmtime(file) for file in glob.glob(f"{path}/bucket=*/*.parquet")}
    before = files()
    assert {os.path.dirname(file)[-1] for file in before} == {"0", "1", "2", "3"}
    changed = spark.createDataFrame([(12, None, 1, True), (19, None, 2, True)], "rental_id long, payment_date timestamp_ntz, amount int, changed boolean")
    billing.merge_payments(path, changed.withColumn("amount", changed.amount.cast("decimal(10,2)")), bucket_bookings=10)
    kept = before.items() & files().items()
    assert {os.path.dirname(file)[-1] for file, _ in kept} == {"0", "2", "3"}
    rows = {r.rental_id: r.amount for r in spark.read.parquet(path).collect()}
    assert len(rows) == 30 and (rows[12], rows[19]) == (1, 2)


def test_season_revenue_reads_only_the_months_of_the_seasons(spark, scratch_dir):
    t = seed_tables(spark)
    paid = billing.paid_rentals(t).withColumn("month", F.trunc("start_date", "month"))
    other = paid.withColumns({"month": F.to_date(F.lit("2023-08-01")), "start_date": F.to_date(F.lit("2023-08-09"))})
    paid.union(other).write.partitionBy("month").parquet(f"{scratch_dir}/paid")
    report = reports.season_revenue_change(t, spark.read.parquet(f"{scratch_dir}/paid"))
    assert report.collect() == reports.season_revenue_change(t).collect()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def scanned_rows(df):
    """Rows that each scan of a finished query put out."""
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    leaves, counts = plan.collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        leaf = leaf.plan() if "QueryStage" in leaf.getClass().getSimpleName() else leaf
        scans = leaf.collectLeaves()
        counts += [scans.apply(n).metrics().apply("numOutputRows").value() for n in range(scans.size())]
    return counts


def test_an_invoice_is_looked_up_through_views_and_reads_few_rows(spark, data_root, scratch_dir):
    t = seed_tables(spark)
    invoice_views.write_invoices(t, f"{scratch_dir}/seed")
    invoice_views.name_views(spark, f"{scratch_dir}/seed")
    found = invoice_views.look_up_invoice(spark, 1).orderBy("equipment_id").collect()
    lines = [(11, 1, "100.00"), (22, 1, "90.00"), (31, 1, "200.00"), (43, 1, "140.00")]
    assert [(r.equipment_id, r.quantity, str(r.total_price)) for r in found] == lines
    assert {r.total_amount for r in found} == {"530.00€"}

    invoice_views.write_invoices(load_tables(spark, os.path.join(data_root, "sf0.01")), f"{scratch_dir}/many")
    invoice_views.name_views(spark, f"{scratch_dir}/many")
    invoice = invoice_views.look_up_invoice(spark, 42)
    assert len(invoice.collect()) > 0
    held = [spark.table(name).count() for name in ("invoice_header", "invoice_details")]
    read = [rows for rows in scanned_rows(invoice) if rows < min(held) / 3]
    assert len(read) >= 2, (scanned_rows(invoice), held)
