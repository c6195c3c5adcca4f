"""The command-line runner lists every job entry point and takes up streams where they stopped."""

import inspect
import os

from pyspark.sql import functions as F

from piste import load_tables, runs
from piste.__main__ import job_names, main
from piste.operators import billing


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert "stock_on_hand" in listed and "run_folder" not in listed
    for name in listed:
        params = list(inspect.signature(getattr(runs, name)).parameters)
        assert params == ["spark", "folder"]


def test_a_stream_goes_on_where_it_stopped(spark, data_root, scratch_dir):
    tables = load_tables(spark, os.path.join(data_root, "odd"))
    live, kept, out = (os.path.join(scratch_dir, name) for name in ("live", "kept", "out"))
    for name, table in tables.items():
        if name != "rental_line":
            table.write.parquet(os.path.join(live, f"{name}.parquet"))
    early = F.col("inserted_at") < F.lit("2023-12-01").cast("timestamp_ntz")
    lines = os.path.join(live, "rental_line.parquet")
    try:
        for part in (early, ~F.coalesce(early, F.lit(False))):
            tables.rental_line.where(part).write.mode("append").parquet(lines)
            assert main(["stream_payments", live, "--stream-dir", kept, "--out", out]) == 0
    finally:
        spark.conf.unset("spark.piste.stream.dir")
    assert len(os.listdir(os.path.join(kept, "stream-payments", "checkpoint", "commits"))) > 2
    paid = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert paid == sorted(tuple(r) for r in billing.rental_payments(tables).collect())


def test_a_rerun_replaces_the_written_tables(spark, data_root, scratch_dir):
    folder, kept = os.path.join(data_root, "odd"), os.path.join(scratch_dir, "kept")
    spark.conf.set("spark.piste.output.dir", kept)
    try:
        for job in (runs.export_monthly_invoices, runs.upsert_payments, runs.apply_rental_batch, runs.record_returns):
            assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, job(spark, folder).collect()))
    finally:
        spark.conf.unset("spark.piste.output.dir")
    assert sorted(os.listdir(kept)) == ["batch", "invoices", "returns", "upsert"]
    payments = spark.read.parquet(os.path.join(kept, "upsert", "payment"))
    assert payments.count() == payments.select("rental_id").distinct().count()
