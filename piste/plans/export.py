"""Monthly invoice export: headers and lines written in one folder per month of booking start."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.operators.invoices import invoice_details, invoice_header
from piste.schema import MONEY_TOTAL
from piste.sources.tables import Tables


def export_monthly_invoices(t: Tables, out_folder: str) -> DataFrame:
    """Write ``headers/month=...`` and ``lines/month=...``; returns what each month holds.

    Folders are written with overwrite, so a rerun replaces them without
    duplicates. The summary is read back from the written folders.
    """
    month = F.trunc(F.col("start_date"), "month")
    headers = invoice_header(t).withColumn("month", month)
    details = invoice_details(t, keep=("start_date",)).withColumn("month", month).drop("start_date")
    headers_path = os.path.join(out_folder, "headers")
    lines_path = os.path.join(out_folder, "lines")
    for invoices, path in ((headers, headers_path), (details, lines_path)):
        # Few files for each month; a busy month is still split over several tasks.
        invoices.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)

    amount = F.regexp_replace("total_amount", "[^0-9.-]", "").cast(MONEY_TOTAL)
    written_headers = t.spark.read.parquet(headers_path).groupBy("month")
    written_headers = written_headers.agg(
        F.count(F.lit(1)).alias("invoices"), F.sum(amount).cast(MONEY_TOTAL).alias("total")
    )
    written_lines = t.spark.read.parquet(lines_path).groupBy("month").agg(F.count(F.lit(1)).alias("lines"))
    return (
        written_headers.join(written_lines, "month", "left")
        .select(
            F.col("month").cast("date").alias("month"),
            "invoices",
            F.coalesce("lines", F.lit(0)).alias("lines"),
            "total",
        )
    )


EXPORT_MONTHLY_INVOICES_SQL_TAIL = """
, n AS (SELECT rental_id, count(*) AS k FROM acc_line GROUP BY 1)
SELECT CAST(date_trunc('month', p.start_date) AS DATE) AS month, count(*) AS invoices,
       sum(n.k) AS lines, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total
FROM acc_payment p JOIN n USING (rental_id) GROUP BY 1
"""


def _sql() -> str:
    from piste.operators.acceptance import ACCEPTED_SQL

    return ACCEPTED_SQL + EXPORT_MONTHLY_INVOICES_SQL_TAIL


EXPORT_MONTHLY_INVOICES_SQL = _sql()
