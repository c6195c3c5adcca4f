"""Invoices kept for lookups: two tables sorted by booking, named as views and queried in SQL with a parameter.

A lookup names one booking. The rows of a booking lie together, so the value ranges and Bloom filters in the Parquet
files leave one row group to look into, and in it one page to read, however many invoices there are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from piste.operators.invoices import INVOICE_DETAILS_SQL, INVOICE_HEADER_SQL, invoice_details, invoice_header
from piste.sources.tables import Tables

PAGE_ROWS = 1_000

INVOICE_SQL = """
SELECT h.rental_id, h.customer_name, h.start_date, h.return_date, h.total_amount,
       d.equipment_id, d.category, d.brand, d.quantity, d.price_per_day, d.total_price
FROM {header} h JOIN {details} d ON d.rental_id = h.rental_id
WHERE h.rental_id = {rental_id}
"""


def write_invoices(t: Tables, folder: str) -> None:
    """Write all invoice headers and lines, sorted by booking."""
    for name, rows in (("invoice_header", invoice_header(t)), ("invoice_details", invoice_details(t))):
        ordered = rows.repartitionByRange("rental_id").sortWithinPartitions("rental_id")
        writer = ordered.write.mode("overwrite").option("parquet.bloom.filter.enabled#rental_id", "true")
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(os.path.join(folder, name))


def name_views(spark: SparkSession, folder: str) -> None:
    """Name the written tables as the views ``invoice_header`` and ``invoice_details``."""
    for name in ("invoice_header", "invoice_details"):
        spark.read.parquet(os.path.join(folder, name)).createOrReplaceTempView(name)


def look_up_invoice(spark: SparkSession, rental_id: int) -> DataFrame:
    """The invoice of one booking from the views: a row for each line, with the header's columns."""
    query = INVOICE_SQL.format(header="invoice_header", details="invoice_details", rental_id=":rental_id")
    return spark.sql(query, args={"rental_id": rental_id})


def look_up_invoice_sql(rental_id: int) -> str:
    """The same from the raw tables."""
    return INVOICE_SQL.format(header=f"({INVOICE_HEADER_SQL})", details=f"({INVOICE_DETAILS_SQL})", rental_id=int(rental_id))
