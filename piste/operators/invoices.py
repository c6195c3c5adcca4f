"""Invoices: a header per payment and a line per accepted booking line.

The header shows the customer's name and contacts, the booked dates and the
total as text with the euro sign. Lines are priced at current prices, so for
each booking they sum to its payment. The lookups are the same queries with a
filter on ``rental_id``, which Catalyst pushes through the joins to the
Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.functions import billed_days, money_label, normalized_enum
from piste.operators.acceptance import ACCEPTED_SQL, accepted_lines
from piste.operators.billing import paid_rentals
from piste.schema import BRANDS, CATEGORIES, MONEY_TOTAL
from piste.sources.tables import Tables


def _only(t: Tables, rental_id: int | None) -> Tables:
    if rental_id is None:
        return t
    r = F.lit(rental_id).cast("bigint")
    rental = t.rental.where(F.col("rental_id") == r)
    # One booking names one customer. Broadcasting that lets the customer table be filtered
    # where it is scanned, before anything is de-duplicated or shuffled.
    customer = F.broadcast(rental.groupBy("rental_id").agg(F.min("customer_id").alias("customer_id")))
    return t.replace(
        rental=rental,
        rental_line=t.rental_line.where(F.col("rental_id") == r),
        renter=t.renter.join(customer.select("customer_id"), "customer_id", "left_semi"),
    )


def invoice_header(t: Tables, rental_id: int | None = None) -> DataFrame:
    t = _only(t, rental_id)
    payments = paid_rentals(t)
    renters = t.renter.dropDuplicates(["customer_id"]).select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("phone_number").alias("customer_phone"),
    )
    return payments.join(renters, "customer_id").select(
        "rental_id",
        "customer_name",
        "customer_email",
        "customer_phone",
        "start_date",
        "return_date",
        money_label(F.col("amount")).alias("total_amount"),
    )


def invoice_details(t: Tables, rental_id: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Invoice lines of all bookings or of one; ``keep`` (start_date, return_date) adds columns of the booking."""
    t = _only(t, rental_id)
    items = t.gear.select(
        "equipment_id",
        normalized_enum(F.col("category"), CATEGORIES).alias("category"),
        normalized_enum(F.col("brand"), BRANDS).alias("brand"),
        "size",
    )
    days = billed_days(F.col("start_date"), F.col("return_date"))
    return (
        accepted_lines(t, carry=("start_date", "return_date"))
        .join(items, "equipment_id")
        .select(
            "rental_id",
            "equipment_id",
            "category",
            "brand",
            "size",
            "quantity",
            "price_per_day",
            (F.col("quantity") * F.col("price_per_day") * days).cast(MONEY_TOTAL).alias("total_price"),
            *keep,
        )
    )


def invoice_header_lookup(t: Tables, rental_id: int) -> DataFrame:
    """The invoice header of one booking: at most one row."""
    return invoice_header(t, rental_id)


def invoice_details_lookup(t: Tables, rental_id: int) -> DataFrame:
    """The invoice lines of one booking."""
    return invoice_details(t, rental_id)


INVOICE_HEADER_SQL = ACCEPTED_SQL + """
, cust AS (SELECT DISTINCT customer_id, first_name, last_name, email, phone_number FROM renter)
SELECT p.rental_id, c.first_name || ' ' || c.last_name AS customer_name, c.email AS customer_email,
       c.phone_number AS customer_phone, p.start_date, p.return_date,
       CAST(p.amount AS VARCHAR) || '€' AS total_amount
FROM acc_payment p JOIN cust c USING (customer_id)
"""

_ENUM_FIX = """CASE WHEN upper(rtrim({c})) IN ({vals}) THEN upper(rtrim({c})) ELSE {c} END"""

INVOICE_DETAILS_SQL = ACCEPTED_SQL + f"""
SELECT l.rental_id, l.equipment_id,
       {_ENUM_FIX.format(c='g.category', vals=", ".join(f"'{v}'" for v in CATEGORIES))} AS category,
       {_ENUM_FIX.format(c='g.brand', vals=", ".join(f"'{v}'" for v in BRANDS))} AS brand,
       g.size, l.quantity, g.price_per_day,
       CAST(l.quantity * g.price_per_day * (r.return_date - r.start_date) AS DECIMAL(20,2)) AS total_price
FROM acc_line l JOIN acc_rental r USING (rental_id) JOIN gear g USING (equipment_id)
"""


def invoice_header_lookup_sql(rental_id: int) -> str:
    return f"SELECT * FROM ({INVOICE_HEADER_SQL}) WHERE rental_id = {int(rental_id)}"


def invoice_details_lookup_sql(rental_id: int) -> str:
    return f"SELECT * FROM ({INVOICE_DETAILS_SQL}) WHERE rental_id = {int(rental_id)}"
