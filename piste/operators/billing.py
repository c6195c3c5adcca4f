"""Payments: one per booking with accepted lines.

A booking's amount is the sum of day price times quantity over its accepted
lines, times the booked days (``return_date - start_date``), stored as
``decimal(10,2)``. Billing uses booked dates only; returns change nothing.
The day count is factored out of the sum, so lines are aggregated per rental
before they are multiplied. The rental's columns travel with its lines, so the
rentals are read and joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piste.functions import billed_days, midnight
from piste.operators.acceptance import ACCEPTED_SQL, RENTAL_COLUMNS, accepted_lines, accepted_rentals
from piste.operators.ids import assign_ids
from piste.operators.maintenance import replace_by_key
from piste.schema import MONEY
from piste.session import checkpoint_dir
from piste.sources.ledger import Ledger
from piste.sources.tables import Tables, apply_defaults

BUCKET_BOOKINGS = 1_000_000


def _day_total() -> Column:
    return F.sum(F.col("price_per_day") * F.col("quantity")).alias("day_total")


def payments_from_lines(lines: DataFrame, rentals: DataFrame) -> DataFrame:
    """Paid rentals: the rental's columns, its billed days and amount, and the payment date."""
    return _payments(lines.groupBy("rental_id").agg(_day_total()).join(rentals, "rental_id"))


def _payments(day_totals: DataFrame) -> DataFrame:
    days = billed_days(F.col("start_date"), F.col("return_date"))
    return day_totals.select(
        "rental_id",
        "customer_id",
        "employee_id",
        "start_date",
        "return_date",
        days.alias("days"),
        (F.col("day_total") * days).cast(MONEY).alias("amount"),
        midnight(F.col("start_date")).alias("payment_date"),
    )


def paid_rentals(t: Tables, rentals: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """One row per payment, with the booking's customer, employee and dates."""
    rentals = accepted_rentals(t) if rentals is None else rentals
    if lines is not None:
        return payments_from_lines(lines, rentals)
    lines = accepted_lines(t, rentals, carry=RENTAL_COLUMNS[1:])
    return _payments(lines.groupBy(*RENTAL_COLUMNS).agg(_day_total()))


def rental_payments(t: Tables, out_path: str | None = None) -> DataFrame:
    """The payment table: ``rental_id, payment_date, amount``; optionally written."""
    payments = paid_rentals(t).select("rental_id", "payment_date", "amount")
    if out_path is not None:
        payments.write.mode("overwrite").parquet(out_path)
    return payments


RENTAL_PAYMENTS_SQL = ACCEPTED_SQL + """
SELECT rental_id, payment_date, amount FROM acc_payment
"""


def _bucket(bookings: int) -> Column:
    """The part of the payment table that holds a booking: neighbouring bookings, which tend to change together."""
    return F.floor(F.col("rental_id") / bookings).alias("bucket")


def write_payments(payments: DataFrame, path: str, bucket_bookings: int = BUCKET_BOOKINGS) -> None:
    """Write a payment table in buckets of neighbouring bookings, which ``merge_payments`` can replace one by one."""
    rows = payments.select("*", _bucket(bucket_bookings))
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def merge_payments(path: str, changed: DataFrame, bucket_bookings: int = BUCKET_BOOKINGS) -> None:
    """Replace or add the payments of the ``changed`` bookings, rewriting only the buckets that hold one."""
    spark = changed.sparkSession
    rows = changed.select("*", _bucket(bucket_bookings)).checkpoint()
    buckets = [row.bucket for row in rows.select("bucket").distinct().collect()]  # a few folder names
    held = spark.read.parquet(path).where(F.col("bucket").isin(buckets))
    merged = replace_by_key(held.withColumn("bucket", F.col("bucket").cast("bigint")), rows, ["rental_id"])
    writer = merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket").parquet(path)


def upsert_payments(t: Tables, cutoff: str, path: str, bucket_bookings: int = BUCKET_BOOKINGS) -> DataFrame:
    """Merge lines that arrived at or after ``cutoff`` into the payment table at ``path``, built from the lines before it.

    Only bookings named by a late line are looked at again. Those with a new accepted line are repriced from all their
    lines and replace their row or add one, and ``changed`` marks them; other rows are kept as they were.
    """
    checkpoint_dir(t.spark)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    before = rental_payments(t.replace(rental_line=t.rental_line.where(F.col("inserted_at") < cut)))
    write_payments(before.withColumn("changed", F.lit(False)), path, bucket_bookings)
    late = t.rental_line.where(F.col("inserted_at") >= cut).select("rental_id").distinct()
    named = t.replace(**{name: getattr(t, name).join(late, "rental_id", "left_semi") for name in ("rental", "rental_line")})
    lines = accepted_lines(named, carry=RENTAL_COLUMNS[1:])
    repriced = lines.groupBy(*RENTAL_COLUMNS).agg(_day_total(), F.max("inserted_at").alias("last")).where(F.col("last") >= cut)
    changed = _payments(repriced).select("rental_id", "payment_date", "amount", F.lit(True).alias("changed"))
    merge_payments(path, changed, bucket_bookings)
    return t.spark.read.parquet(path).select("rental_id", "payment_date", "amount", "changed")


def upsert_payments_sql(cutoff: str) -> str:
    return ACCEPTED_SQL + f"""
SELECT p.rental_id, p.payment_date, p.amount,
       EXISTS (SELECT 1 FROM acc_line l WHERE l.rental_id = p.rental_id
               AND l.inserted_at >= TIMESTAMP '{cutoff}') AS changed
FROM acc_payment p
"""


def append_payments(entered: DataFrame, books: Ledger, run: str) -> DataFrame:
    """Append payments entered as ``rental_id, amount`` to a ledger's payments, and an event for each to its log.

    They are dated at the current time, all at the same, and take ids above the highest of earlier runs. Payments and
    events appear together, and doing a run again replaces both. Returns the payment table afterwards; ``appended``
    marks the run's rows.
    """
    payments = books.read("payment", books.runs(before=run))
    last = payments.agg(F.coalesce(F.max("payment_id"), F.lit(0))).first()[0]
    rows = apply_defaults(entered.select("rental_id", "amount"), "payment").drop("payment_id")
    dated = assign_ids(rows, [F.col("rental_id")], "payment_id", after=last)  # which also fixes the time
    events = dated.select(F.col("payment_date").alias("time_stamp"), "rental_id", F.lit("PAYMENT").alias("event_type"))
    books.write(run, {"payment": dated, "log": events})
    return books.read("payment").select(
        "payment_id", "rental_id", "payment_date", "amount", (F.col("run") == run).alias("appended")
    )


def price_intervals(t: Tables) -> DataFrame:
    """Each item's price history as intervals ``[valid_from, valid_to)``.

    Several changes at one instant keep the highest price. The last interval is
    open (``valid_to`` NULL). The history is per item and small next to the
    activity tables; the window runs per item over its own changes.
    """
    changes = (
        t.gear_price_change.where(F.col("price_per_day").isNotNull())
        .groupBy("equipment_id", "changed_at")
        .agg(F.max("price_per_day").alias("price_per_day"))
    )
    per_item = Window.partitionBy("equipment_id").orderBy("changed_at")
    return changes.select(
        "equipment_id",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(per_item).alias("valid_to"),
        "price_per_day",
    )


def price_at(lines: DataFrame, intervals: DataFrame, at_col: str) -> DataFrame:
    """As-of join: each line takes the price of its item in force at ``at_col``.

    Closed intervals are cut into calendar months and joined on
    (item, month) before the range test, so a busy item is spread over many
    join keys and each line meets only the few intervals of its own month.
    Each item has one open (latest) interval, joined on the item alone.
    Lines before an item's first change get ``price_from_history`` NULL.
    """
    at = F.col(at_col)
    closed = intervals.where(F.col("valid_to").isNotNull()).withColumn(
        "_month",
        F.explode(
            F.sequence(
                F.date_trunc("month", F.col("valid_from")).cast("date"),
                F.date_trunc("month", F.col("valid_to")).cast("date"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ),
    )
    latest = intervals.where(F.col("valid_to").isNull()).select(
        "equipment_id", F.col("valid_from").alias("_open_from"), F.col("price_per_day").alias("_open_price")
    )
    keyed = lines.withColumn("_month", F.date_trunc("month", at).cast("date"))
    cond = (
        (keyed["equipment_id"] == closed["equipment_id"])
        & (keyed["_month"] == closed["_month"])
        & (closed["valid_from"] <= keyed[at_col])
        & (keyed[at_col] < closed["valid_to"])
    )
    matched = keyed.join(closed, cond, "left").select(
        *[keyed[c] for c in lines.columns], closed["price_per_day"].alias("_closed_price")
    )
    return matched.join(latest, "equipment_id", "left").select(
        *lines.columns,
        F.coalesce(
            F.col("_closed_price"), F.when(F.col("_open_from") <= at, F.col("_open_price"))
        ).alias("price_from_history"),
    )


def _repriced(t: Tables) -> DataFrame:
    """Per paid booking: when its last line arrived, and its amount at the prices of then and of now."""
    arrived = F.max("inserted_at").over(Window.partitionBy("rental_id"))  # a booking has one line for each item
    lines = accepted_lines(t, carry=("start_date", "return_date")).withColumn("last_line_at", arrived)
    priced = price_at(lines, price_intervals(t), "last_line_at")
    then = F.coalesce(F.col("price_from_history"), F.col("price_per_day"))
    days = billed_days(F.col("start_date"), F.col("return_date"))
    day_totals = priced.groupBy("rental_id", "last_line_at", "start_date", "return_date").agg(
        F.sum(then * F.col("quantity")).alias("then"), _day_total()
    )
    return day_totals.select(
        "rental_id",
        "last_line_at",
        (F.col("then") * days).cast(MONEY).alias("amount_at_last_line"),
        (F.col("day_total") * days).cast(MONEY).alias("amount_at_current_prices"),
    )


def price_as_of_last_line(t: Tables) -> DataFrame:
    """Reprice every paid booking with the prices in force when its last line arrived."""
    return _repriced(t).select("rental_id", "last_line_at", F.col("amount_at_last_line").alias("amount"))


PRICE_AS_OF_LAST_LINE_SQL = ACCEPTED_SQL + """
, last_line AS (
  SELECT rental_id, max(inserted_at) AS last_line_at FROM acc_line GROUP BY rental_id
),
change AS (
  SELECT equipment_id, changed_at, max(price_per_day) AS price_per_day
  FROM gear_price_change WHERE price_per_day IS NOT NULL GROUP BY 1, 2
),
priced AS (
  SELECT l.rental_id, l.quantity, ll.last_line_at,
         coalesce((SELECT c.price_per_day FROM change c
                   WHERE c.equipment_id = l.equipment_id AND c.changed_at <= ll.last_line_at
                   ORDER BY c.changed_at DESC LIMIT 1), l.price_per_day) AS price
  FROM acc_line l JOIN last_line ll USING (rental_id)
)
SELECT p.rental_id, max(p.last_line_at) AS last_line_at,
       CAST(sum(p.price * p.quantity) * max(r.return_date - r.start_date) AS DECIMAL(10,2)) AS amount
FROM priced p JOIN acc_rental r USING (rental_id)
GROUP BY p.rental_id
"""


def price_drift(t: Tables) -> DataFrame:
    """Bookings whose payment at current prices differs from the one at their last line's prices.

    Payments are computed at current item prices, while a booking was priced
    when its last line arrived; this lists where the two disagree, with both
    amounts and the difference (current less historical).
    """
    return (
        _repriced(t)
        .where(F.col("amount_at_last_line") != F.col("amount_at_current_prices"))
        .select(
            "rental_id",
            "last_line_at",
            "amount_at_last_line",
            "amount_at_current_prices",
            (F.col("amount_at_current_prices") - F.col("amount_at_last_line")).cast("decimal(11,2)").alias("difference"),
        )
    )


PRICE_DRIFT_SQL = f"""
WITH h AS ({PRICE_AS_OF_LAST_LINE_SQL}),
c AS ({RENTAL_PAYMENTS_SQL})
SELECT h.rental_id, h.last_line_at, h.amount AS amount_at_last_line, c.amount AS amount_at_current_prices,
       CAST(c.amount - h.amount AS DECIMAL(11,2)) AS difference
FROM h JOIN c USING (rental_id)
WHERE h.amount <> c.amount
"""
