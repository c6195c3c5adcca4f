"""Which rows the business accepts.

Every derived table starts from the same three decisions:

* an accepted rental is a distinct rental row whose customer is in ``renter``
  and whose booking employee is in ``staff``;
* an accepted line has a quantity, an accepted rental and an item of ``gear``
  with a day price, and is the earliest arrival of its (rental, item) key,
  ties going to the smaller quantity;
* a valid return is a ``return_log`` row whose event type reads RETURN,
  ignoring case and trailing blanks, for an accepted rental.

Plan shape: the rental side is reduced to one row per ``rental_id``, so it is
hash-partitioned on that key; the lines are shuffled once on ``rental_id`` and
every later step keyed by the rental (line de-duplication, payment totals,
joins back to the rental) reuses that partitioning. ``staff`` and ``gear`` are
dimension tables and are broadcast when their size allows; ``renter`` grows
with the business, so its semi-join is left to the planner, and adaptive
execution splits the partitions of very active customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.functions import enum_key
from piste.operators.copies import deal_by_booking, expand_copies
from piste.schema import EVENT_TYPES, RATING_RANGE
from piste.sources.tables import Tables

RENTAL_COLUMNS = ("rental_id", "customer_id", "start_date", "return_date", "employee_id")
LINE_COLUMNS = ("rental_id", "equipment_id", "quantity", "inserted_at")

# Line statuses, in the order they are tested.
NULL_QUANTITY = "null_quantity"
UNKNOWN_RENTAL = "unknown_rental"
UNKNOWN_ITEM = "unknown_item"
DUPLICATE_KEY = "duplicate_key"
ACCEPTED = "accepted"


def accepted_rentals(t: Tables) -> DataFrame:
    """One row per accepted rental, with the rental's five columns."""
    return (
        t.rental.join(t.staff.select("employee_id"), "employee_id", "left_semi")
        .join(t.renter.select("customer_id"), "customer_id", "left_semi")
        .dropDuplicates(["rental_id"])
        .select(*RENTAL_COLUMNS)
    )


def priced_gear(t: Tables) -> DataFrame:
    """Items that can be billed: those with a day price."""
    return t.gear.where(F.col("price_per_day").isNotNull()).select("equipment_id", "price_per_day")


def accepted_lines(t: Tables, rentals: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per accepted line: the line's four columns, the item's day price and the rental's columns in ``carry``.

    Carrying what a job needs of the rental saves it a second join to the rentals.
    """
    rentals = accepted_rentals(t) if rentals is None else rentals
    first = F.min(F.struct("inserted_at", "quantity")).alias("first")
    return (
        deal_by_booking(t.rental_line.where(F.col("quantity").isNotNull()))
        .join(rentals.select("rental_id", *carry), "rental_id")  # rentals have one row each
        .groupBy("rental_id", "equipment_id", *carry)
        .agg(first)
        .join(priced_gear(t), "equipment_id")  # last, so that a busy item's lines are grouped by booking
        .select(
            "rental_id",
            "equipment_id",
            F.col("first.quantity").alias("quantity"),
            F.col("first.inserted_at").alias("inserted_at"),
            "price_per_day",
            *carry,
        )
    )


def line_status(t: Tables, lines: DataFrame | None = None, rentals: DataFrame | None = None) -> DataFrame:
    """Every input line with the first rule it breaks, or ``accepted``.

    One output row per input row, identical copies included; of identical
    copies at most one is accepted. Copies are counted first (a map-side
    aggregation), each key's winner is chosen among its distinct rows, and
    the counts are expanded back, so a key sent many times costs no sort of
    all its copies in one task.
    """
    lines = t.rental_line if lines is None else lines
    rentals = accepted_rentals(t) if rentals is None else rentals
    known_rental = rentals.select("rental_id", F.lit(True).alias("_rental_ok"))
    known_item = priced_gear(t).select("equipment_id", F.lit(True).alias("_item_ok"))
    counted = (
        lines.groupBy(*LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(known_rental, "rental_id", "left")
        .join(known_item, "equipment_id", "left")
        .withColumn(
            "_rule",
            F.when(F.col("quantity").isNull(), F.lit(NULL_QUANTITY))
            .when(F.col("_rental_ok").isNull(), F.lit(UNKNOWN_RENTAL))
            .when(F.col("_item_ok").isNull(), F.lit(UNKNOWN_ITEM)),
        )
        .select(*LINE_COLUMNS, "_rule", "_n")
    )
    # Only rows that pass the first three rules compete for their key.
    winners = (
        counted.where(F.col("_rule").isNull())
        .groupBy("rental_id", "equipment_id")
        .agg(F.min(F.struct("inserted_at", "quantity")).alias("_w"))
    )
    decided = counted.join(winners, ["rental_id", "equipment_id"], "left")
    wins = (
        F.col("_rule").isNull()
        & F.col("inserted_at").eqNullSafe(F.col("_w.inserted_at"))
        & F.col("quantity").eqNullSafe(F.col("_w.quantity"))
    )
    n = F.col("_n")

    def part(status, copies):
        return F.struct(status.alias("status"), copies.alias("copies"))

    parts = (
        F.when(F.col("_rule").isNotNull(), F.array(part(F.col("_rule"), n)))
        .when(wins, F.array(part(F.lit(ACCEPTED), F.lit(1).cast("bigint")), part(F.lit(DUPLICATE_KEY), n - 1)))
        .otherwise(F.array(part(F.lit(DUPLICATE_KEY), n)))
    )
    per_status = decided.select(*LINE_COLUMNS, F.explode(parts).alias("_p")).select(
        *LINE_COLUMNS, "_p.status", F.col("_p.copies").alias("copies")
    )
    return expand_copies(per_status, "copies")


def valid_returns(t: Tables, rentals: DataFrame | None = None) -> DataFrame:
    """Recorded returns that restock: event type RETURN and an accepted rental."""
    rentals = accepted_rentals(t) if rentals is None else rentals
    return (
        t.return_log.where(enum_key(F.col("event_type")) == F.lit("RETURN"))
        .join(rentals.select("rental_id"), "rental_id", "left_semi")
        .select("time_stamp", "rental_id")
    )


def recorded_events(t: Tables, rentals: DataFrame | None = None) -> DataFrame:
    """Recorded events that belong in the audit log, in declared spelling.

    Kept: a known event type (ignoring case and trailing blanks) and a rental
    that is NULL or accepted. Copies are kept.
    """
    rentals = accepted_rentals(t) if rentals is None else rentals
    key = enum_key(F.col("event_type"))
    known = rentals.select("rental_id", F.lit(True).alias("_ok"))
    return (
        t.return_log.where(key.isin(*EVENT_TYPES))
        .select("time_stamp", "rental_id", key.alias("event_type"))
        .join(known, "rental_id", "left")
        .where(F.col("rental_id").isNull() | F.col("_ok"))
        .select("time_stamp", "rental_id", "event_type")
    )


def valid_ratings(t: Tables) -> DataFrame:
    """Distinct rating rows with a score in range (or none) for a known rental and employee."""
    lo, hi = RATING_RANGE
    score = F.col("rating")
    return (
        t.rating.where(score.isNull() | score.between(lo, hi))
        .join(t.staff.select("employee_id"), "employee_id", "left_semi")
        .join(t.rental.select("rental_id"), "rental_id", "left_semi")
        .select("rental_id", "employee_id", "rating", "review")
        .distinct()
    )


# The same three decisions in SQL, as a CTE prefix for the queries' SQL tests.
ACCEPTED_SQL = """
WITH acc_rental AS (
  SELECT DISTINCT r.rental_id, r.customer_id, r.start_date, r.return_date, r.employee_id
  FROM rental r
  WHERE r.customer_id IN (SELECT customer_id FROM renter)
    AND r.employee_id IN (SELECT employee_id FROM staff)
),
acc_line AS (
  SELECT rental_id, equipment_id, quantity, inserted_at, price_per_day FROM (
    SELECT l.rental_id, l.equipment_id, l.quantity, l.inserted_at, g.price_per_day,
           row_number() OVER (PARTITION BY l.rental_id, l.equipment_id
                              ORDER BY l.inserted_at, l.quantity) AS rn
    FROM rental_line l
    JOIN gear g ON g.equipment_id = l.equipment_id AND g.price_per_day IS NOT NULL
    WHERE l.quantity IS NOT NULL
      AND l.rental_id IN (SELECT rental_id FROM acc_rental)
  ) WHERE rn = 1
),
acc_payment AS (
  SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date, r.return_date,
         CAST(r.return_date - r.start_date AS BIGINT) AS days,
         CAST(s.day_total * (r.return_date - r.start_date) AS DECIMAL(10,2)) AS amount,
         CAST(r.start_date AS TIMESTAMP) AS payment_date
  FROM (SELECT rental_id, sum(price_per_day * quantity) AS day_total
        FROM acc_line GROUP BY rental_id) s
  JOIN acc_rental r USING (rental_id)
),
acc_return AS (
  SELECT time_stamp, rental_id FROM return_log
  WHERE upper(rtrim(event_type)) = 'RETURN'
    AND rental_id IN (SELECT rental_id FROM acc_rental)
),
valid_rating AS (
  SELECT DISTINCT rental_id, employee_id, rating, review FROM rating
  WHERE (rating IS NULL OR rating BETWEEN 0 AND 5)
    AND rental_id IN (SELECT rental_id FROM rental)
    AND employee_id IN (SELECT employee_id FROM staff)
)
"""

QUARANTINE_RENTAL_LINES_SQL = ACCEPTED_SQL + """
, flagged AS (
  SELECT l.rental_id, l.equipment_id, l.quantity, l.inserted_at,
    CASE WHEN l.quantity IS NULL THEN 'null_quantity'
         WHEN l.rental_id NOT IN (SELECT rental_id FROM acc_rental) THEN 'unknown_rental'
         WHEN l.equipment_id NOT IN (SELECT equipment_id FROM gear WHERE price_per_day IS NOT NULL)
           THEN 'unknown_item'
    END AS rule
  FROM rental_line l
)
SELECT rental_id, equipment_id, quantity, inserted_at,
  CASE WHEN rule IS NOT NULL THEN rule
       WHEN row_number() OVER (PARTITION BY rental_id, equipment_id, rule
                               ORDER BY inserted_at, quantity) = 1 THEN 'accepted'
       ELSE 'duplicate_key' END AS status
FROM flagged
"""


def quarantine_rental_lines(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Every input line with its status; optionally writes the two tables.

    With ``out_dir`` the lines are written once, split by outcome into
    ``<out_dir>/lines/outcome=accepted`` (the accepted lines table) and
    ``<out_dir>/lines/outcome=quarantined`` (rejected lines with their
    reason), and the result is read back from them. A rerun replaces both.
    """
    status = line_status(t)
    if out_dir is None:
        return status
    outcome = F.when(F.col("status") == ACCEPTED, F.lit("accepted")).otherwise(F.lit("quarantined"))
    status.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/lines")
    return t.spark.read.parquet(f"{out_dir}/lines").select(*LINE_COLUMNS, "status")
