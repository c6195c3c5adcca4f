"""Returns as recorded by staff: restocking, lateness, repeats and what is still out.

A recorded return restocks when its event type reads RETURN (ignoring case and
trailing blanks) and its rental is accepted; it puts back every accepted line
of the rental inserted at or before its time stamp. Units per return are
computed once per distinct (rental, time stamp), so identical copies of a
return row share the work but each still counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.functions import enum_key
from piste.operators.acceptance import ACCEPTED_SQL, accepted_lines, accepted_rentals, valid_returns
from piste.operators.inventory import stock_levels
from piste.schema import EVENT_TYPES
from piste.sources.tables import Tables

BAD_EVENT_TYPE = "bad_event_type"
NOT_A_RETURN = "not_a_return"
NO_RENTAL = "no_rental"
UNKNOWN_RENTAL = "unknown_rental"
RESTOCKED = "restocked"


def units_per_return(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Units put back by a return at each distinct (rental_id, time_stamp)."""
    moments = returns.select("rental_id", "time_stamp").distinct()
    return (
        moments.join(lines.select("rental_id", "quantity", "inserted_at"), "rental_id")
        .where(F.col("inserted_at") <= F.col("time_stamp"))
        .groupBy("rental_id", "time_stamp")
        .agg(F.sum("quantity").alias("units_back"))
    )


def append_new_rows(rows: DataFrame, path: str) -> None:
    """Append the rows that the table at ``path`` lacks, each as often as it is missing."""
    spark = rows.sparkSession
    try:
        known = spark.read.schema(rows.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = rows.limit(0)
    rows.exceptAll(known).write.mode("append").parquet(path)


def record_returns(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Every return_log row with its status and the units it puts back.

    With ``out_dir``, appends the rows the audit log keeps to ``log`` (rows it
    holds already are not appended again, so a rerun adds nothing), and
    writes ``stock`` (each item's stock with the returned units back on the
    shelves) and ``quarantine`` (bad event type or unknown booking).
    """
    rentals = accepted_rentals(t)
    lines = accepted_lines(t, rentals)
    key = enum_key(F.col("event_type"))
    known = rentals.select("rental_id", F.lit(True).alias("_ok"))
    flagged = t.return_log.join(known, "rental_id", "left").withColumn(
        "status",
        F.when(key.isNull() | ~key.isin(*EVENT_TYPES), F.lit(BAD_EVENT_TYPE))
        .when(key != F.lit("RETURN"), F.lit(NOT_A_RETURN))
        .when(F.col("rental_id").isNull(), F.lit(NO_RENTAL))
        .when(F.col("_ok").isNull(), F.lit(UNKNOWN_RENTAL))
        .otherwise(F.lit(RESTOCKED)),
    )
    restocked = flagged.where(F.col("status") == RESTOCKED)
    units = units_per_return(restocked, lines)
    result = flagged.join(units, ["rental_id", "time_stamp"], "left").select(
        "time_stamp",
        "rental_id",
        "event_type",
        "status",
        F.when(F.col("status") == RESTOCKED, F.coalesce("units_back", F.lit(0))).otherwise(F.lit(0)).alias("units_back"),
    )
    if out_dir is not None:
        keep = flagged.where((F.col("status") != BAD_EVENT_TYPE) & (F.col("rental_id").isNull() | F.col("_ok")))
        append_new_rows(keep.select("time_stamp", "rental_id", key.alias("event_type")), f"{out_dir}/log")
        stock_levels(t, rentals=rentals, lines=lines).write.mode("overwrite").parquet(f"{out_dir}/stock")
        flagged.where(F.col("status").isin(BAD_EVENT_TYPE, UNKNOWN_RENTAL)).select(
            "time_stamp", "rental_id", "event_type", "status"
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return result


RECORD_RETURNS_SQL = ACCEPTED_SQL + """
, f AS (
  SELECT time_stamp, rental_id, event_type,
    CASE WHEN event_type IS NULL OR upper(rtrim(event_type)) NOT IN ('RENTAL', 'RETURN', 'PAYMENT') THEN 'bad_event_type'
         WHEN upper(rtrim(event_type)) <> 'RETURN' THEN 'not_a_return'
         WHEN rental_id IS NULL THEN 'no_rental'
         WHEN rental_id NOT IN (SELECT rental_id FROM acc_rental) THEN 'unknown_rental'
         ELSE 'restocked' END AS status
  FROM return_log
)
SELECT f.time_stamp, f.rental_id, f.event_type, f.status,
       CASE WHEN f.status = 'restocked' THEN coalesce((SELECT sum(l.quantity) FROM acc_line l
            WHERE l.rental_id = f.rental_id AND l.inserted_at <= f.time_stamp), 0) ELSE 0 END AS units_back
FROM f
"""


def late_returns(t: Tables) -> DataFrame:
    """Rentals whose first valid return fell on a date after the booked return date."""
    rentals = accepted_rentals(t)
    first = valid_returns(t, rentals).groupBy("rental_id").agg(F.min("time_stamp").alias("returned_at"))
    late = F.datediff(F.to_date(F.col("returned_at")), F.col("return_date"))
    return (
        first.join(rentals.select("rental_id", "return_date"), "rental_id")
        .where(late >= 1)
        .select("rental_id", "return_date", "returned_at", late.cast("int").alias("days_late"))
    )


LATE_RETURNS_SQL = ACCEPTED_SQL + """
, f AS (SELECT rental_id, min(time_stamp) AS returned_at FROM acc_return GROUP BY 1)
SELECT r.rental_id, r.return_date, f.returned_at,
       CAST(CAST(f.returned_at AS DATE) - r.return_date AS INT) AS days_late
FROM f JOIN acc_rental r USING (rental_id)
WHERE CAST(f.returned_at AS DATE) > r.return_date
"""


def repeated_returns(t: Tables) -> DataFrame:
    """Rentals returned more than once and the units the repeats put back again."""
    rentals = accepted_rentals(t)
    returns = valid_returns(t, rentals)
    units = units_per_return(returns, accepted_lines(t, rentals))
    per_moment = returns.groupBy("rental_id", "time_stamp").agg(F.count(F.lit(1)).alias("n")).join(
        units, ["rental_id", "time_stamp"], "left"
    )
    u = F.coalesce(F.col("units_back"), F.lit(0))
    per_rental = per_moment.groupBy("rental_id").agg(
        F.sum("n").alias("returns"),
        F.min("time_stamp").alias("first_at"),
        F.max("time_stamp").alias("last_at"),
        F.sum(u * F.col("n")).alias("_all"),
        F.min(F.struct("time_stamp", u.alias("u"))).alias("_first"),
    )
    return per_rental.where(F.col("returns") >= 2).select(
        "rental_id", "returns", "first_at", "last_at", (F.col("_all") - F.col("_first.u")).alias("extra_units")
    )


REPEATED_RETURNS_SQL = ACCEPTED_SQL + """
, u AS (
  SELECT r.rental_id, r.time_stamp,
         coalesce((SELECT sum(l.quantity) FROM acc_line l
                   WHERE l.rental_id = r.rental_id AND l.inserted_at <= r.time_stamp), 0) AS units
  FROM acc_return r
)
SELECT rental_id, count(*) AS returns, min(time_stamp) AS first_at, max(time_stamp) AS last_at,
       sum(units) - arg_min(units, time_stamp) AS extra_units
FROM u GROUP BY rental_id HAVING count(*) >= 2
"""


def latest_return_time(t: Tables):
    """The latest recorded time stamp (a single value)."""
    return t.return_log.agg(F.max("time_stamp")).first()[0]


def open_rentals(t: Tables, as_of=None) -> DataFrame:
    """Bookings with gear out at ``as_of`` (default: the latest recorded return time)."""
    if as_of is None:
        as_of = latest_return_time(t)
    at = F.lit(None if as_of is None else str(as_of)).cast("timestamp_ntz")  # null if nothing was ever returned
    rentals = accepted_rentals(t)
    lines = accepted_lines(t, rentals).where(F.col("inserted_at") <= at)
    out = lines.groupBy("rental_id").agg(F.sum("quantity").alias("units_out"))
    back = valid_returns(t, rentals).where(F.col("time_stamp") <= at).select("rental_id")
    day = F.to_date(at)
    return (
        rentals.where(F.col("start_date") <= day)
        .join(out, "rental_id")
        .join(back, "rental_id", "left_anti")
        .select(
            "rental_id",
            "customer_id",
            "start_date",
            "return_date",
            "units_out",
            (F.col("return_date") < day).alias("overdue"),
        )
    )


def open_rentals_sql(as_of: str | None = None) -> str:
    at = f"TIMESTAMP '{as_of}'" if as_of else "(SELECT max(time_stamp) FROM return_log)"
    return ACCEPTED_SQL + f"""
, o AS (SELECT rental_id, sum(quantity) AS units_out FROM acc_line WHERE inserted_at <= {at} GROUP BY 1)
SELECT r.rental_id, r.customer_id, r.start_date, r.return_date, o.units_out,
       r.return_date < CAST({at} AS DATE) AS overdue
FROM acc_rental r JOIN o USING (rental_id)
WHERE r.start_date <= CAST({at} AS DATE)
  AND r.rental_id NOT IN (SELECT rental_id FROM acc_return WHERE time_stamp <= {at})
"""


def unpaid_rentals(t: Tables) -> DataFrame:
    """Accepted bookings without an accepted line, with their rejected line count."""
    rentals = accepted_rentals(t)
    paid = accepted_lines(t, rentals).select("rental_id")
    received = t.rental_line.groupBy("rental_id").agg(F.count(F.lit(1)).alias("rejected_lines"))
    return (
        rentals.join(paid, "rental_id", "left_anti")
        .join(received, "rental_id", "left")
        .select(
            "rental_id", "customer_id", "employee_id", "start_date",
            F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"),
        )
    )


UNPAID_RENTALS_SQL = ACCEPTED_SQL + """
SELECT r.rental_id, r.customer_id, r.employee_id, r.start_date,
       (SELECT count(*) FROM rental_line l WHERE l.rental_id = r.rental_id) AS rejected_lines
FROM acc_rental r WHERE r.rental_id NOT IN (SELECT rental_id FROM acc_line)
"""
