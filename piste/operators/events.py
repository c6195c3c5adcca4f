"""The audit log: RENTAL and PAYMENT events derived from bookings, plus recorded events.

Each accepted rental logs one RENTAL event at midnight of its start date.
Each accepted line reprices its booking and logs the new payment, so there is
one PAYMENT event per accepted line, not per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.functions import midnight
from piste.operators.acceptance import ACCEPTED_SQL, accepted_lines, accepted_rentals, recorded_events
from piste.operators.ids import assign_ids
from piste.sources.tables import Tables

EVENT_ORDER = {"RENTAL": 0, "PAYMENT": 1, "RETURN": 2}


def rental_events(t: Tables, rentals: DataFrame | None = None) -> DataFrame:
    rentals = accepted_rentals(t) if rentals is None else rentals
    return rentals.select("rental_id", midnight(F.col("start_date")).alias("time_stamp"), F.lit("RENTAL").alias("event_type"))


RENTAL_EVENTS_SQL = ACCEPTED_SQL + """
SELECT rental_id, CAST(start_date AS TIMESTAMP) AS time_stamp, 'RENTAL' AS event_type FROM acc_rental
"""


def payment_events(t: Tables, rentals: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """One PAYMENT event per accepted line, with the line's item kept for ordering."""
    rentals = accepted_rentals(t) if rentals is None else rentals
    if lines is None:
        dated = accepted_lines(t, rentals, carry=("start_date",))
    else:
        dated = lines.select("rental_id", "equipment_id").join(rentals.select("rental_id", "start_date"), "rental_id")
    return dated.select(
        "rental_id", midnight(F.col("start_date")).alias("time_stamp"), F.lit("PAYMENT").alias("event_type"), "equipment_id"
    )


PAYMENT_EVENTS_SQL = ACCEPTED_SQL + """
SELECT l.rental_id, CAST(r.start_date AS TIMESTAMP) AS time_stamp, 'PAYMENT' AS event_type
FROM acc_line l JOIN acc_rental r USING (rental_id)
"""


def log_events(t: Tables, rentals: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """All audit events without ids: ``time_stamp, rental_id, event_type, equipment_id``."""
    rentals = accepted_rentals(t) if rentals is None else rentals
    derived = rental_events(t, rentals).withColumn("equipment_id", F.lit(None).cast("bigint"))
    recorded = recorded_events(t, rentals).withColumn("equipment_id", F.lit(None).cast("bigint"))
    return derived.unionByName(payment_events(t, rentals, lines)).unionByName(recorded)


def _type_rank(col):
    expr = F
    for name, rank in EVENT_ORDER.items():
        expr = expr.when(col == name, F.lit(rank))
    return expr


def event_log(
    t: Tables,
    out_path: str | None = None,
    rentals: DataFrame | None = None,
    lines: DataFrame | None = None,
    after: int = 0,
) -> DataFrame:
    """The audit log with ids ``after + 1, after + 2, ...`` in event order; optionally written.

    Order: time stamp, then RENTAL, PAYMENT, RETURN, then rental (NULL first),
    then the item of a derived PAYMENT event.
    """
    log = number_events(log_events(t, rentals, lines), after)
    if out_path is not None:
        log.write.mode("overwrite").parquet(out_path)
    return log


def number_events(events: DataFrame, after: int = 0) -> DataFrame:
    """Give events log ids ``after + 1, ...`` in event order."""
    order = [
        F.col("time_stamp").asc(),
        _type_rank(F.col("event_type")).asc(),
        F.col("rental_id").asc_nulls_first(),
        F.col("equipment_id").asc_nulls_first(),
    ]
    return assign_ids(events, order, "log_id", after).select("log_id", "time_stamp", "rental_id", "event_type")


EVENT_LOG_SQL = ACCEPTED_SQL + """
, ev AS (
  SELECT CAST(start_date AS TIMESTAMP) AS time_stamp, rental_id, 'RENTAL' AS event_type,
         CAST(NULL AS BIGINT) AS equipment_id FROM acc_rental
  UNION ALL
  SELECT CAST(r.start_date AS TIMESTAMP), l.rental_id, 'PAYMENT', l.equipment_id
  FROM acc_line l JOIN acc_rental r USING (rental_id)
  UNION ALL
  SELECT time_stamp, rental_id, upper(rtrim(event_type)), CAST(NULL AS BIGINT) FROM return_log
  WHERE upper(rtrim(event_type)) IN ('RENTAL', 'RETURN', 'PAYMENT')
    AND (rental_id IS NULL OR rental_id IN (SELECT rental_id FROM acc_rental))
)
SELECT row_number() OVER (ORDER BY time_stamp,
         CASE event_type WHEN 'RENTAL' THEN 0 WHEN 'PAYMENT' THEN 1 ELSE 2 END,
         rental_id NULLS FIRST, equipment_id NULLS FIRST) AS log_id,
       time_stamp, rental_id, event_type
FROM ev
"""

STREAM_EVENT_LOG_SQL = f"SELECT time_stamp, rental_id, event_type FROM ({EVENT_LOG_SQL})"
