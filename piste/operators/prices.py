"""The price history as periods of constant price.

An item starts with the day price it was loaded with, and each recorded change sets a new one. Of several changes at
one instant the highest price counts; a change that repeats the price in force starts no period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piste.operators.acceptance import ACCEPTED_SQL, accepted_lines
from piste.sources.tables import Tables


def price_periods(t: Tables) -> DataFrame:
    """Each item's periods: their number from 1, the price, and ``[valid_from, valid_to)`` with NULL for an open end."""
    loaded = t.gear.select("equipment_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), "price_per_day")
    changes = (
        t.gear_price_change.where(F.col("price_per_day").isNotNull())
        .join(t.gear.select("equipment_id"), "equipment_id", "left_semi")
        .groupBy("equipment_id", "changed_at")
        .agg(F.max("price_per_day").alias("price_per_day"))
    )
    in_time = Window.partitionBy("equipment_id").orderBy(F.asc_nulls_first("changed_at"))
    before = F.lag("price_per_day").over(in_time)
    starts = (
        loaded.unionByName(changes)
        .withColumn("_repeats", F.col("price_per_day").eqNullSafe(before))
        .where(F.col("changed_at").isNull() | ~F.col("_repeats"))
    )
    return starts.select(
        "equipment_id",
        F.row_number().over(in_time).alias("period"),
        "price_per_day",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(in_time).alias("valid_to"),
    )


def gear_price_periods(t: Tables, out_path: str | None = None) -> DataFrame:
    """Every item's price periods with the units of its accepted lines that arrived in each; optionally written.

    An item's starts travel as one array, as long as its price history, so each line finds its period without a
    range join, and units are summed before they are shuffled.
    """
    periods = price_periods(t)
    starts = periods.groupBy("equipment_id").agg(F.array_agg("valid_from").alias("_starts"))  # period 1 has none
    lines = accepted_lines(t).join(starts, "equipment_id")
    begun = F.array_size(F.filter("_starts", lambda start: start <= F.col("inserted_at")))
    rented = lines.groupBy("equipment_id", (begun + 1).alias("period")).agg(F.sum("quantity").alias("units"))
    result = periods.join(rented, ["equipment_id", "period"], "left").select(
        *periods.columns, F.coalesce("units", F.lit(0)).alias("units")
    )
    if out_path is not None:
        result.write.mode("overwrite").parquet(out_path)
    return result


GEAR_PRICE_PERIODS_SQL = ACCEPTED_SQL + """
, price AS (
  SELECT equipment_id, CAST(NULL AS TIMESTAMP) AS changed_at, price_per_day FROM gear
  UNION ALL
  SELECT equipment_id, changed_at, max(price_per_day) FROM gear_price_change
  WHERE price_per_day IS NOT NULL AND equipment_id IN (SELECT equipment_id FROM gear) GROUP BY ALL
),
start AS (
  SELECT * FROM price
  QUALIFY changed_at IS NULL OR price_per_day IS DISTINCT FROM
          lag(price_per_day) OVER (PARTITION BY equipment_id ORDER BY changed_at NULLS FIRST)
),
period AS (
  SELECT equipment_id, CAST(row_number() OVER w AS INT) AS period, price_per_day, changed_at AS valid_from,
         lead(changed_at) OVER w AS valid_to
  FROM start WINDOW w AS (PARTITION BY equipment_id ORDER BY changed_at NULLS FIRST)
)
SELECT p.*, coalesce((SELECT sum(l.quantity) FROM acc_line l WHERE l.equipment_id = p.equipment_id
                      AND (p.valid_from IS NULL OR l.inserted_at >= p.valid_from)
                      AND (p.valid_to IS NULL OR l.inserted_at < p.valid_to)), 0) AS units
FROM period p
"""
