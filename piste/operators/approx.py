"""Approximate aggregates: distinct customers and quantiles from mergeable sketches.

``hll_sketch_agg`` (a HyperLogLog sketch, near exact for small groups) and
``percentile_approx`` (a Greenwald-Khanna summary) are built per partition and merged, so memory per
group stays bounded however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.functions import season_of
from piste.operators.billing import paid_rentals
from piste.operators.reports import store_of_employee
from piste.sources.tables import Tables

# Size of the distinct-count sketch as a power of two. At 14 its relative
# standard deviation is below 1%, so a 5% tolerance is over five of them.
DISTINCT_SKETCH = 14
# Quantile sketch accuracy: rank error at most 1/ACCURACY of the row count.
QUANTILE_ACCURACY = 10000


def distinct_renters_approx(t: Tables) -> DataFrame:
    """Estimated distinct paying customers per store and season."""
    return (
        paid_rentals(t)
        .withColumn("season", season_of(F.col("start_date")))
        .where(F.col("season").isNotNull())
        .join(store_of_employee(t), "employee_id")
        .groupBy("shop_id", "season")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", DISTINCT_SKETCH)).cast("double").alias("renters"))
    )


def rental_duration_quantiles_approx(t: Tables, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of booked days over paid rentals; no rows when none is paid."""
    qs = [float(q) for q in quantiles]
    sketch = paid_rentals(t).agg(
        F.percentile_approx(F.col("days"), qs, QUANTILE_ACCURACY).alias("v"), F.count(F.lit(1)).alias("n")
    )
    return (
        sketch.where(F.col("n") > 0)
        .select(F.posexplode("v").alias("i", "days"))
        .select(
            F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
            F.col("days").cast("int").alias("days"),
        )
    )


def payment_amount_quantiles_approx(t: Tables, quantiles=(0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Approximate quantiles of payment amounts per season."""
    qs = [float(q) for q in quantiles]
    per_season = (
        paid_rentals(t)
        .withColumn("season", season_of(F.col("start_date")))
        .where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.percentile_approx(F.col("amount"), qs, QUANTILE_ACCURACY).alias("v"))
    )
    return per_season.select("season", F.posexplode("v").alias("i", "amount")).select(
        F.col("season").cast("int").alias("season"),
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        "amount",
    )
