"""Approximate aggregates stay within their stated error of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from piste import load_tables
from piste.functions import season_of
from piste.operators import approx, billing, reports


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def t(request, spark, data_root):
    return load_tables(spark, os.path.join(data_root, request.param))


def test_distinct_renters_within_five_percent(t):
    exact = (
        billing.paid_rentals(t)
        .withColumn("season", season_of(F.col("start_date")))
        .where(F.col("season").isNotNull())
        .join(reports.store_of_employee(t), "employee_id")
        .groupBy("shop_id", "season")
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    est = {(r.shop_id, r.season): r.renters for r in approx.distinct_renters_approx(t).collect()}
    truth = {(r.shop_id, r.season): r.exact for r in exact.collect()}
    assert set(est) == set(truth)
    for key, value in truth.items():
        assert abs(est[key] - value) <= 0.05 * value


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_duration_quantiles_rank_error(t):
    days = [r.days for r in billing.paid_rentals(t).select("days").collect()]
    rows = approx.rental_duration_quantiles_approx(t).collect()
    assert sorted(r.quantile for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(days, r.quantile, r.days)


def test_amount_quantiles_rank_error(t):
    per_season = {}
    paid = billing.paid_rentals(t).withColumn("season", season_of(F.col("start_date"))).where("season IS NOT NULL")
    for r in paid.select("season", "amount").collect():
        per_season.setdefault(r.season, []).append(r.amount)
    rows = approx.payment_amount_quantiles_approx(t).collect()
    assert {(r.season, r.quantile) for r in rows} == {(s, q) for s in per_season for q in (0.25, 0.5, 0.75, 0.95)}
    for r in rows:
        assert _rank_ok(per_season[r.season], r.quantile, r.amount)
