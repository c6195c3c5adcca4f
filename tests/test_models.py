"""The forecast and segments against brute-force pandas versions; the risk model on held-out bookings."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from piste import load_tables
from piste.operators import demand, models


@pytest.fixture(scope="module")
def t(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.01"))


def test_forecast_of_a_held_out_season_beats_last_week(t):
    """The winter of 2023-24, forecast from what was booked before it."""
    until, weeks = "2023-12-04", 24
    actual = {(r.category, r.week_start): r.units for r in demand.weekly_category_demand(t).collect()}
    forecast = models.weekly_demand_forecast(t, weeks, until).collect()
    assert {r.week_start for r in forecast} == {datetime.date(2023, 12, 4) + datetime.timedelta(7 * i) for i in range(weeks)}
    last_week = datetime.date(2023, 11, 27)
    error = naive = 0
    for r in forecast:
        units = actual.get((r.category, r.week_start), 0)
        error += abs(r.forecast_units - units)
        naive += abs(actual.get((r.category, last_week), 0) - units)
    assert error < naive


def test_forecast_counts_weeks_without_demand(spark, t):
    categories = {r.category for r in models.weekly_demand_forecast(t).collect()}
    starts = {r.week_start for r in models.weekly_demand_forecast(t).collect()}
    assert len(categories) == 6
    assert len(starts) == models.FORECAST_WEEKS


def _pandas_segment(row, low, high):
    n = row.paid_rentals
    freq = "frequent" if n >= 5 else "repeat" if n >= 2 else "one-time"
    spend = float(row.total_amount)
    band = "high" if spend >= high else "mid" if spend >= low else "low"
    s1, s2 = row.season_1 > 0, row.season_2 > 0
    season = "both seasons" if s1 and s2 else "season 1" if s1 else "season 2" if s2 else "off season"
    ski, board, other = row.ski_units, row.snowboard_units, row.other_units
    mix = "mixed" if ski > 0 and board > 0 else "ski" if ski > 0 else "snowboard" if board > 0 else "accessories" if other > 0 else "none"
    return " / ".join((freq, band, season, mix))


def test_segments_follow_the_rules(t):
    features = models.renter_features(t)
    low, high = 500.0, 1500.0
    got = {r.customer_id: r.segment for r in models.segment_columns(features, low, high).collect()}
    expected = {r.customer_id: _pandas_segment(r, low, high) for r in features.collect()}
    assert got == expected


def test_every_customer_has_a_segment(t):
    segments = {r.customer_id: r for r in models.renter_segments(t).collect()}
    assert set(segments) == {r.customer_id for r in t.renter.select("customer_id").distinct().collect()}
    paying = {r.customer_id for r in models.renter_features(t).collect()}
    assert {c for c, r in segments.items() if r.segment == models.NO_BOOKINGS} == set(segments) - paying


def test_risk_scores_find_a_planted_cause(t):
    """Made-up ratings: bookings of six days or more are rated 1, shorter ones 5. Scores must tell later ones apart."""
    days = F.datediff("return_date", "start_date")
    score = F.when(days >= 6, 1).otherwise(5).cast("short")
    ratings = t.rental.distinct().select("rental_id", "employee_id", score.alias("rating"), F.lit("").alias("review"))
    scored = models.low_rating_risk(t.replace(rating=ratings)).toPandas()
    assert set(scored["rental_id"]) == {r.rental_id for r in t.rental.select("rental_id").distinct().collect()}
    assert scored["rental_id"].is_unique
    assert scored["low_rating_probability"].between(0, 1).all()
    held = scored[~scored["in_training"] & scored["low_rating"].notna()]
    assert set(held["low_rating"]) == {0.0, 1.0}
    right = (held["low_rating_probability"] > 0.5) == (held["low_rating"] == 1)
    assert right.mean() > 0.9
