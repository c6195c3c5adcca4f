"""Models over the rental history: demand forecast, customer segments and rating risk.

These jobs have no single right answer; each states its method:

* ``weekly_demand_forecast``: seasonal average. The forecast for a category
  in a coming week is the mean of its units in the same ISO week of earlier
  years, or its mean weekly units when that week has no history.
* ``renter_segments``: transparent rules on booking frequency, spend band
  (cut at the spend terciles, from a quantile sketch), season profile and
  gear mix.
* ``low_rating_risk``: logistic regression (Spark ML) on booking features,
  trained on bookings rated before a cutoff date and applied to every
  booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.functions import billed_days, season_of
from piste.operators.acceptance import accepted_lines, accepted_rentals, valid_ratings
from piste.operators.billing import paid_rentals
from piste.operators.demand import weekly_category_demand
from piste.operators.reports import category_lines, store_of_employee
from piste.schema import CATEGORIES
from piste.sources.tables import Tables

FORECAST_WEEKS = 8


def weekly_demand_forecast(t: Tables, weeks: int = FORECAST_WEEKS, until: str | None = None) -> DataFrame:
    """Forecast units per category for the ``weeks`` weeks that follow the history.

    All categories share the history's calendar: weeks without demand count as zero. History ends before the
    week of the latest recorded line, or before the date ``until``; bookings made further ahead are not demand yet.
    """
    if until is None:
        until = t.rental_line.agg(F.to_date(F.max("inserted_at"))).first()[0]
    end = F.date_trunc("week", F.lit(until).cast("date")).cast("date")
    demand = weekly_category_demand(t).where(F.col("week_start") < end).select("category", "week_start", "units")
    calendar = demand.groupBy("category").agg(F.lit(1)).select("category").join(
        F.broadcast(demand.agg(F.min("week_start").alias("first_week")))  # one row
    )
    all_weeks = F.explode(F.sequence("first_week", F.date_sub(end, 7), F.expr("INTERVAL 7 DAYS")))
    history = (
        calendar.select("category", all_weeks.alias("week_start"))
        .join(demand, ["category", "week_start"], "left")
        .select("category", F.weekofyear("week_start").alias("week_of_year"), F.coalesce("units", F.lit(0)).alias("units"))
    )
    seasonal = history.groupBy("category", "week_of_year").agg(F.avg("units").alias("seasonal_units"))
    future_weeks = F.explode(F.sequence(end, F.date_add(end, 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS")))
    future = history.groupBy("category").agg(F.avg("units").alias("mean_units"))
    future = future.select("category", "mean_units", future_weeks.alias("week_start"))
    future = future.withColumn("week_of_year", F.weekofyear("week_start"))
    return future.join(seasonal, ["category", "week_of_year"], "left").select(
        "category",
        "week_start",
        F.coalesce("seasonal_units", "mean_units").cast("double").alias("forecast_units"),
        F.when(F.col("seasonal_units").isNotNull(), F.lit("seasonal")).otherwise(F.lit("mean")).alias("basis"),
    )


SKI = ("SKIS", "SKI BOOTS")
SNOWBOARD = ("SNOWBOARD", "SNOWBOARD BOOTS")


def renter_features(t: Tables) -> DataFrame:
    """Per paying customer: bookings, spend, seasons booked and units by kind of gear."""
    rentals = accepted_rentals(t)
    lines = accepted_lines(t, rentals)
    payments = paid_rentals(t, rentals, lines).withColumn("season", season_of(F.col("start_date")))
    per_customer = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("paid_rentals"),
        F.sum("amount").alias("total_amount"),
        F.count(F.when(F.col("season") == 1, F.lit(1))).alias("season_1"),
        F.count(F.when(F.col("season") == 2, F.lit(1))).alias("season_2"),
        F.count(F.when(F.col("season").isNull(), F.lit(1))).alias("off_season"),
    )
    cat = F.col("category")
    units = (
        category_lines(t, lines)
        .join(rentals.select("rental_id", "customer_id"), "rental_id")
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(cat.isin(*SKI), F.col("quantity")).otherwise(0)).alias("ski_units"),
            F.sum(F.when(cat.isin(*SNOWBOARD), F.col("quantity")).otherwise(0)).alias("snowboard_units"),
            F.sum(F.when(~cat.isin(*SKI, *SNOWBOARD), F.col("quantity")).otherwise(0)).alias("other_units"),
        )
    )
    return per_customer.join(units, "customer_id", "left").fillna(0, ["ski_units", "snowboard_units", "other_units"])


def segment_columns(features: DataFrame, low_cut, high_cut) -> DataFrame:
    """Apply the segment rules given the spend cut points."""
    n = F.col("paid_rentals")
    frequency = F.when(n >= 5, "frequent").when(n >= 2, "repeat").otherwise("one-time")
    spend = F.col("total_amount")
    band = F.when(spend >= F.lit(high_cut), "high").when(spend >= F.lit(low_cut), "mid").otherwise("low")
    s1, s2, off = F.col("season_1") > 0, F.col("season_2") > 0, F.col("off_season") > 0
    season = (
        F.when(s1 & s2, "both seasons")
        .when(s1, "season 1")
        .when(s2, "season 2")
        .otherwise("off season")
    )
    ski, board, other = F.col("ski_units"), F.col("snowboard_units"), F.col("other_units")
    mix = (
        F.when((ski > 0) & (board > 0), "mixed")
        .when(ski > 0, "ski")
        .when(board > 0, "snowboard")
        .when(other > 0, "accessories")
        .otherwise("none")
    )
    return features.select(
        "customer_id",
        "paid_rentals",
        F.col("total_amount").cast("decimal(20,2)").alias("total_amount"),
        frequency.alias("frequency"),
        band.alias("spend_band"),
        season.alias("season_profile"),
        mix.alias("gear_mix"),
    ).withColumn(
        "segment", F.concat_ws(" / ", "frequency", "spend_band", "season_profile", "gear_mix")
    )


def renter_segments(t: Tables) -> DataFrame:
    """One row per customer with its segment labels; customers without a paid booking are in segment ``no bookings``."""
    features = renter_features(t)
    cuts = features.agg(F.percentile_approx(F.col("total_amount").cast("double"), [1 / 3, 2 / 3], 10000)).first()[0]
    low_cut, high_cut = (cuts or [0.0, 0.0])[:2]
    everyone = t.renter.select("customer_id").distinct()
    segments = everyone.join(segment_columns(features, low_cut, high_cut), "customer_id", "left")
    return segments.fillna(0, ["paid_rentals", "total_amount"]).fillna("none").withColumn(
        "segment", F.when(F.col("paid_rentals") == 0, F.lit(NO_BOOKINGS)).otherwise(F.col("segment"))
    )


NO_BOOKINGS = "no bookings"
TRAIN_BEFORE = "2024-01-01"
LOW_RATING_MAX = 2


def booking_features(t: Tables) -> DataFrame:
    """Per booking: store, size, price, mix of gear and the label (any valid score 0 to 2).

    Bookings without accepted lines have no units and no amount; an unknown store, employee or date is a value of its own.
    """
    rentals = accepted_rentals(t)
    lines = accepted_lines(t, rentals)
    payments = paid_rentals(t, rentals, lines).select("rental_id", "amount")
    bookings = t.rental.dropDuplicates(["rental_id"]).select("rental_id", "employee_id", "start_date", "return_date")
    stores = store_of_employee(t).dropDuplicates(["employee_id"])
    cat = F.col("category")
    mix = category_lines(t, lines).groupBy("rental_id").agg(
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.when(cat == c, F.col("quantity")).otherwise(0)).alias(f"units_{i}") for i, c in enumerate(CATEGORIES)],
    )
    scores = valid_ratings(t).where(F.col("rating").isNotNull()).groupBy("rental_id").agg(
        F.max(F.when(F.col("rating") <= LOW_RATING_MAX, F.lit(1.0)).otherwise(F.lit(0.0))).alias("label")
    )
    return (
        bookings.join(payments, "rental_id", "left")
        .join(mix, "rental_id", "left")
        .join(stores, "employee_id", "left")
        .join(scores, "rental_id", "left")
        .withColumn("amount_d", F.col("amount").cast("double"))
        .withColumn("days_d", billed_days(F.col("start_date"), F.col("return_date")).cast("double"))
        .withColumn("dow", F.dayofweek("start_date").cast("double"))
        .withColumn("month", F.month("start_date").cast("double"))
        .fillna(0, FEATURES)
    )


FEATURES = ["amount_d", "days_d", "units", "lines", "dow", "month", *[f"units_{i}" for i in range(len(CATEGORIES))]]


def low_rating_risk(t: Tables, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Probability of a low rating (0 to 2) for every booking.

    Trained on rated bookings starting before ``train_before``; the employee
    who took the booking and the store enter as one-hot features. Output keeps the known
    label for rated bookings so the score can be checked on later ones.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = booking_features(t)
    for name, column in (("employee", "employee_id"), ("store", "shop_id")):
        data = data.withColumn(name, F.coalesce(F.col(column).cast("string"), F.lit("unknown")))
    for c in ["units", "lines", *[f"units_{i}" for i in range(len(CATEGORIES))]]:
        data = data.withColumn(c, F.col(c).cast("double"))
    train = data.where(F.col("label").isNotNull() & (F.col("start_date") < F.lit(train_before).cast("date")))
    stages = [
        StringIndexer(inputCols=["employee", "store"], outputCols=["employee_ix", "store_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["employee_ix", "store_ix"], outputCols=["employee_vec", "store_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="scaled"),
        VectorAssembler(inputCols=["scaled", "employee_vec", "store_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data)
    return scored.select(
        "rental_id",
        "start_date",
        vector_to_array("probability")[1].alias("low_rating_probability"),
        F.col("label").alias("low_rating"),
        (F.col("label").isNotNull() & (F.col("start_date") < F.lit(train_before).cast("date"))).alias("in_training"),
    )
