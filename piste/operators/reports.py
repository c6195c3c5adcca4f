"""Management reports: store ratings and profit, category demand, seasons, customers and staff.

All reports start from the accepted rentals, accepted lines and payments of
``piste.operators.acceptance`` and ``piste.operators.billing``. A payment
belongs to the store of the booking employee; a rating to the store of the
rated employee. Rankings are windows over one row per store or category, so
they never sort a fact table in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piste.functions import billed_days, enum_key, round_half_up, season_of
from piste.operators.acceptance import (
    ACCEPTED_SQL,
    accepted_lines,
    accepted_rentals,
    valid_ratings,
)
from piste.operators.billing import paid_rentals
from piste.operators.sqlmath import half_up_quotient
from piste.schema import CATEGORIES, MONEY_TOTAL, SEASONS
from piste.sources.tables import Tables

RATING_MEAN = T.DecimalType(14, 4)


def _season_sql(col: str) -> str:
    (a1, b1), (a2, b2) = SEASONS[1], SEASONS[2]
    return (
        f"CASE WHEN {col} BETWEEN DATE '{a1}' AND DATE '{b1}' THEN 1 "
        f"WHEN {col} BETWEEN DATE '{a2}' AND DATE '{b2}' THEN 2 END"
    )


def store_of_employee(t: Tables) -> DataFrame:
    """``employee_id, shop_id`` for staff whose store exists."""
    return t.staff.select("employee_id", "shop_id").join(t.shop.select("shop_id"), "shop_id", "left_semi")


def mean_rating(col) -> F.Column:
    """Mean of the non-null scores, half away from zero to 4 places."""
    return F.avg(col.cast(T.DecimalType(10, 0))).cast(RATING_MEAN)


def _rank(order) -> F.Column:
    # One row per store or category: a global window over a handful of rows.
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def store_ratings(t: Tables) -> DataFrame:
    """Per store with a valid rating row: ``shop_id, shop_name, ratings, average_rating``."""
    per_store = valid_ratings(t).join(store_of_employee(t), "employee_id").groupBy("shop_id").agg(
        F.count("rating").alias("ratings"), mean_rating(F.col("rating")).alias("average_rating")
    )
    return per_store.join(t.shop.select("shop_id", "shop_name"), "shop_id").select(
        "shop_id", "shop_name", "ratings", "average_rating"
    )


def store_rating_ranking(t: Tables) -> DataFrame:
    ranked = store_ratings(t)
    return ranked.withColumn("rank", _rank([F.desc_nulls_last("average_rating"), F.asc("shop_id")]))


def best_rated_store(t: Tables, k: int = 1) -> DataFrame:
    """The store whose staff have the best mean rating (the top ``k``)."""
    return (
        store_ratings(t)
        .orderBy(F.desc_nulls_last("average_rating"), F.asc("shop_id"))
        .limit(k)
        .select("shop_id", "shop_name", "average_rating")
    )


_STORE_RATINGS_SQL = ACCEPTED_SQL + f"""
, per_store AS (
  SELECT s.shop_id, count(v.rating) AS ratings, sum(v.rating) AS total
  FROM valid_rating v JOIN staff s ON s.employee_id = v.employee_id
  WHERE s.shop_id IN (SELECT shop_id FROM shop)
  GROUP BY s.shop_id
),
ranked AS (
  SELECT p.shop_id, sh.shop_name, p.ratings,
         CAST(CASE WHEN p.ratings > 0 THEN {half_up_quotient('p.total', 'p.ratings', 4)} END
              AS DECIMAL(14,4)) AS average_rating
  FROM per_store p JOIN shop sh USING (shop_id)
)
"""

STORE_RATING_RANKING_SQL = _STORE_RATINGS_SQL + """
SELECT shop_id, shop_name, ratings, average_rating,
       CAST(row_number() OVER (ORDER BY average_rating DESC NULLS LAST, shop_id) AS INT) AS rank
FROM ranked
"""

STORE_RATINGS_SQL = _STORE_RATINGS_SQL + """
SELECT shop_id, shop_name, ratings, average_rating FROM ranked
"""

BEST_RATED_STORE_SQL = _STORE_RATINGS_SQL + """
SELECT shop_id, shop_name, average_rating FROM ranked
ORDER BY average_rating DESC NULLS LAST, shop_id LIMIT 1
"""


def category_lines(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Accepted lines with the item's category in declared spelling; other categories dropped."""
    lines = accepted_lines(t) if lines is None else lines
    category = t.gear.select("equipment_id", enum_key(F.col("category")).alias("category")).where(
        F.col("category").isin(*CATEGORIES)
    )
    return lines.join(category, "equipment_id")


_CATEGORY_LINE_SQL = """
, cat_line AS (
  SELECT l.*, upper(rtrim(g.category)) AS category
  FROM acc_line l JOIN gear g USING (equipment_id)
  WHERE upper(rtrim(g.category)) IN ('HELMET', 'GOGGLES', 'SKIS', 'SKI BOOTS', 'SNOWBOARD', 'SNOWBOARD BOOTS')
)
"""


def category_demand(t: Tables) -> DataFrame:
    return category_lines(t).groupBy("category").agg(
        F.sum("quantity").alias("total_rented"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("rental_id").alias("rentals"),
    )


def category_demand_ranking(t: Tables) -> DataFrame:
    return category_demand(t).withColumn("rank", _rank([F.desc("total_rented"), F.asc("category")]))


def most_rented_category(t: Tables, k: int = 1) -> DataFrame:
    return category_demand(t).orderBy(F.desc("total_rented"), F.asc("category")).limit(k).select(
        "category", "total_rented"
    )


CATEGORY_DEMAND_RANKING_SQL = ACCEPTED_SQL + _CATEGORY_LINE_SQL + """
SELECT category, sum(quantity) AS total_rented, count(*) AS lines, count(DISTINCT rental_id) AS rentals,
       CAST(row_number() OVER (ORDER BY sum(quantity) DESC, category) AS INT) AS rank
FROM cat_line GROUP BY category
"""

MOST_RENTED_CATEGORY_SQL = ACCEPTED_SQL + _CATEGORY_LINE_SQL + """
SELECT category, sum(quantity) AS total_rented FROM cat_line GROUP BY category
ORDER BY total_rented DESC, category LIMIT 1
"""


def rental_averages(t: Tables) -> DataFrame:
    """Mean booked days (4 places) and mean amount (6 places) over paid rentals; one row."""
    return paid_rentals(t).agg(
        F.avg(F.col("days").cast(T.DecimalType(10, 0))).cast(T.DecimalType(14, 4)).alias("avg_rental_duration"),
        F.avg("amount").cast(T.DecimalType(16, 6)).alias("avg_payment_amount"),
    )


RENTAL_AVERAGES_SQL = ACCEPTED_SQL + f"""
, s AS (SELECT count(*) AS n, sum(days) AS d, sum(CAST(amount * 100 AS BIGINT)) AS c FROM acc_payment)
SELECT CAST(CASE WHEN n > 0 THEN {half_up_quotient('d', 'n', 4)} END AS DECIMAL(14,4)) AS avg_rental_duration,
       CAST(CASE WHEN n > 0 THEN {half_up_quotient('c', 'n * 100', 6)} END AS DECIMAL(16,6)) AS avg_payment_amount
FROM s
"""


def store_revenue(t: Tables, seasons: int = 2, payments: DataFrame | None = None) -> DataFrame:
    """Per store with payments: revenue, paid rentals, cost and profit over ``seasons`` seasons."""
    payments = paid_rentals(t) if payments is None else payments
    per_store = payments.join(store_of_employee(t), "employee_id").groupBy("shop_id").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("revenue"), F.count(F.lit(1)).alias("paid_rentals")
    )
    profit = (F.col("revenue") - F.col("maintenance_cost") * F.lit(seasons)).cast(MONEY_TOTAL)
    return per_store.join(t.shop.select("shop_id", "shop_name", "maintenance_cost"), "shop_id").select(
        "shop_id", "shop_name", "revenue", "paid_rentals", "maintenance_cost", profit.alias("total_revenue")
    )


def store_profit_ranking(t: Tables, seasons: int = 2, payments: DataFrame | None = None) -> DataFrame:
    return store_revenue(t, seasons, payments).withColumn(
        "rank", _rank([F.desc_nulls_last("total_revenue"), F.asc("shop_id")])
    )


def most_profitable_store(t: Tables, seasons: int = 2, k: int = 1) -> DataFrame:
    """The store with the highest profit; the column keeps the name ``total_revenue``."""
    return (
        store_revenue(t, seasons)
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("shop_id"))
        .limit(k)
        .select("shop_id", "shop_name", "total_revenue")
    )


_STORE_REVENUE_SQL = ACCEPTED_SQL + """
, per_store AS (
  SELECT s.shop_id, CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue, count(*) AS paid_rentals
  FROM acc_payment p JOIN staff s ON s.employee_id = p.employee_id
  WHERE s.shop_id IN (SELECT shop_id FROM shop)
  GROUP BY s.shop_id
),
profit AS (
  SELECT p.shop_id, sh.shop_name, p.revenue, p.paid_rentals, sh.maintenance_cost,
         CAST(p.revenue - 2 * sh.maintenance_cost AS DECIMAL(20,2)) AS total_revenue
  FROM per_store p JOIN shop sh USING (shop_id)
)
"""

STORE_PROFIT_RANKING_SQL = _STORE_REVENUE_SQL + """
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, shop_id) AS INT) AS rank FROM profit
"""

MOST_PROFITABLE_STORE_SQL = _STORE_REVENUE_SQL + """
SELECT shop_id, shop_name, total_revenue FROM profit ORDER BY total_revenue DESC NULLS LAST, shop_id LIMIT 1
"""


def season_revenue_change(t: Tables, payments: DataFrame | None = None) -> DataFrame:
    """Revenue of the two seasons and the change between them, in percent; always one row.

    Of ``payments`` that are partitioned by month, only the months of the seasons are read.
    """
    payments = paid_rentals(t) if payments is None else payments
    (a1, b1), (a2, b2) = SEASONS[1], SEASONS[2]
    if "month" in payments.columns:
        month = lambda day: F.trunc(F.lit(day).cast("date"), "month")
        payments = payments.where(
            F.col("month").between(month(a1), month(b1)) | F.col("month").between(month(a2), month(b2))
        )

    def between(lo, hi):
        return F.col("payment_date").between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))

    sums = payments.where(between(a1, b2)).agg(
        F.sum(F.when(between(a1, b1), F.col("amount")).otherwise(F.lit(0))).cast(MONEY_TOTAL).alias("season_1_revenue"),
        F.sum(F.when(between(a2, b2), F.col("amount")).otherwise(F.lit(0))).cast(MONEY_TOTAL).alias("season_2_revenue"),
    )
    s1, s2 = F.col("season_1_revenue"), F.col("season_2_revenue")
    change = round_half_up(F.when(s1 != 0, (s2 - s1) * F.lit(100) / s1), 2, 20)
    return sums.select(s1, s2, change.alias("percentage_increase"))


def _season_revenue_change_sql() -> str:
    (a1, b1), (a2, b2) = SEASONS[1], SEASONS[2]
    return ACCEPTED_SQL + f"""
, s AS (
  SELECT sum(CASE WHEN payment_date BETWEEN TIMESTAMP '{a1}' AND TIMESTAMP '{b1}'
                  THEN CAST(amount * 100 AS BIGINT) ELSE 0 END) AS c1,
         sum(CASE WHEN payment_date BETWEEN TIMESTAMP '{a2}' AND TIMESTAMP '{b2}'
                  THEN CAST(amount * 100 AS BIGINT) ELSE 0 END) AS c2
  FROM acc_payment WHERE payment_date BETWEEN TIMESTAMP '{a1}' AND TIMESTAMP '{b2}'
)
SELECT CAST(c1 / 100 AS DECIMAL(20,2)) AS season_1_revenue, CAST(c2 / 100 AS DECIMAL(20,2)) AS season_2_revenue,
       CAST(CASE WHEN c1 <> 0 THEN {half_up_quotient('(c2 - c1) * 100', 'c1', 2)} END AS DECIMAL(20,2))
         AS percentage_increase
FROM s
"""


SEASON_REVENUE_CHANGE_SQL = _season_revenue_change_sql()


def season_revenue_by_store(t: Tables) -> DataFrame:
    return (
        paid_rentals(t)
        .withColumn("season", season_of(F.col("start_date")))
        .where(F.col("season").isNotNull())
        .join(store_of_employee(t), "employee_id")
        .groupBy("shop_id", "season")
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("revenue"), F.count(F.lit(1)).alias("paid_rentals"))
    )


SEASON_REVENUE_BY_STORE_SQL = ACCEPTED_SQL + f"""
SELECT s.shop_id, CAST({_season_sql('p.start_date')} AS INT) AS season,
       CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue, count(*) AS paid_rentals
FROM acc_payment p JOIN staff s ON s.employee_id = p.employee_id
WHERE s.shop_id IN (SELECT shop_id FROM shop) AND {_season_sql('p.start_date')} IS NOT NULL
GROUP BY 1, 2
"""


def monthly_revenue(t: Tables, payments: DataFrame | None = None) -> DataFrame:
    payments = (paid_rentals(t) if payments is None else payments).drop("month")
    return (
        payments.groupBy(F.trunc(F.col("start_date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("paid_rentals"), F.sum("amount").cast(MONEY_TOTAL).alias("revenue"))
    )


MONTHLY_REVENUE_SQL = ACCEPTED_SQL + """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS paid_rentals,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM acc_payment GROUP BY 1
"""


def customer_spend(t: Tables) -> DataFrame:
    return paid_rentals(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("paid_rentals"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


CUSTOMER_SPEND_SQL = ACCEPTED_SQL + """
SELECT customer_id, count(*) AS paid_rentals, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM acc_payment GROUP BY 1
"""


def returning_renters(t: Tables) -> DataFrame:
    season = season_of(F.col("start_date"))
    per = paid_rentals(t).withColumn("season", season).where(F.col("season").isNotNull())
    agg = per.groupBy("customer_id").agg(
        F.count(F.when(F.col("season") == 1, F.lit(1))).alias("season_1_rentals"),
        F.count(F.when(F.col("season") == 2, F.lit(1))).alias("season_2_rentals"),
        F.sum(F.when(F.col("season") == 1, F.col("amount"))).cast(MONEY_TOTAL).alias("season_1_amount"),
        F.sum(F.when(F.col("season") == 2, F.col("amount"))).cast(MONEY_TOTAL).alias("season_2_amount"),
    )
    return agg.where((F.col("season_1_rentals") > 0) & (F.col("season_2_rentals") > 0))


RETURNING_RENTERS_SQL = ACCEPTED_SQL + f"""
, p AS (SELECT *, {_season_sql('start_date')} AS season FROM acc_payment)
SELECT customer_id,
       count(*) FILTER (WHERE season = 1) AS season_1_rentals,
       count(*) FILTER (WHERE season = 2) AS season_2_rentals,
       CAST(sum(amount) FILTER (WHERE season = 1) AS DECIMAL(20,2)) AS season_1_amount,
       CAST(sum(amount) FILTER (WHERE season = 2) AS DECIMAL(20,2)) AS season_2_amount
FROM p WHERE season IS NOT NULL GROUP BY customer_id
HAVING count(*) FILTER (WHERE season = 1) > 0 AND count(*) FILTER (WHERE season = 2) > 0
"""


def employee_scorecard(t: Tables) -> DataFrame:
    """Per staff row: bookings taken, revenue booked, ratings received and their mean."""
    rentals = accepted_rentals(t)
    payments = paid_rentals(t, rentals)
    bookings = rentals.groupBy("employee_id").agg(F.count(F.lit(1)).alias("bookings"))
    paid = payments.groupBy("employee_id").agg(F.sum("amount").alias("paid_amount"))
    rated = valid_ratings(t).groupBy("employee_id").agg(
        F.count("rating").alias("ratings"), mean_rating(F.col("rating")).alias("average_rating")
    )
    return (
        t.staff.select("employee_id", "shop_id")
        .join(bookings, "employee_id", "left")
        .join(paid, "employee_id", "left")
        .join(rated, "employee_id", "left")
        .select(
            "employee_id",
            "shop_id",
            F.coalesce("bookings", F.lit(0)).alias("bookings"),
            F.coalesce("paid_amount", F.lit(0)).cast(MONEY_TOTAL).alias("paid_amount"),
            F.coalesce("ratings", F.lit(0)).alias("ratings"),
            "average_rating",
        )
    )


EMPLOYEE_SCORECARD_SQL = ACCEPTED_SQL + f"""
, b AS (SELECT employee_id, count(*) AS n FROM acc_rental GROUP BY 1),
  p AS (SELECT employee_id, sum(amount) AS amount FROM acc_payment GROUP BY 1),
  r AS (SELECT employee_id, count(rating) AS n, sum(rating) AS total FROM valid_rating GROUP BY 1)
SELECT s.employee_id, s.shop_id, coalesce(b.n, 0) AS bookings,
       CAST(coalesce(p.amount, 0) AS DECIMAL(20,2)) AS paid_amount, coalesce(r.n, 0) AS ratings,
       CAST(CASE WHEN r.n > 0 THEN {half_up_quotient('r.total', 'r.n', 4)} END AS DECIMAL(14,4)) AS average_rating
FROM staff s LEFT JOIN b USING (employee_id) LEFT JOIN p USING (employee_id) LEFT JOIN r USING (employee_id)
"""


def rating_not_booking_employee(t: Tables) -> DataFrame:
    """Valid ratings of an employee other than the booking one, with both employees' stores."""
    booking = t.rental.select("rental_id", F.col("employee_id").alias("booking_employee_id")).dropDuplicates(
        ["rental_id"]
    )
    shops = t.staff.select("employee_id", "shop_id")
    rated_shop = shops.select(F.col("employee_id").alias("rated_employee_id"), F.col("shop_id").alias("rated_shop_id"))
    booking_shop = shops.select(
        F.col("employee_id").alias("booking_employee_id"), F.col("shop_id").alias("booking_shop_id")
    )
    return (
        valid_ratings(t)
        .withColumnRenamed("employee_id", "rated_employee_id")
        .join(booking, "rental_id")
        .where(F.col("rated_employee_id") != F.col("booking_employee_id"))
        .join(rated_shop, "rated_employee_id", "left")
        .join(booking_shop, "booking_employee_id", "left")
        .select(
            "rental_id", "rated_employee_id", "booking_employee_id", "rated_shop_id", "booking_shop_id", "rating"
        )
    )


RATING_NOT_BOOKING_EMPLOYEE_SQL = ACCEPTED_SQL + """
, b AS (SELECT DISTINCT rental_id, employee_id FROM rental)
SELECT v.rental_id, v.employee_id AS rated_employee_id, b.employee_id AS booking_employee_id,
       rs.shop_id AS rated_shop_id, bs.shop_id AS booking_shop_id, v.rating
FROM valid_rating v JOIN b USING (rental_id)
LEFT JOIN staff rs ON rs.employee_id = v.employee_id
LEFT JOIN staff bs ON bs.employee_id = b.employee_id
WHERE v.employee_id <> b.employee_id
"""


def category_revenue_by_season(t: Tables) -> DataFrame:
    rentals = accepted_rentals(t)
    lines = category_lines(t, accepted_lines(t, rentals))
    days = billed_days(F.col("start_date"), F.col("return_date"))
    return (
        lines.join(rentals.select("rental_id", "start_date", "return_date"), "rental_id")
        .withColumn("season", season_of(F.col("start_date")))
        .where(F.col("season").isNotNull())
        .groupBy("category", "season")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("price_per_day") * days).cast(MONEY_TOTAL).alias("revenue"),
        )
    )


CATEGORY_REVENUE_BY_SEASON_SQL = ACCEPTED_SQL + _CATEGORY_LINE_SQL + f"""
SELECT c.category, CAST({_season_sql('r.start_date')} AS INT) AS season, sum(c.quantity) AS units,
       CAST(sum(c.quantity * c.price_per_day * (r.return_date - r.start_date)) AS DECIMAL(20,2)) AS revenue
FROM cat_line c JOIN acc_rental r USING (rental_id)
WHERE {_season_sql('r.start_date')} IS NOT NULL
GROUP BY 1, 2
"""
