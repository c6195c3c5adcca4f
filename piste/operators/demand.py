"""Demand: units booked out per day, peaks against stock, utilisation and category mixes.

A line is booked out on every date from its rental's start date up to the day
before the return date. Daily figures expand each line into at most its
booked days; seasonal unit-days are computed from interval overlaps without
expanding at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piste.operators.acceptance import ACCEPTED_SQL, accepted_lines, accepted_rentals
from piste.operators.copies import deal
from piste.operators.reports import _CATEGORY_LINE_SQL, category_lines
from piste.schema import CATEGORIES, SEASONS
from piste.sources.tables import Tables


def booked_lines(t: Tables) -> DataFrame:
    """Accepted lines with their rental's booked dates."""
    rentals = accepted_rentals(t)
    return accepted_lines(t, rentals).join(
        rentals.select("rental_id", "start_date", "return_date"), "rental_id"
    )


def daily_booked_units(t: Tables) -> DataFrame:
    """Units of each item booked out on each date; only dates with units > 0."""
    out = booked_lines(t).where(F.col("return_date") > F.col("start_date"))
    days = out.select(
        "equipment_id",
        "quantity",
        F.explode(F.sequence(F.col("start_date"), F.date_sub(F.col("return_date"), 1))).alias("day"),
    )
    return days.groupBy("equipment_id", "day").agg(F.sum("quantity").alias("units")).where(F.col("units") > 0)


_DAILY_SQL = ACCEPTED_SQL + """
, out_day AS (
  SELECT l.equipment_id, l.quantity, CAST(d.day AS DATE) AS day
  FROM acc_line l JOIN acc_rental r USING (rental_id),
       LATERAL (SELECT unnest(generate_series(r.start_date, r.return_date - 1, INTERVAL 1 DAY)) AS day) d
  WHERE r.return_date > r.start_date
),
daily AS (
  SELECT equipment_id, day, sum(quantity) AS units FROM out_day GROUP BY 1, 2 HAVING sum(quantity) > 0
)
"""

DAILY_BOOKED_UNITS_SQL = _DAILY_SQL + "SELECT equipment_id, day, units FROM daily"


def peak_demand_vs_stock(t: Tables) -> DataFrame:
    """Each item's peak daily units, its first day, and the shortfall against opening stock."""
    peak = daily_booked_units(t).groupBy("equipment_id").agg(
        F.min(F.struct((-F.col("units")).alias("neg_units"), F.col("day"))).alias("p")
    )
    peak_units = -F.col("p.neg_units")
    short = F.when(F.col("stock").isNotNull(), F.greatest(peak_units - F.col("stock"), F.lit(0)))
    return peak.join(t.gear.select("equipment_id", "stock"), "equipment_id", "left").select(
        "equipment_id",
        peak_units.alias("peak_units"),
        F.col("p.day").alias("peak_day"),
        F.col("stock").alias("opening_stock"),
        short.alias("shortfall"),
    )


PEAK_DEMAND_VS_STOCK_SQL = _DAILY_SQL + """
, peak AS (
  SELECT equipment_id, units, day,
         row_number() OVER (PARTITION BY equipment_id ORDER BY units DESC, day) AS rn FROM daily
)
SELECT p.equipment_id, p.units AS peak_units, p.day AS peak_day, g.stock AS opening_stock,
       CASE WHEN g.stock IS NOT NULL THEN greatest(p.units - g.stock, 0) END AS shortfall
FROM peak p LEFT JOIN gear g USING (equipment_id) WHERE rn = 1
"""


def overbooked_lines(t: Tables) -> DataFrame:
    """Booking lines that took more units of an item than were left for their dates when they arrived.

    Lines take units on each booked date in order of arrival, ties by booking, and in full even when too few are
    left. ``short_days`` counts the dates with a shortage; ``short_units`` is the largest one and ``short_day`` its
    first date. Recorded returns play no part, and items whose stock is not tracked are left out.
    """
    tracked = t.gear.where(F.col("stock").isNotNull()).select("equipment_id", "stock")
    lines = (
        accepted_lines(t, carry=("start_date", "return_date"))
        .where((F.col("quantity") > 0) & (F.col("return_date") > F.col("start_date")))
        .join(tracked, "equipment_id")
    )
    last = F.date_sub("return_date", 1)
    weeks = F.sequence(F.trunc("start_date", "week"), F.trunc(last, "week"), F.expr("interval 7 days"))
    # Lines are dealt out by item and week, and only then expanded to dates.
    weekly = lines.select(
        "rental_id", "equipment_id", "quantity", "inserted_at", "stock", "start_date", last.alias("last"), F.explode(weeks).alias("week")
    )
    days = F.sequence(F.greatest("start_date", "week"), F.least("last", F.date_add("week", 6)))
    arrival = Window.partitionBy("equipment_id", "week", "day").orderBy("inserted_at", "rental_id")
    taken = F.sum("quantity").over(arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    short = (
        deal(weekly, "equipment_id", "week")
        .select("rental_id", "equipment_id", "quantity", "inserted_at", "stock", "week", F.explode(days).alias("day"))
        .withColumn("short", taken - F.col("stock"))
        .where("short > 0")
    )
    worst = F.min(F.struct((-F.col("short")).alias("left"), "day"))
    return (
        short.groupBy("rental_id", "equipment_id")
        .agg(F.count(F.lit(1)).cast("int").alias("short_days"), worst.alias("_worst"))
        .select(
            "rental_id",
            "equipment_id",
            "short_days",
            (-F.col("_worst.left")).alias("short_units"),
            F.col("_worst.day").alias("short_day"),
        )
    )


OVERBOOKED_LINES_SQL = ACCEPTED_SQL + """
, day_line AS (
  SELECT l.rental_id, l.equipment_id, l.inserted_at, l.quantity, CAST(d.day AS DATE) AS day
  FROM acc_line l JOIN acc_rental r USING (rental_id),
       LATERAL (SELECT unnest(generate_series(r.start_date, r.return_date - 1, INTERVAL 1 DAY)) AS day) d
  WHERE r.return_date > r.start_date AND l.quantity > 0
),
short AS (
  SELECT d.rental_id, d.equipment_id, d.day,
         sum(d.quantity) OVER (PARTITION BY d.equipment_id, d.day ORDER BY d.inserted_at, d.rental_id) - g.stock AS units
  FROM day_line d JOIN gear g ON g.equipment_id = d.equipment_id AND g.stock IS NOT NULL
)
SELECT rental_id, equipment_id, CAST(count(*) AS INT) AS short_days, max(units) AS short_units,
       min(day) FILTER (units = most) AS short_day
FROM (SELECT *, max(units) OVER (PARTITION BY rental_id, equipment_id) AS most FROM short WHERE units > 0)
GROUP BY rental_id, equipment_id
"""


def season_days(season: int) -> int:
    lo, hi = SEASONS[season]
    import datetime

    return (datetime.date.fromisoformat(hi) - datetime.date.fromisoformat(lo)).days + 1


def gear_utilization(t: Tables) -> DataFrame:
    """Unit-days booked per item and season, and their share of stock x season days."""
    lines = booked_lines(t)
    parts = []
    for season, (lo, hi) in SEASONS.items():
        first = F.lit(lo).cast("date")
        after_last = F.date_add(F.lit(hi).cast("date"), 1)
        overlap = F.datediff(F.least(F.col("return_date"), after_last), F.greatest(F.col("start_date"), first))
        parts.append(
            lines.select(
                "equipment_id",
                F.lit(season).alias("season"),
                (F.col("quantity") * F.greatest(overlap, F.lit(0))).alias("unit_days"),
            )
        )
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    per_item = unioned.groupBy("equipment_id", "season").agg(F.sum("unit_days").alias("unit_days")).where(
        F.col("unit_days") > 0
    )
    n_days = F.when(F.col("season") == 1, F.lit(season_days(1))).otherwise(F.lit(season_days(2)))
    util = F.when(
        F.col("stock").isNotNull() & (F.col("stock") != 0),
        F.col("unit_days").cast("double") / (F.col("stock") * n_days).cast("double"),
    )
    return per_item.join(t.gear.select("equipment_id", "stock"), "equipment_id", "left").select(
        "equipment_id", F.col("season").cast("int").alias("season"), "unit_days", util.alias("utilization")
    )


def _gear_utilization_sql() -> str:
    (a1, b1), (a2, b2) = SEASONS[1], SEASONS[2]
    parts = []
    for s, (a, b) in ((1, (a1, b1)), (2, (a2, b2))):
        parts.append(
            f"SELECT l.equipment_id, {s} AS season, l.quantity * greatest(0, "
            f"least(r.return_date, DATE '{b}' + 1) - greatest(r.start_date, DATE '{a}')) AS ud "
            f"FROM acc_line l JOIN acc_rental r USING (rental_id)"
        )
    return ACCEPTED_SQL + f"""
, u AS ({' UNION ALL '.join(parts)}),
  per AS (SELECT equipment_id, season, sum(ud) AS unit_days FROM u GROUP BY 1, 2 HAVING sum(ud) > 0)
SELECT p.equipment_id, CAST(p.season AS INT) AS season, p.unit_days,
       CASE WHEN g.stock IS NOT NULL AND g.stock <> 0 THEN
         CAST(p.unit_days AS DOUBLE) / (g.stock * CASE WHEN p.season = 1 THEN {season_days(1)} ELSE {season_days(2)} END)
       END AS utilization
FROM per p LEFT JOIN gear g USING (equipment_id)
"""


GEAR_UTILIZATION_SQL = _gear_utilization_sql()


def weekly_category_demand(t: Tables) -> DataFrame:
    """Units and bookings per category per week of booking start (weeks start on Monday)."""
    rentals = accepted_rentals(t)
    lines = category_lines(t, accepted_lines(t, rentals)).join(rentals.select("rental_id", "start_date"), "rental_id")
    return lines.groupBy(
        F.date_trunc("week", F.col("start_date")).cast("date").alias("week_start"), "category"
    ).agg(F.sum("quantity").alias("units"), F.countDistinct("rental_id").alias("rentals"))


WEEKLY_CATEGORY_DEMAND_SQL = ACCEPTED_SQL + _CATEGORY_LINE_SQL + """
SELECT CAST(date_trunc('week', r.start_date) AS DATE) AS week_start, c.category,
       sum(c.quantity) AS units, count(DISTINCT c.rental_id) AS rentals
FROM cat_line c JOIN acc_rental r USING (rental_id) GROUP BY 1, 2
"""


def category_pairs(t: Tables) -> DataFrame:
    """How many bookings hold each pair of categories.

    Each booking's set of categories is packed into a 6-bit mask (one
    aggregation per booking), bookings are counted per mask (at most 64
    groups), and only then are the masks unfolded into pairs.
    """
    index = F.array_position(F.array(*[F.lit(c) for c in CATEGORIES]), F.col("category")) - 1
    per_rental = (
        category_lines(t)
        .select("rental_id", F.pow(F.lit(2), index).cast("bigint").alias("bit"))
        .groupBy("rental_id")
        .agg(F.bit_or("bit").alias("mask"))
    )
    masks = per_rental.groupBy("mask").agg(F.count(F.lit(1)).alias("rentals"))
    pairs = []
    for i, a in enumerate(CATEGORIES):
        for j, b in enumerate(CATEGORIES):
            if i < j:
                lo, hi = sorted((a, b))
                pairs.append(F.struct(F.lit(lo).alias("a"), F.lit(hi).alias("b"), F.lit((1 << i) | (1 << j)).alias("m")))
    unfolded = masks.select("rentals", F.explode(F.array(*pairs)).alias("p")).where(
        (F.col("mask").bitwiseAND(F.col("p.m"))) == F.col("p.m")
    )
    return unfolded.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("rentals").alias("rentals")
    )


CATEGORY_PAIRS_SQL = ACCEPTED_SQL + _CATEGORY_LINE_SQL + """
, rc AS (SELECT DISTINCT rental_id, category FROM cat_line)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS rentals
FROM rc a JOIN rc b ON a.rental_id = b.rental_id AND a.category < b.category
GROUP BY 1, 2
"""


def top_items_per_category(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` most rented items of each category by units (ties: lower item id)."""
    units = category_lines(t).groupBy("category", "equipment_id").agg(F.sum("quantity").alias("units"))
    # One row per item: the window sorts at most the item catalogue of one category.
    ranked = units.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("category").orderBy(F.desc("units"), F.asc("equipment_id"))).cast("int"),
    )
    return ranked.where(F.col("rank") <= k).select("category", "rank", "equipment_id", "units")


def top_items_per_category_sql(k: int = 5) -> str:
    return ACCEPTED_SQL + _CATEGORY_LINE_SQL + f"""
SELECT category, rank, equipment_id, units FROM (
  SELECT category, equipment_id, sum(quantity) AS units,
         CAST(row_number() OVER (PARTITION BY category ORDER BY sum(quantity) DESC, equipment_id) AS INT) AS rank
  FROM cat_line GROUP BY 1, 2
) WHERE rank <= {int(k)}
"""
