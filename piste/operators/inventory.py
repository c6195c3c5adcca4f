"""Stock: opening stock, units rented out and units put back by returns.

A valid return puts back every accepted line of its rental that was inserted
at or before the return's time stamp; a second return of the same rental puts
them back again. Sums per item use partial (map-side) aggregation, so an item
found in a large share of all lines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piste.operators.acceptance import ACCEPTED_SQL, accepted_lines, accepted_rentals, valid_returns
from piste.operators.copies import deal
from piste.sources.tables import Tables


def return_movements(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (distinct return, line put back): time, rental, item, units and copies.

    Identical return rows are counted first, so a return recorded many times
    is joined to its lines once; ``copies`` says how many times it puts the
    units back.
    """
    counted = returns.groupBy("rental_id", "time_stamp").agg(F.count(F.lit(1)).alias("copies"))
    return (
        counted.join(lines.select("rental_id", "equipment_id", "quantity", "inserted_at"), "rental_id")
        .where(F.col("inserted_at") <= F.col("time_stamp"))
        .select("time_stamp", "rental_id", "equipment_id", "quantity", "copies")
    )


def with_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Each line with ``returns``: the distinct times at which its rental came back after it, and the copies of each.

    So one pass over the lines gives the units taken and those brought back.
    """
    times = returns.groupBy("rental_id", "time_stamp").agg(F.count(F.lit(1)).alias("copies"))
    times = times.groupBy("rental_id").agg(F.collect_list(F.struct("time_stamp", "copies")).alias("returns"))
    later = F.filter("returns", lambda back: back["time_stamp"] >= F.col("inserted_at"))
    none = F.array().cast("array<struct<time_stamp:timestamp_ntz,copies:bigint>>")
    return lines.join(times, "rental_id", "left").withColumn("returns", F.coalesce(later, none))


def _units_by_item(df: DataFrame, name: str) -> DataFrame:
    units = F.col("quantity") * F.col("copies") if "copies" in df.columns else F.col("quantity")
    return df.groupBy("equipment_id").agg(F.sum(units).alias(name))


def stock_after_rentals(t: Tables) -> DataFrame:
    """Stock of every item after all accepted lines, before any return; never clamped."""
    rented = _units_by_item(accepted_lines(t), "_rented")
    return t.gear.select("equipment_id", "stock").join(rented, "equipment_id", "left").select(
        "equipment_id", (F.col("stock") - F.coalesce(F.col("_rented"), F.lit(0))).alias("stock")
    )


STOCK_AFTER_RENTALS_SQL = ACCEPTED_SQL + """
SELECT g.equipment_id, g.stock - coalesce(r.units, 0) AS stock
FROM gear g LEFT JOIN (SELECT equipment_id, sum(quantity) AS units FROM acc_line GROUP BY 1) r
  USING (equipment_id)
"""


def returned_units(t: Tables) -> DataFrame:
    """Units of each item put back by valid returns; items with none give no row."""
    rentals = accepted_rentals(t)
    moved = return_movements(valid_returns(t, rentals), accepted_lines(t, rentals))
    return _units_by_item(moved, "returned_units").where(F.col("returned_units") > 0)


RETURNED_UNITS_SQL = ACCEPTED_SQL + """
SELECT l.equipment_id, sum(l.quantity) AS returned_units
FROM acc_return r JOIN acc_line l ON l.rental_id = r.rental_id AND l.inserted_at <= r.time_stamp
GROUP BY 1 HAVING sum(l.quantity) > 0
"""


def stock_levels(
    t: Tables, as_of: str | None = None, rentals: DataFrame | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Opening stock, units rented, units returned and stock, per gear row.

    With ``as_of`` only lines inserted and returns recorded at or before it count.
    """
    rentals = accepted_rentals(t) if rentals is None else rentals
    lines = accepted_lines(t, rentals) if lines is None else lines
    returns = valid_returns(t, rentals)
    if as_of is not None:
        cut = F.lit(as_of).cast("timestamp_ntz")
        lines = lines.where(F.col("inserted_at") <= cut)
        returns = returns.where(F.col("time_stamp") <= cut)
    times_back = F.aggregate("returns", F.lit(0).cast("bigint"), lambda total, back: total + back["copies"])
    units = with_returns(lines, returns).groupBy("equipment_id").agg(
        F.sum("quantity").alias("rented_units"), F.sum(F.col("quantity") * times_back).alias("returned_units")
    )
    return (
        t.gear.select("equipment_id", F.col("stock").alias("opening_stock"))
        .join(units, "equipment_id", "left")
        .select(
            "equipment_id",
            "opening_stock",
            F.coalesce("rented_units", F.lit(0)).alias("rented_units"),
            F.coalesce("returned_units", F.lit(0)).alias("returned_units"),
        )
        .withColumn("stock", F.col("opening_stock") - F.col("rented_units") + F.col("returned_units"))
    )


def stock_on_hand(t: Tables, out_path: str | None = None) -> DataFrame:
    """Current stock of every item; optionally writes the stock table."""
    stock = stock_levels(t)
    if out_path is not None:
        stock.write.mode("overwrite").parquet(out_path)
    return stock


def _stock_sql(line_cut: str = "", return_cut: str = "") -> str:
    return ACCEPTED_SQL + f"""
, l AS (SELECT * FROM acc_line WHERE TRUE {line_cut}),
  r AS (SELECT * FROM acc_return WHERE TRUE {return_cut}),
  rented AS (SELECT equipment_id, sum(quantity) AS units FROM l GROUP BY 1),
  returned AS (SELECT l.equipment_id, sum(l.quantity) AS units
               FROM r JOIN l ON l.rental_id = r.rental_id AND l.inserted_at <= r.time_stamp GROUP BY 1)
SELECT g.equipment_id, g.stock AS opening_stock,
       coalesce(rented.units, 0) AS rented_units, coalesce(returned.units, 0) AS returned_units,
       g.stock - coalesce(rented.units, 0) + coalesce(returned.units, 0) AS stock
FROM gear g LEFT JOIN rented USING (equipment_id) LEFT JOIN returned USING (equipment_id)
"""


STOCK_ON_HAND_SQL = _stock_sql()


def stock_at_time(t: Tables, as_of: str) -> DataFrame:
    """Stock of every item at ``as_of``, from lines and returns recorded up to then."""
    return stock_levels(t, as_of).select("equipment_id", "stock")


def stock_at_time_sql(as_of: str) -> str:
    inner = _stock_sql(
        f"AND inserted_at <= TIMESTAMP '{as_of}'", f"AND time_stamp <= TIMESTAMP '{as_of}'"
    )
    return f"SELECT equipment_id, stock FROM ({inner})"


def running_stock(movements: DataFrame, opening: DataFrame, keys: tuple[str, ...] = ("equipment_id",)) -> DataFrame:
    """Stock after each movement, in (at_time, kind, rental_id) order per item.

    ``movements`` has ``equipment_id, at_time, kind, rental_id, delta, copies``; those without a time count as the
    first, and are not returned.
    With more ``keys`` in both tables, each of their values starts from its own ``opening_stock``.
    Identical movements are merged first (their order among themselves does
    not matter), and ``stock_after`` is the lowest level the merged group
    reaches: after its first copy when it adds stock, after its last when it
    takes stock out.

    The running sum has two levels: movements are cut into chunks of one hour, the chunks' totals give each chunk its
    start (a window over one row per chunk), and only the movements of one chunk are sorted together. So a busy item
    is spread over many tasks. Movements are dealt out by chunk before they are merged, and both levels read that one
    shuffle.
    """
    chunk = [*keys, "_chunk"]
    hour = F.coalesce(F.date_trunc("hour", F.col("at_time")), F.timestamp_seconds(F.lit(0)))
    dealt = deal(movements.withColumn("_chunk", hour), *chunk)
    merged = dealt.groupBy(*chunk, "at_time", "kind", "rental_id", "delta").agg(F.sum("copies").alias("copies"))
    moved = merged.withColumn("_moved", F.col("delta") * F.col("copies"))
    totals = moved.groupBy(*chunk).agg(F.sum("_moved").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    starts = totals.select(*chunk, before.alias("_before")).join(opening, [*keys])
    within = Window.partitionBy(*chunk).orderBy("at_time", "kind", "rental_id").rowsBetween(Window.unboundedPreceding, 0)
    after = F.col("opening_stock") + F.col("_before") + F.sum("_moved").over(within)
    lowest = F.when(F.col("delta") >= 0, after - F.col("_moved") + F.col("delta")).otherwise(after)
    running = moved.join(starts, chunk).select(
        *keys, "at_time", "kind", "rental_id", "delta", "copies", lowest.alias("stock_after")
    )
    return running.where(F.col("at_time").isNotNull())


def stock_movements(t: Tables) -> DataFrame:
    """Signed stock movements: lines out at ``inserted_at`` (kind 0), returns in (kind 1), with copies."""
    rentals = accepted_rentals(t)

    def move(at_time, kind: int, delta, copies):
        return F.struct(at_time.alias("at_time"), F.lit(kind).alias("kind"), delta.alias("delta"), copies.alias("copies"))

    out = move(F.col("inserted_at"), 0, -F.col("quantity"), F.lit(1).cast("bigint"))
    back = F.transform("returns", lambda row: move(row["time_stamp"], 1, F.col("quantity"), row["copies"]))
    lines = with_returns(accepted_lines(t, rentals), valid_returns(t, rentals))
    moves = lines.select("equipment_id", "rental_id", F.explode(F.concat(F.array(out), back)).alias("move"))
    return moves.select("equipment_id", "move.at_time", "move.kind", "rental_id", "move.delta", "move.copies")


def stock_underflow(t: Tables) -> DataFrame:
    """Per item, the first movement that takes its stock below zero."""
    opening = t.gear.where(F.col("stock").isNotNull()).select("equipment_id", F.col("stock").alias("opening_stock"))
    running = running_stock(stock_movements(t).join(opening.select("equipment_id"), "equipment_id", "left_semi"), opening)
    first = F.min(F.struct("at_time", "kind", "rental_id", "stock_after")).alias("m")
    return (
        running.where(F.col("stock_after") < 0)
        .groupBy("equipment_id")
        .agg(first)
        .select("equipment_id", "m.at_time", "m.rental_id", "m.stock_after")
    )


STOCK_UNDERFLOW_SQL = ACCEPTED_SQL + """
, mv AS (
  SELECT equipment_id, inserted_at AS at_time, 0 AS kind, rental_id, -quantity AS delta FROM acc_line
  UNION ALL
  SELECT l.equipment_id, r.time_stamp, 1, r.rental_id, l.quantity
  FROM acc_return r JOIN acc_line l ON l.rental_id = r.rental_id AND l.inserted_at <= r.time_stamp
),
run AS (
  SELECT mv.*, g.stock + sum(delta) OVER (PARTITION BY mv.equipment_id ORDER BY at_time, kind, rental_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock_after
  FROM mv JOIN gear g ON g.equipment_id = mv.equipment_id AND g.stock IS NOT NULL
)
SELECT equipment_id, at_time, rental_id, stock_after FROM (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY at_time, kind, rental_id, stock_after) AS rn
  FROM run WHERE stock_after < 0
) WHERE rn = 1
"""
