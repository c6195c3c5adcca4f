"""Applying batches of new activity to existing tables, all or nothing.

A batch is the bookings, lines and returns delivered on one day. Every declared rule is checked against the tables that
the batches accepted before it left; one violation rejects the whole batch, and then it changes nothing. What accepted
batches change is added to a ledger as one run: their rows, the new prices of bookings that gained a line, the stock of
the items they moved, and their log events after the last id. Readers see all of it or none.

What may speak against a batch is counted for all delivered days at once. Only these counts, a few for each day, are
weighed day by day. Of the existing activity only bookings that the batches name are looked at.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from piste.functions import enum_key
from piste.operators.acceptance import LINE_COLUMNS, accepted_lines, accepted_rentals, priced_gear, recorded_events
from piste.operators.billing import payments_from_lines, rental_payments
from piste.operators.events import log_events, number_events, payment_events, rental_events
from piste.operators.inventory import running_stock, stock_levels
from piste.operators.quality import row_rules
from piste.session import checkpoint_dir
from piste.sources.ledger import Ledger
from piste.sources.tables import Tables

LINE_KEY = ["rental_id", "equipment_id"]
ACTIVITY = ("rental", "rental_line", "return_log")
RULES = (
    *[("rental", rule) for rule in ("not_null", "domain", "primary_key", "foreign_key")],
    *[("rental_line", rule) for rule in ("not_null", "domain", "primary_key", "foreign_key")],
    *[("return_log", rule) for rule in ("not_null", "enum", "foreign_key")],
    ("gear", "stock_underflow"),
)
OPENING = "base"  # the ledger's first run, which sorts before those of batches


@dataclass(frozen=True)
class Deliveries:
    """New activity in daily batches: bookings, lines and returns, each row with its ``batch_day``."""

    rental: DataFrame
    rental_line: DataFrame
    return_log: DataFrame

    def on(self, days: list[dt.date]) -> Deliveries:
        return Deliveries(*[getattr(self, name).where(F.col("batch_day").isin(days)) for name in ACTIVITY])

    def days(self) -> list[dt.date]:
        """The days with a row, in order."""
        days = functools.reduce(DataFrame.union, [getattr(self, name).select("batch_day") for name in ACTIVITY])
        return sorted(row.batch_day for row in days.distinct().collect())

    def added_to(self, t: Tables) -> Tables:
        """The tables with the delivered rows."""
        return t.replace(**{name: getattr(t, name).unionByName(getattr(self, name).drop("batch_day")) for name in ACTIVITY})


def load_deliveries(spark: SparkSession, folder: str) -> Deliveries:
    names = ("new_rental", "new_rental_line", "new_return")
    return Deliveries(*[spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in names])


def booking_arrival(t: Tables) -> DataFrame:
    """Each rental row with ``_arrival``: the day it was booked, as far as the tables tell.

    Bookings carry no creation time, and lines are often entered before the
    start date, so a booking counts as arrived on its start date or on the
    day of its first line, whichever is earlier.
    """
    first_line = t.rental_line.groupBy("rental_id").agg(F.to_date(F.min("inserted_at")).alias("_first_line"))
    return t.rental.join(first_line, "rental_id", "left").select(
        *t.rental.columns, F.least(F.col("start_date"), F.col("_first_line")).alias("_arrival")
    )


def split_window(t: Tables, start: str, end: str) -> tuple[Tables, Deliveries]:
    """Activity before ``start``, and that in ``[start, end)`` as the batch of ``start``."""
    s_day, e_day = F.lit(start).cast("date"), F.lit(end).cast("date")
    s_ts, e_ts = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    booked, day = booking_arrival(t), F.col("_arrival")

    def parts(rows: DataFrame, at: str, first, last) -> tuple[DataFrame, DataFrame]:
        inside = rows.where((F.col(at) >= first) & (F.col(at) < last))
        return rows.where(F.col(at) < first), inside.withColumn("batch_day", s_day)

    rental, new_rental = parts(booked, "_arrival", s_day, e_day)
    line, new_line = parts(t.rental_line, "inserted_at", s_ts, e_ts)
    returns, new_return = parts(t.return_log, "time_stamp", s_ts, e_ts)
    state = t.replace(rental=rental.drop("_arrival"), rental_line=line, return_log=returns)
    return state, Deliveries(new_rental.drop("_arrival"), new_line, new_return)


def concerned(t: Tables, new: Deliveries) -> Tables:
    """The tables with the activity of only those bookings that the batches name."""
    named = functools.reduce(DataFrame.union, [getattr(new, name).select("rental_id") for name in ACTIVITY]).distinct()
    return t.replace(**{name: getattr(t, name).join(named, "rental_id", "left_semi") for name in ACTIVITY})


def batch_facts(t: Tables, new: Deliveries) -> DataFrame:
    """What may speak against each daily batch: ``batch_day, table_name, rule, needs, conflicts, n``.

    A fact with neither list is a violation. One with ``needs`` is a violation unless the batch of one of those
    days was accepted, one with ``conflicts`` if such a batch was. Rows are counted by day, rule and list, so
    there are few facts however many rows a batch has. A NULL reference breaks no foreign key.
    """
    day, earlier = F.col("batch_day"), F.filter("days", lambda d: d < F.col("batch_day"))
    none = F.lit(None).cast("array<date>")

    def fact(rows: DataFrame, table: str, rule: str, needs=none, conflicts=none) -> DataFrame:
        names = F.lit(table).alias("table_name"), F.lit(rule).alias("rule")
        return rows.select("batch_day", *names, needs.alias("needs"), conflicts.alias("conflicts"))

    def delivered(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.array_sort(F.collect_set("batch_day")).alias("days"))

    def keys(table: str, *key: str) -> list[DataFrame]:
        """Keys that a batch repeats, that the table holds, and that an earlier batch delivered, too."""
        rows = getattr(new, table)
        again = rows.join(delivered(rows, *key), [*key]).where(F.size(earlier) > 0)
        return [
            fact(rows.groupBy("batch_day", *key).count().where("count > 1"), table, "primary_key"),
            fact(rows.join(getattr(t, table).select(*key), [*key], "left_semi"), table, "primary_key"),
            fact(again, table, "primary_key", conflicts=earlier),
        ]

    def strangers(table: str, column: str, known: DataFrame) -> DataFrame:
        return getattr(new, table).where(F.col(column).isNotNull()).join(known.select(column), column, "left_anti")

    accepted, bookings = accepted_rentals(t), delivered(new.rental, "rental_id")
    so_far = F.coalesce(F.filter("days", lambda d: d <= day), F.array().cast("array<date>"))
    facts = [
        *[fact(getattr(new, name).where(broken), name, rule) for name in ACTIVITY for rule, broken in row_rules(name).items()],
        *keys("rental", "rental_id"),
        *keys("rental_line", *LINE_KEY),
        fact(strangers("rental", "customer_id", t.renter), "rental", "foreign_key"),
        fact(strangers("rental", "employee_id", t.staff), "rental", "foreign_key"),
        fact(strangers("rental_line", "equipment_id", priced_gear(t)), "rental_line", "foreign_key"),
        *[
            fact(strangers(name, "rental_id", accepted).join(bookings, "rental_id", "left"), name, "foreign_key", needs=so_far)
            for name in ("rental_line", "return_log")
        ],
    ]
    rows = functools.reduce(DataFrame.unionByName, facts)
    return rows.groupBy("batch_day", "table_name", "rule", "needs", "conflicts").agg(F.count("*").alias("n"))


def decide(days: list[dt.date], facts: list, short: set[dt.date]) -> dict[dt.date, Counter]:
    """Violations of each daily batch by table and rule, given the batches accepted before it.

    ``short`` are days that run out of stock.
    """
    violations: dict[dt.date, Counter] = {}
    for day in days:
        accepted = {d for d, found in violations.items() if not found} | {day}
        found = Counter({("gear", "stock_underflow"): 1} if day in short else {})
        for fact in facts:
            if fact.batch_day == day and (fact.needs is None or not accepted & set(fact.needs)):
                if fact.conflicts is None or accepted & set(fact.conflicts):
                    found[fact.table_name, fact.rule] += fact.n
        violations[day] = found
    return violations


def daily_movements(new: Deliveries, lines: DataFrame) -> DataFrame:
    """Every movement of stock in each batch: ``equipment_id, batch_day, line_day, at_time, kind, rental_id, delta, copies``.

    ``lines`` holds the accepted lines before the first batch, which returns may bring back, too; of other lines,
    ``line_day`` is the batch that delivered them. A line without a time moves when its day begins.
    """
    taken = new.rental_line.where("quantity IS NOT NULL").select("batch_day", *LINE_COLUMNS)
    known = lines.select(F.lit(None).cast("date").alias("line_day"), *LINE_COLUMNS).unionByName(
        taken.withColumnRenamed("batch_day", "line_day")
    )
    back = new.return_log.where(enum_key(F.col("event_type")) == "RETURN").groupBy("batch_day", "rental_id", "time_stamp")
    back = back.agg(F.count("*").alias("copies")).join(known, "rental_id")
    back = back.where("inserted_at <= time_stamp AND (line_day IS NULL OR line_day <= batch_day)")
    at_time = F.coalesce("inserted_at", F.col("batch_day").cast("timestamp_ntz")).alias("at_time")
    out = taken.select(
        "equipment_id", "batch_day", F.col("batch_day").alias("line_day"), at_time, F.lit(0).alias("kind"), "rental_id",
        (-F.col("quantity")).alias("delta"), F.lit(1).cast("bigint").alias("copies"),
    )
    return out.unionByName(
        back.select(
            "equipment_id", "batch_day", "line_day", F.col("time_stamp").alias("at_time"), F.lit(1).alias("kind"), "rental_id",
            F.col("quantity").alias("delta"), "copies",
        )
    )


def first_short_day(moves: DataFrame, stock: DataFrame) -> dt.date | None:
    """The first day on which a movement takes units that are not there, given the ``stock`` before the first batch.

    Units that come back later that day do not help.
    """
    daily = moves.groupBy("equipment_id", "batch_day").agg(F.sum(F.col("delta") * F.col("copies")).alias("units"))
    earlier = Window.partitionBy("equipment_id").orderBy("batch_day").rowsBetween(Window.unboundedPreceding, -1)  # a row a day
    so_far = F.coalesce(F.sum("units").over(earlier), F.lit(0))
    opening = daily.withColumn("so_far", so_far).join(stock, "equipment_id")
    opening = opening.select("equipment_id", "batch_day", (F.col("stock") + F.col("so_far")).alias("opening_stock"))
    levels = running_stock(moves, opening, ("equipment_id", "batch_day"))
    return levels.where("stock_after < 0 AND delta < 0").agg(F.min("batch_day")).first()[0]


def weigh_batches(t: Tables, new: Deliveries, stock: DataFrame) -> tuple[dict[dt.date, Counter], DataFrame]:
    """Violations of each day's batch, and the accepted batches' movements. ``t`` holds what the batches may refer to."""
    checkpoint_dir(t.spark)
    days = new.days()
    facts, short = batch_facts(t, new).collect(), set()
    moves = daily_movements(new, accepted_lines(t)).checkpoint()
    while True:
        violations = decide(days, facts, short)
        accepted = [day for day in days if not violations[day]]
        kept = F.col("batch_day").isin(accepted) & (F.col("line_day").isNull() | F.col("line_day").isin(accepted))
        moved = moves.where(kept)
        day = first_short_day(moved, stock) if accepted else None
        if day is None:
            return violations, moved
        short.add(day)


def open_ledger(t: Tables, books: Ledger, stock: DataFrame) -> None:
    """Begin a ledger with the existing activity, its payments and log, and the ``stock`` of each tracked item."""
    log = number_events(log_events(t))
    books.write(OPENING, {name: getattr(t, name) for name in ACTIVITY} | {"payment": rental_payments(t), "stock": stock} | _log(log, 0))


def _log(log: DataFrame, last: int) -> dict[str, DataFrame]:
    """New log events, and the highest id so far, from which the next run goes on."""
    return {"log": log, "last_log_id": log.agg(F.coalesce(F.max("log_id"), F.lit(last)).alias("log_id"))}


def changes(t: Tables, batch: Deliveries, moves: DataFrame, stock: DataFrame, last_log_id: int) -> dict[str, DataFrame]:
    """The rows that accepted batches add to each table of the ledger; ``t`` holds the activity before them."""
    after = batch.added_to(t)
    rentals = accepted_rentals(after)
    lines = accepted_lines(after, rentals)
    repriced = lines.join(batch.rental_line.select("rental_id"), "rental_id", "left_semi")
    no_item = F.lit(None).cast("bigint").alias("equipment_id")
    events = [
        rental_events(after, rentals.join(batch.rental.select("rental_id"), "rental_id", "left_semi")).select("*", no_item),
        payment_events(after, rentals, lines.join(batch.rental_line.select(*LINE_KEY), LINE_KEY, "left_semi")),
        recorded_events(after.replace(return_log=batch.return_log), rentals).select("*", no_item),
    ]
    moved = moves.groupBy("equipment_id").agg(F.sum(F.col("delta") * F.col("copies")).alias("units"))
    return {
        **{name: getattr(batch, name).drop("batch_day") for name in ACTIVITY},
        "payment": payments_from_lines(repriced, rentals).select("rental_id", "payment_date", "amount"),
        "stock": stock.join(moved, "equipment_id").select("equipment_id", (F.col("stock") + F.col("units")).alias("stock")),
        **_log(number_events(functools.reduce(DataFrame.unionByName, events), last_log_id), last_log_id),
    }


def apply_batches(t: Tables, books: Ledger, new: Deliveries) -> dict[dt.date, Counter]:
    """Weigh daily batches in order and add the accepted ones to an open ledger as one run.

    ``t`` gives the stores, staff, items and customers. Applying the ledger's last batches again replaces their run.
    Returns the violations of each day's batch by table and rule.
    """
    last_day = new.days()[-1:]
    if not last_day:
        return {}
    run = f"day-{last_day[0]}"
    runs = books.runs(before=run)
    if set(books.runs()) - {*runs, run}:
        raise ValueError(f"the ledger holds later batches than {last_day[0]}")
    state = t.replace(**{name: books.read(name, runs).drop("run") for name in ACTIVITY})
    state, stock = concerned(state, new), books.latest("stock", ["equipment_id"], runs)
    violations, moves = weigh_batches(state, new, stock)
    accepted = new.on([day for day, found in violations.items() if not found])
    if not all(violations.values()):
        last_log_id = books.read("last_log_id", runs[-1:]).first().log_id
        books.write(run, changes(state, accepted, moves, stock, last_log_id))
    return violations


def _by_rule(t: Tables, violations: dict[dt.date, Counter]) -> DataFrame:
    rows = [(day, *rule, found[rule], not found) for day, found in violations.items() for rule in RULES]
    schema = "batch_day date, table_name string, rule string, violations bigint, accepted boolean"
    return t.spark.createDataFrame(rows, schema)


def apply_rental_batch(t: Tables, start: str, end: str, out_dir: str | None = None) -> DataFrame:
    """Check the activity of ``[start, end)`` as one batch against that before ``start``.

    Returns a row for each rule: ``batch_day, table_name, rule, violations, accepted``. With ``out_dir`` the state is
    written there as a ledger, and an accepted batch is added to it.
    """
    state, batch = split_window(t, start, end)
    stock = stock_levels(state).where("stock IS NOT NULL").select("equipment_id", "stock")
    if out_dir is None:
        return _by_rule(t, weigh_batches(concerned(state, batch), batch, stock)[0])
    return apply_delivered_batch(state, batch, dt.date.fromisoformat(start), stock.withColumnRenamed("stock", "units"), out_dir)


def apply_delivered_batch(t: Tables, new: Deliveries, day: dt.date, counted: DataFrame, out_dir: str) -> DataFrame:
    """``apply_rental_batch`` for the batch delivered on a day, against all activity in the tables.

    ``counted`` holds the units on the shelves when the batch arrives.
    """
    books = Ledger(t.spark, out_dir)
    open_ledger(t, books, counted.groupBy("equipment_id").agg(F.sum("units").alias("stock")))
    return _by_rule(t, apply_batches(t, books, new.on([day])) or {day: Counter()})


def apply_batches_in_sequence(t: Tables, new: Deliveries, counted: DataFrame, out_dir: str) -> DataFrame:
    """Apply all daily batches in order, each accepted or rejected against what the accepted ones before it left.

    The tables and the units ``counted`` on the shelves begin a ledger under ``out_dir``, and the accepted batches are
    added to it together. A rejected batch changes nothing. Returns ``batch_day, accepted, violations, rentals, lines,
    returns`` for every day with a row.
    """
    books = Ledger(t.spark, out_dir)
    open_ledger(t, books, counted.groupBy("equipment_id").agg(F.sum("units").alias("stock")))
    violations = apply_batches(t, books, new)
    kinds = {"rentals": new.rental, "lines": new.rental_line, "returns": new.return_log}
    rows = [delivered.select("batch_day", F.lit(kind).alias("kind")) for kind, delivered in kinds.items()]
    sizes = functools.reduce(DataFrame.union, rows).groupBy("batch_day").pivot("kind", list(kinds)).count().fillna(0)
    found = [(day, not by_rule, by_rule.total()) for day, by_rule in violations.items()]
    return t.spark.createDataFrame(found, "batch_day date, accepted boolean, violations bigint").join(sizes, "batch_day")
