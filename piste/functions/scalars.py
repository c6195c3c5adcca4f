"""Scalar column functions.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Accent folding, which Spark has no function for, is in
``piste.functions.text``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piste.schema import SEASONS


def enum_key(col: Column) -> Column:
    """The text an enum value is matched on: upper case, trailing blanks removed."""
    return F.upper(F.rtrim(col))


def normalized_enum(col: Column, allowed) -> Column:
    """The declared spelling when ``col`` matches an allowed value, else ``col`` unchanged."""
    key = enum_key(col)
    return F.when(key.isin(*allowed), key).otherwise(col)


def billed_days(rental_start: Column, rental_return: Column) -> Column:
    """Signed whole days from start to return; the same day gives 0."""
    return F.datediff(rental_return, rental_start)


def midnight(day: Column) -> Column:
    """A date as a timestamp without time zone at 00:00."""
    return day.cast(T.TimestampNTZType())


def money_label(amount: Column, symbol: str = "€") -> Column:
    """A scale-2 amount as plain text with the currency sign, such as 530.00€."""
    return F.concat(amount.cast(T.DecimalType(20, 2)).cast("string"), F.lit(symbol))


def round_half_up(value: Column, scale: int, precision: int) -> Column:
    """Round a decimal half away from zero and fix its type."""
    return F.round(value, scale).cast(T.DecimalType(precision, scale))


def season_of(day: Column) -> Column:
    """1 or 2 for a date inside one of the two ski seasons, else NULL."""
    expr = None
    for season, (lo, hi) in SEASONS.items():
        cond = day.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return expr.cast("int")
