"""Table maintenance: updates, deletes and merges that return the new table contents.

Parquet tables take no UPDATE, DELETE or MERGE, so each change is a query
over the current snapshot; the caller writes the result to a new folder.
Updates by key are joins against the (small) set of changed keys, and
deletes are anti-joins, so the untouched rows pass through unchanged.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piste.functions import enum_key
from piste.operators.acceptance import ACCEPTED_SQL, accepted_rentals
from piste.operators.copies import deal_by_booking
from piste.operators.ids import assign_ids
from piste.operators.inventory import STOCK_ON_HAND_SQL, stock_levels
from piste.operators.quality import email_groups
from piste.schema import CATEGORIES, EVENT_TYPES
from piste.sources.tables import Tables

DIGIT_STEP = 10_000_000  # room for the items of one category digit


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows matching ``cond``; other rows keep their values."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_join(target: DataFrame, source: DataFrame, keys: list[str], assignments: dict[str, Column]) -> DataFrame:
    """Set target columns from ``source`` rows with the same key; unmatched rows stay as they are.

    ``source`` holds one row per key (reduce it first, for example with a
    ``groupBy``); ``assignments`` are expressions over its columns.
    """
    values = source.select(*keys, *[expr.alias(f"_new_{c}") for c, expr in assignments.items()]).withColumn(
        "_matched", F.lit(True)
    )
    joined = target.join(values, keys, "left")
    return joined.select(
        *[
            F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in target.columns
        ]
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def replace_by_key(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Drop every target row whose key is in ``rows``, then add ``rows``."""
    return target.join(rows.select(*keys).distinct(), keys, "left_anti").unionByName(rows.select(*target.columns))


def assign_store_managers(t: Tables, out_path: str | None = None) -> DataFrame:
    """Give stores without a manager the lowest-id manager working there."""
    managers = (
        t.staff.where(F.col("manager_id").isNull() & F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(F.min("employee_id").alias("_manager"))
    )
    shops = t.shop.join(managers, "shop_id", "left").select(
        "shop_id", "shop_name", F.coalesce(F.col("manager_id"), F.col("_manager")).alias("manager_id"), "maintenance_cost"
    )
    if out_path is not None:
        shops.write.mode("overwrite").parquet(out_path)
    return shops


ASSIGN_STORE_MANAGERS_SQL = """
SELECT s.shop_id, s.shop_name,
       coalesce(s.manager_id, (SELECT min(e.employee_id) FROM staff e
                               WHERE e.manager_id IS NULL AND e.shop_id = s.shop_id)) AS manager_id,
       s.maintenance_cost
FROM shop s
"""


def gear_with_current_stock(t: Tables) -> DataFrame:
    """The item table with each tracked item's stock set to what is on hand."""
    on_hand = stock_levels(t).groupBy("equipment_id").agg(F.min("stock").alias("on_hand"))
    return update_join(t.gear, on_hand, ["equipment_id"], {"stock": F.col("on_hand")})


GEAR_WITH_CURRENT_STOCK_SQL = f"""
WITH s AS ({STOCK_ON_HAND_SQL})
SELECT g.* REPLACE ((SELECT min(s.stock) FROM s WHERE s.equipment_id = g.equipment_id) AS stock) FROM gear g
"""


def clean_return_log(t: Tables) -> DataFrame:
    """The recorded events without those of no known type, and the others in declared spelling."""
    key = enum_key(F.col("event_type"))
    known = delete_where(t.return_log, key.isNull() | ~key.isin(*EVENT_TYPES))
    return update_where(known, F.col("event_type") != key, {"event_type": key})


CLEAN_RETURN_LOG_SQL = """
SELECT time_stamp, rental_id, upper(rtrim(event_type)) AS event_type FROM return_log
WHERE upper(rtrim(event_type)) IN ('RENTAL', 'RETURN', 'PAYMENT')
"""

# Parent tables and the child columns that block deleting one of their rows.
BLOCKING_CHILDREN = {
    "shop": (("staff", "shop_id", "shop_id"),),
    "renter": (("rental", "customer_id", "customer_id"),),
    "staff": (("rental", "employee_id", "employee_id"), ("rating", "employee_id", "employee_id")),
    "gear": (("rental_line", "equipment_id", "equipment_id"),),
    "rental": (("rental_line", "rental_id", "rental_id"), ("rating", "rental_id", "rental_id")),
}


def delete_restrict_report(t: Tables) -> DataFrame:
    """Parent rows whose deletion is blocked, with the number of blocking child rows."""
    frames = []
    for parent, children in BLOCKING_CHILDREN.items():
        parent_key = children[0][2]
        counts = functools.reduce(
            lambda a, b: a.unionByName(b),
            [
                getattr(t, child)
                .where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("parent_key"))
                .agg(F.count(F.lit(1)).alias("n"))
                for child, col, _ in children
            ],
        )
        present = getattr(t, parent).select(F.col(parent_key).alias("parent_key")).distinct()
        frames.append(
            counts.groupBy("parent_key")
            .agg(F.sum("n").alias("blocking_rows"))
            .join(present, "parent_key", "left_semi")
            .select(F.lit(parent).alias("parent_table"), "parent_key", "blocking_rows")
        )
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def _delete_restrict_report_sql() -> str:
    parts = []
    for parent, children in BLOCKING_CHILDREN.items():
        pk = children[0][2]
        union = " UNION ALL ".join(f"SELECT {col} AS k FROM {child} WHERE {col} IS NOT NULL" for child, col, _ in children)
        parts.append(
            f"SELECT '{parent}' AS parent_table, k AS parent_key, count(*) AS blocking_rows FROM ({union}) c "
            f"WHERE k IN (SELECT {pk} FROM {parent}) GROUP BY k"
        )
    return "\nUNION ALL\n".join(parts)


DELETE_RESTRICT_REPORT_SQL = _delete_restrict_report_sql()


def deletable_rentals(t: Tables) -> DataFrame:
    """Accepted rentals that nothing blocks: no line and no rating row names them."""
    return (
        accepted_rentals(t)
        .join(deal_by_booking(t.rental_line.select("rental_id")), "rental_id", "left_anti")
        .join(t.rating.select("rental_id"), "rental_id", "left_anti")
        .select("rental_id")
    )


def delete_rentals_cascade(t: Tables, out_dir: str | None = None, log: DataFrame | None = None) -> DataFrame:
    """Delete the bookings nothing blocks, with their log events.

    Returns one row per deleted booking with the number of log rows removed
    with it (its RENTAL event and its recorded events). With ``out_dir``,
    writes ``rental`` without the deleted bookings and ``log`` without their
    events (``log`` defaults to the recorded events plus derived RENTAL events).
    """
    deleted = deletable_rentals(t)
    recorded = (
        t.return_log.where(enum_key(F.col("event_type")).isin(*EVENT_TYPES))
        .groupBy("rental_id")
        .agg(F.count(F.lit(1)).alias("_recorded"))
    )
    result = deleted.join(recorded, "rental_id", "left").select(
        "rental_id", (F.lit(1) + F.coalesce("_recorded", F.lit(0))).alias("removed_log_rows")
    )
    if out_dir is not None:
        from piste.operators.events import event_log

        log = event_log(t) if log is None else log
        t.rental.join(deleted, "rental_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/rental")
        log.join(deleted, "rental_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/log")
    return result


DELETE_RENTALS_CASCADE_SQL = ACCEPTED_SQL + """
SELECT r.rental_id,
       1 + (SELECT count(*) FROM return_log x WHERE x.rental_id = r.rental_id
            AND upper(rtrim(x.event_type)) IN ('RENTAL', 'RETURN', 'PAYMENT')) AS removed_log_rows
FROM acc_rental r
WHERE r.rental_id NOT IN (SELECT rental_id FROM rental_line)
  AND r.rental_id NOT IN (SELECT rental_id FROM rating)
"""


def merge_duplicate_renters(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Merge customers sharing an email (ignoring case and accents) into the lowest id.

    Returns ``old_customer_id, new_customer_id, rentals_moved``. With
    ``out_dir``, writes ``renter`` without the merged members and ``rental``
    with their bookings re-pointed to the survivor.
    """
    groups = email_groups(t)
    survivor = groups.groupBy("email_key").agg(F.min("customer_id").alias("new_customer_id"))
    moves = (
        groups.join(survivor, "email_key")
        .where(F.col("customer_id") != F.col("new_customer_id"))
        .select(F.col("customer_id").alias("old_customer_id"), "new_customer_id")
        .distinct()
    )
    rentals_per_customer = (
        t.rental.dropDuplicates(["rental_id"]).groupBy(F.col("customer_id").alias("old_customer_id")).agg(
            F.count(F.lit(1)).alias("rentals_moved")
        )
    )
    result = moves.join(rentals_per_customer, "old_customer_id", "left").select(
        "old_customer_id", "new_customer_id", F.coalesce("rentals_moved", F.lit(0)).alias("rentals_moved")
    )
    if out_dir is not None:
        t.renter.join(moves.select(F.col("old_customer_id").alias("customer_id")), "customer_id", "left_anti").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/renter")
        mapping = moves.select(F.col("old_customer_id").alias("customer_id"), "new_customer_id")
        t.rental.join(mapping, "customer_id", "left").select(
            "rental_id",
            F.coalesce("new_customer_id", "customer_id").alias("customer_id"),
            "start_date",
            "return_date",
            "employee_id",
        ).write.mode("overwrite").parquet(f"{out_dir}/rental")
    return result


def change_key(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the values of a key column that ``mapping`` lists as ``old`` by their ``new`` one, all at once."""
    m = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    joined = df.join(m, df[column] == m["_old"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_new"), F.col(column))).select(*df.columns)


def cascade_key_update(t: Tables, table: str, mapping: DataFrame) -> Tables:
    """Change parent keys (``old``, ``new`` columns) and every declared reference to them."""
    from piste.schema import PRIMARY_KEYS, REFERENCES

    changes = {table: change_key(getattr(t, table), PRIMARY_KEYS[table][0], mapping)}
    for child, col, parent, _ in REFERENCES:
        if parent == table:
            changes[child] = change_key(changes.get(child, getattr(t, child)), col, mapping)
    return t.replace(**changes)


def renumber_gear(t: Tables, new_lines: DataFrame, counts: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Give every item an id that starts with its category's digit, and change all references to it.

    The digit is the category's place in ``CATEGORIES``, or the next one for any other category; items of a digit are
    numbered by their old id. ``new_lines`` and ``counts`` are the delivered lines and the stock count, which name
    items, too. Returns ``old_id, new_id, moved_rows``; with ``out_dir``, writes the item table and the four tables
    that refer to it with the new ids.
    """
    place = F.array_position(F.array(*map(F.lit, CATEGORIES)), enum_key(F.col("category")))
    digit = F.when(place > 0, place).otherwise(len(CATEGORIES) + 1)
    items = assign_ids(t.gear.select("equipment_id", digit.alias("digit")), [F.col("digit"), F.col("equipment_id")], "n")
    firsts = items.groupBy("digit").agg(F.min("n").alias("first"))  # one row per digit
    new_id = F.col("digit") * DIGIT_STEP + F.col("n") - F.col("first") + 1
    mapping = items.join(F.broadcast(firsts), "digit").select(F.col("equipment_id").alias("old"), new_id.alias("new"))
    referring = {
        "gear_price_change": t.gear_price_change,
        "rental_line": t.rental_line,
        "new_rental_line": new_lines,
        "stock_count": counts,
    }
    named = [df.groupBy(F.col("equipment_id").alias("old")).count() for df in referring.values()]
    moved = functools.reduce(DataFrame.unionByName, named).groupBy("old").agg(F.sum("count").alias("moved"))
    if out_dir is not None:
        for name, df in {"gear": t.gear, **referring}.items():
            change_key(df, "equipment_id", mapping).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return mapping.join(moved, "old", "left").select(
        F.col("old").alias("old_id"), F.col("new").alias("new_id"), F.coalesce("moved", F.lit(0)).alias("moved_rows")
    )


RENUMBER_GEAR_SQL = f"""
WITH item AS (
  SELECT equipment_id, coalesce(nullif(list_position({list(CATEGORIES)}, upper(rtrim(category))), 0),
                                {len(CATEGORIES) + 1}) AS digit
  FROM gear
),
ref AS (
  SELECT equipment_id FROM gear_price_change UNION ALL SELECT equipment_id FROM rental_line
  UNION ALL SELECT equipment_id FROM new_rental_line UNION ALL SELECT equipment_id FROM stock_count
)
SELECT equipment_id AS old_id,
       digit * {DIGIT_STEP} + row_number() OVER (PARTITION BY digit ORDER BY equipment_id) AS new_id,
       (SELECT count(*) FROM ref WHERE ref.equipment_id = item.equipment_id) AS moved_rows
FROM item
"""


def current_gear_catalog(t: Tables, as_of: str | None = None, out_path: str | None = None) -> DataFrame:
    """Each item with its latest price as of ``as_of`` (default: the latest change)."""
    changes = t.gear_price_change.where(F.col("price_per_day").isNotNull())
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = changes.groupBy("equipment_id").agg(F.max(F.struct("changed_at", "price_per_day")).alias("c"))
    catalog = t.gear.join(latest, "equipment_id", "left").select(
        "equipment_id",
        "category",
        "brand",
        "size",
        F.coalesce(F.col("c.price_per_day"), F.col("price_per_day")).alias("price_per_day"),
        "stock",
        F.col("c.changed_at").alias("last_changed_at"),
    )
    if out_path is not None:
        catalog.write.mode("overwrite").parquet(out_path)
    return catalog


def current_gear_catalog_sql(as_of: str | None = None) -> str:
    cut = f"AND changed_at <= TIMESTAMP '{as_of}'" if as_of else ""
    return f"""
WITH c AS (
  SELECT equipment_id, changed_at, price_per_day,
         row_number() OVER (PARTITION BY equipment_id ORDER BY changed_at DESC, price_per_day DESC) AS rn
  FROM gear_price_change WHERE price_per_day IS NOT NULL {cut}
)
SELECT g.equipment_id, g.category, g.brand, g.size, coalesce(c.price_per_day, g.price_per_day) AS price_per_day,
       g.stock, c.changed_at AS last_changed_at
FROM gear g LEFT JOIN c ON c.equipment_id = g.equipment_id AND c.rn = 1
"""


def _merge_duplicate_renters_sql() -> str:
    from piste.operators.quality import DUPLICATE_EMAILS_SQL

    return f"""
WITH d AS ({DUPLICATE_EMAILS_SQL}),
s AS (SELECT email_key, min(customer_id) AS new_customer_id FROM d GROUP BY 1),
m AS (SELECT DISTINCT d.customer_id AS old_customer_id, s.new_customer_id
      FROM d JOIN s USING (email_key) WHERE d.customer_id <> s.new_customer_id),
r AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM rental) GROUP BY 1)
SELECT m.old_customer_id, m.new_customer_id, coalesce(r.n, 0) AS rentals_moved
FROM m LEFT JOIN r ON r.customer_id = m.old_customer_id
"""


MERGE_DUPLICATE_RENTERS_SQL = _merge_duplicate_renters_sql()
