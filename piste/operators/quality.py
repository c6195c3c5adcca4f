"""Data-quality checks: the table rules of ``piste.schema`` run as Spark jobs.

Parquet tables enforce neither keys nor NOT NULL, CHECK or foreign keys, so
each rule is a query that returns its violations. Every input row counts,
identical copies included. Checks group or semi-join on the checked columns
only, so each reads a few columns and aggregates map-side before shuffling.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.functions import enum_key, fold_text
from piste.operators.copies import deal
from piste.schema import ENUMS, INT_DOMAINS, PRIMARY_KEYS, RATING_RANGE, REFERENCES, REQUIRED, TEXT_LIMITS
from piste.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def _any_null(cols) -> F.Column:
    return functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_violations(t: Tables) -> DataFrame:
    """Key values held by two or more rows, and per table the count of rows with a NULL key part."""
    frames = []
    for table, keys in PRIMARY_KEYS.items():
        df = getattr(t, table).select(*keys)
        null_part = _any_null(keys)
        dup = (
            df.where(~null_part)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("row_key"),
                "copies",
            )
        )
        nulls = (
            df.where(null_part)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 0)
            .select(F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("row_key"), "copies")
        )
        frames += [dup, nulls]
    return _union(frames)


def _key_violations_sql() -> str:
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        k = ", ".join(keys)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
        anyn = " OR ".join(f"{c} IS NULL" for c in keys)
        key_text = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in keys)
        parts.append(
            f"SELECT '{table}' AS table_name, {key_text} AS row_key, count(*) AS copies FROM {table} "
            f"WHERE {nn} GROUP BY {k} HAVING count(*) > 1"
        )
        parts.append(
            f"SELECT '{table}', CAST(NULL AS VARCHAR), count(*) FROM {table} WHERE {anyn} HAVING count(*) > 0"
        )
    return "\nUNION ALL\n".join(parts)


KEY_VIOLATIONS_SQL = _key_violations_sql()


def _column_counts(df: DataFrame, table: str, conditions: dict[str, F.Column], value_name: str) -> DataFrame:
    """One pass over ``df`` counting rows per condition, unpivoted to (table, column, count > 0)."""
    counts = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(col) for col, cond in conditions.items()])
    pairs = ", ".join(f"'{c}', `{c}`" for c in conditions)
    return counts.selectExpr(f"stack({len(conditions)}, {pairs}) AS (column_name, {value_name})").where(
        F.col(value_name) > 0
    ).select(F.lit(table).alias("table_name"), "column_name", value_name)


def missing_required_values(t: Tables) -> DataFrame:
    """Per table and required column, the rows where it is NULL."""
    return _union(
        [
            _column_counts(getattr(t, table), table, {c: F.col(c).isNull() for c in cols}, "nulls")
            for table, cols in REQUIRED.items()
        ]
    )


MISSING_REQUIRED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS nulls FROM {table} "
    f"WHERE {c} IS NULL HAVING count(*) > 0"
    for table, cols in REQUIRED.items()
    for c in cols
)


def _enum_failure(col: F.Column, allowed) -> F.Column:
    return col.isNotNull() & ~enum_key(col).isin(*allowed)


def enum_violations(t: Tables) -> DataFrame:
    """Each distinct stored value outside its allowed list, with its row count."""
    frames = []
    for (table, column), allowed in ENUMS.items():
        c = F.col(column)
        frames.append(
            getattr(t, table)
            .where(_enum_failure(c, allowed))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        )
    return _union(frames)


ENUM_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS rows "
    f"FROM {table} WHERE {column} IS NOT NULL AND upper(rtrim({column})) NOT IN "
    f"({', '.join(repr(v) for v in allowed)}) GROUP BY {column}"
    for (table, column), allowed in ENUMS.items()
)


def _rating_out_of_range() -> F.Column:
    lo, hi = RATING_RANGE
    r = F.col("rating")
    return r.isNotNull() & ((r < lo) | (r > hi))


def rating_range_violations(t: Tables) -> DataFrame:
    """Rating rows with a score outside 0 to 5; each copy reported."""
    return t.rating.where(_rating_out_of_range()).select("rental_id", "employee_id", "rating")


RATING_RANGE_VIOLATIONS_SQL = """
SELECT rental_id, employee_id, rating FROM rating
WHERE rating IS NOT NULL AND (rating < 0 OR rating > 5)
"""


def _domain_conditions(table: str) -> dict[str, F.Column]:
    conds: dict[str, F.Column] = {}
    for (tb, column), limit in TEXT_LIMITS.items():
        if tb == table:
            conds[column] = F.char_length(F.col(column)) > limit
    for (tb, column), (lo, hi) in INT_DOMAINS.items():
        if tb == table:
            c = F.col(column)
            conds[column] = (c < F.lit(lo)) | (c > F.lit(hi))
    return conds


DOMAIN_TABLES = ("shop", "staff", "gear", "renter", "rental", "rental_line", "rating")


def type_domain_violations(t: Tables) -> DataFrame:
    """Per table and column, rows with over-long text or an integer outside its declared range."""
    return _union(
        [
            _column_counts(getattr(t, table), table, _domain_conditions(table), "violations")
            for table in DOMAIN_TABLES
        ]
    )


def _type_domain_violations_sql() -> str:
    parts = []
    for table in DOMAIN_TABLES:
        for (tb, column), limit in TEXT_LIMITS.items():
            if tb == table:
                parts.append(
                    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS violations "
                    f"FROM {table} WHERE length({column}) > {limit} HAVING count(*) > 0"
                )
        for (tb, column), (lo, hi) in INT_DOMAINS.items():
            if tb == table:
                parts.append(
                    f"SELECT '{table}', '{column}', count(*) FROM {table} "
                    f"WHERE {column} < {lo} OR {column} > {hi} HAVING count(*) > 0"
                )
    return "\nUNION ALL\n".join(parts)


TYPE_DOMAIN_VIOLATIONS_SQL = _type_domain_violations_sql()


def orphan_references(t: Tables) -> DataFrame:
    """Per declared reference, each missing parent key with its number of child rows."""
    frames = []
    for child, column, parent, parent_col in REFERENCES:
        parents = getattr(t, parent).select(F.col(parent_col).alias("missing_id"))
        frames.append(
            getattr(t, child)
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(parents, "missing_id", "left_anti")
            .select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "missing_id", "rows"
            )
        )
    return _union(frames)


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_id, count(*) AS rows "
    f"FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN "
    f"(SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL) GROUP BY {column}"
    for child, column, parent, parent_col in REFERENCES
)


def email_groups(t: Tables) -> DataFrame:
    """``customer_id, email, email_key`` for customers whose folded email matches another customer's."""
    renters = t.renter.where(F.col("email").isNotNull()).select("customer_id", "email").distinct()
    folded = renters.withColumn("_fold", fold_text(F.col("email")))
    groups = (
        folded.groupBy("_fold")
        .agg(F.countDistinct("customer_id").alias("_members"), F.min("email").alias("email_key"))
        .where(F.col("_members") >= 2)
    )
    return folded.join(groups, "_fold").select("customer_id", "email", "email_key")


def duplicate_emails(t: Tables) -> DataFrame:
    """Customers whose emails are equal ignoring case, accents and trailing blanks."""
    return email_groups(t)


def row_rules(table: str) -> dict[str, F.Column]:
    """The rules that each row of a table can break by itself; a condition is true where a row breaks the rule."""
    rules: dict[str, F.Column] = {}
    if table in REQUIRED:
        rules["not_null"] = _any_null(REQUIRED[table])
    enums = [_enum_failure(F.col(column), allowed) for (owner, column), allowed in ENUMS.items() if owner == table]
    if enums:
        rules["enum"] = functools.reduce(lambda a, b: a | b, enums)
    if table == "rating":
        rules["range"] = _rating_out_of_range()
    domain = _domain_conditions(table)
    if domain:
        rules["domain"] = functools.reduce(lambda a, b: a | b, [F.coalesce(broken, F.lit(False)) for broken in domain.values()])
    return rules


def validate_tables(t: Tables, out_path: str | None = None) -> DataFrame:
    """Failing rows per table and rule, each row counted once per rule.

    With ``out_path`` writes one row per failing input row and rule:
    ``table_name, rule, row`` with the row as JSON.
    """
    failing = failing_rows(t)
    if out_path is not None:
        failing.write.mode("overwrite").parquet(out_path)
        # Count from the written rows instead of running the checks again.
        failing = t.spark.read.parquet(out_path)
    return failing.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


# Keyed tables that grow with the business, so that their rows are dealt out before they are checked.
GROWING = ("renter", "rental", "rental_line", "rating")


def failing_rows(t: Tables) -> DataFrame:
    """One row per (input row, rule it breaks): ``table_name, rule, row``."""
    frames = []
    dup_customers = email_groups(t).select("customer_id", F.lit(True).alias("_dup_email")).distinct()
    for table, df in t.items():
        cols = df.columns
        flags: dict[str, F.Column] = {}
        work = df
        if table in PRIMARY_KEYS:
            keys = list(PRIMARY_KEYS[table])
            # Only the (few) repeated keys are joined back, so the join side is small.
            repeated = (
                df.where(~_any_null(keys))
                .groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("_key_rows"))
                .where(F.col("_key_rows") > 1)
            )
            work = (deal(df, *keys) if table in GROWING else df).join(repeated, keys, "left")
            flags["primary_key"] = _any_null(keys) | F.col("_key_rows").isNotNull()
        flags |= row_rules(table)
        if table == "renter":
            work = work.join(dup_customers, "customer_id", "left")
            flags["unique_email"] = F.col("_dup_email").isNotNull()
        refs = [(c, p, pc) for ch, c, p, pc in REFERENCES if ch == table]
        missing_flags = []
        for i, (column, parent, parent_col) in enumerate(refs):
            # The missing values are found on distinct child values first; only
            # that small set is joined back to the child rows.
            parents = getattr(t, parent).select(F.col(parent_col).alias(column))
            missing = (
                df.where(F.col(column).isNotNull())
                .select(column)
                .distinct()
                .join(parents, column, "left_anti")
                .withColumn(f"_missing_{i}", F.lit(True))
            )
            work = work.join(missing, column, "left")
            missing_flags.append(F.col(f"_missing_{i}").isNotNull())
        if missing_flags:
            flags["foreign_key"] = functools.reduce(lambda a, b: a | b, missing_flags)
        row = F.to_json(F.struct(*[F.col(c) for c in cols]))
        rules = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in flags.items()])
        frames.append(
            work.select(F.lit(table).alias("table_name"), F.explode(rules).alias("rule"), row.alias("row")).where(
                F.col("rule").isNotNull()
            )
        )
    return _union(frames)


DUPLICATE_EMAILS_SQL = """
WITH r AS (SELECT DISTINCT customer_id, email, rtrim(lower(strip_accents(email))) AS k
           FROM renter WHERE email IS NOT NULL),
g AS (SELECT k, min(email) AS email_key FROM r GROUP BY k HAVING count(DISTINCT customer_id) >= 2)
SELECT r.customer_id, r.email, g.email_key FROM r JOIN g USING (k)
"""


def _validate_tables_sql() -> str:
    from piste.schema import SCHEMAS

    parts = []
    for table in SCHEMAS:
        rules = []
        if table in PRIMARY_KEYS:
            keys = PRIMARY_KEYS[table]
            anyn = " OR ".join(f"x.{c} IS NULL" for c in keys)
            on = " AND ".join(f"d.{c} = x.{c}" for c in keys)
            rules.append(
                ("primary_key", f"({anyn}) OR EXISTS (SELECT 1 FROM (SELECT {', '.join(keys)} FROM {table} "
                 f"GROUP BY {', '.join(keys)} HAVING count(*) > 1) d WHERE {on})")
            )
        if table in REQUIRED:
            rules.append(("not_null", " OR ".join(f"x.{c} IS NULL" for c in REQUIRED[table])))
        enum_cols = [(c, a) for (tb, c), a in ENUMS.items() if tb == table]
        if enum_cols:
            rules.append(("enum", " OR ".join(
                f"(x.{c} IS NOT NULL AND upper(rtrim(x.{c})) NOT IN ({', '.join(repr(v) for v in a)}))"
                for c, a in enum_cols)))
        if table == "rating":
            rules.append(("range", "x.rating IS NOT NULL AND (x.rating < 0 OR x.rating > 5)"))
        dom = []
        if table in DOMAIN_TABLES:
            for (tb, c), limit in TEXT_LIMITS.items():
                if tb == table:
                    dom.append(f"coalesce(length(x.{c}) > {limit}, false)")
            for (tb, c), (lo, hi) in INT_DOMAINS.items():
                if tb == table:
                    dom.append(f"coalesce(x.{c} < {lo} OR x.{c} > {hi}, false)")
        if dom:
            rules.append(("domain", " OR ".join(dom)))
        if table == "renter":
            rules.append(("unique_email", f"x.customer_id IN (SELECT customer_id FROM ({DUPLICATE_EMAILS_SQL}))"))
        refs = [(c, p, pc) for ch, c, p, pc in REFERENCES if ch == table]
        if refs:
            rules.append(("foreign_key", " OR ".join(
                f"(x.{c} IS NOT NULL AND x.{c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))"
                for c, p, pc in refs)))
        for rule, cond in rules:
            parts.append(
                f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations "
                f"FROM {table} x WHERE coalesce({cond}, false) HAVING count(*) > 0"
            )
    return "\nUNION ALL\n".join(parts)


VALIDATE_TABLES_SQL = _validate_tables_sql()
