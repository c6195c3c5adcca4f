"""Typed loading: raw tables to typed tables with enum values in declared spelling."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.functions import normalized_enum
from piste.schema import ENUMS, SCHEMAS
from piste.sources.tables import read_table


def typed_table(df: DataFrame, name: str) -> DataFrame:
    """The table with enum values that match ignoring case and trailing blanks in declared spelling."""
    fixes = {column: normalized_enum(F.col(column), allowed) for (table, column), allowed in ENUMS.items() if table == name}
    return df.withColumns(fixes) if fixes else df


def _row_count(df: DataFrame, name: str, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias)).select(F.lit(name).alias("table_name"), alias)


def load_typed_tables(spark: SparkSession, raw_folder: str, out_folder: str) -> DataFrame:
    """Write the nine typed tables to ``<out_folder>/<name>``; returns rows read and written.

    ``out_folder`` must differ from ``raw_folder``. A rerun on the same input
    replaces each table with the same rows.
    """
    counts = []
    for name in SCHEMAS:
        raw = read_table(spark, raw_folder, name)
        target = os.path.join(out_folder, name)
        typed_table(raw, name).write.mode("overwrite").parquet(target)
        written = spark.read.schema(SCHEMAS[name]).parquet(target)
        counts.append(_row_count(raw, name, "rows_read").join(_row_count(written, name, "rows_written"), "table_name"))
    return functools.reduce(lambda a, b: a.unionByName(b), counts)


LOAD_TYPED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {name}" for name in SCHEMAS
)
