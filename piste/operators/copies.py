"""Identical copies: collapse them before heavy work, expand them back after.

Sent-twice rows are common, and one group of identical rows may be a large
share of a table. Jobs that must return one row per input row therefore
count copies with a partial (map-side) aggregation, decide once per distinct
row, and expand the counts back with ``expand_copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most copies of one row that a single task generates.
CHUNK = 100_000


def _spread(df: DataFrame) -> int:
    """How many tasks to spread big groups' chunks over: the shuffle partition count."""
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
    if setting and setting.isdigit():
        return int(setting)
    return df.sparkSession.sparkContext.defaultParallelism


def expand_copies(df: DataFrame, count_col: str = "copies", chunk: int = CHUNK) -> DataFrame:
    """One row per copy: a row whose ``count_col`` is n becomes n rows (n <= 0 gives none).

    Every row is cut into chunks of at most ``chunk`` copies, and the chunks are spread evenly over the tasks, so no
    task makes all copies of a frequent row.
    """
    columns = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = (
        df.where(n > 0)
        .select(*columns, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.ceil(n / chunk).cast("int") - 1)).alias("_c"))
        .select(*columns, F.least(F.lit(chunk), F.col("_n") - F.col("_c") * chunk).alias("_len"))
        .repartition(_spread(df))
    )
    return chunks.select(*columns, F.explode(F.array_repeat(F.lit(True), F.col("_len").cast("int"))).alias("_copy")).drop(
        "_copy"
    )


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows with those of equal keys in one task, over as many tasks as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution merges partitions by their compressed size. Where several joins then sort them one after the
    other, a task needs many times that size in memory. It leaves a number of partitions that is asked for as it is.
    """
    return rows.repartition(_spread(rows), *keys)


def deal_by_booking(rows: DataFrame) -> DataFrame:
    """The rows with each booking's in one task; see ``deal``."""
    return deal(rows, "rental_id")
