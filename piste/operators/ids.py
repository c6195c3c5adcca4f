"""Increasing ids in a global order, without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piste.session import checkpoint_dir


def assign_ids(df: DataFrame, order: list[Column], id_col: str, after: int = 0) -> DataFrame:
    """Number the rows ``after + 1, after + 2, ...`` in ``order``.

    The rows are range-partitioned and sorted by ``order`` (a distributed
    sort), each row records its partition and position, and the result is
    checkpointed to the shared checkpoint folder so both stay fixed. The
    per-partition counts, one row per partition, give each partition its
    offset. Rows equal in every order column may take their ids in any order.
    """
    checkpoint_dir(df.sparkSession)
    columns = df.columns
    # The row's position in its input partition breaks ties last, so a large
    # group of identical rows is still spread over several ranges.
    placed = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order, F.col("_tie"))
        .drop("_tie")
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
        .checkpoint(eager=True)
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    # _pos is (partition << 33) + position within the partition.
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return placed.join(F.broadcast(offsets), "_part").select(
        (F.lit(after) + F.col("_before") + position + F.lit(1)).alias(id_col), *columns
    )
