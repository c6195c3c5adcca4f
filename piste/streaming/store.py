"""Keyed batch logs: idempotent storage for ``foreachBatch`` sinks.

A micro-batch writes its rows to ``<path>/batch_id=<id>``, replacing that
folder, so a replayed batch rewrites the same files instead of adding rows.
The current state of a key is the rows written by the latest batch that
touched it. This keeps each micro-batch's write proportional to the keys it
touches, not to the whole table.

``compact`` writes the current rows as of one batch into a base snapshot
(``<path>_base/through=<id>``); readers then take the latest base plus the
batches after it, so reading does not have to go through every batch ever
written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.sources.tables import file_system


class BatchLog:
    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, batch_id: int, partition_by=None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(os.path.join(self.path, f"batch_id={int(batch_id)}"))

    @property
    def base_path(self) -> str:
        return self.path + "_base"

    def exists(self, spark: SparkSession) -> bool:
        hadoop_path, fs = file_system(spark, self.path)
        return fs.exists(hadoop_path)

    def _ids(self, spark: SparkSession, path: str, prefix: str) -> list[int]:
        hadoop_path, fs = file_system(spark, path)
        if not fs.exists(hadoop_path):
            return []
        ids = []
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """The batch ids written so far (a listing of one folder level)."""
        return self._ids(spark, self.path, "batch_id=")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(os.path.join(self.path, f"batch_id={int(batch_id)}"))

    def latest_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows written by the latest batch before ``batch_id``, or None."""
        earlier = [i for i in self.batch_ids(spark) if i < batch_id]
        return self.read_batch(spark, earlier[-1]) if earlier else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows with their ``batch_id``, or None before the first batch."""
        if not self.exists(spark):
            return None
        return spark.read.option("basePath", self.path).parquet(self.path)

    def _current_rows(self, spark: SparkSession, keys: list[str], base_before: int | None = None, through: int | None = None):
        bases = [b for b in self._ids(spark, self.base_path, "through=") if base_before is None or b < base_before]
        rows = self.read(spark)
        if rows is None:
            return None
        start = -1
        if bases:
            start = bases[-1]
            base = spark.read.parquet(os.path.join(self.base_path, f"through={start}"))
            rows = rows.where(F.col("batch_id") > start)
            rows = base.withColumn("batch_id", F.lit(start).cast(rows.schema["batch_id"].dataType)).unionByName(rows)
        if through is not None:
            rows = rows.where(F.col("batch_id") <= through)
        latest = rows.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(F.max("batch_id").alias("_batch_id"))
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in [*keys, "batch_id"]]
        return rows.join(latest, same, "left_semi").drop("batch_id")

    def current(self, spark: SparkSession, keys: list[str]) -> DataFrame | None:
        """Rows from the latest batch that wrote each key (all of that batch's rows for it)."""
        return self._current_rows(spark, keys)

    def compact(self, spark: SparkSession, keys: list[str], through: int) -> None:
        """Write the current rows as of batch ``through`` as a base snapshot.

        Built from earlier bases only, so compacting again through the same
        batch (a replay) rewrites the same snapshot.
        """
        rows = self._current_rows(spark, keys, base_before=through, through=through)
        if rows is not None:
            rows.write.mode("overwrite").parquet(os.path.join(self.base_path, f"through={int(through)}"))
