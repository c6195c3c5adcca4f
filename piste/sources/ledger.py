"""Tables that grow run by run, all of them at once.

A run writes its rows of every table as one partition, ``<folder>/<table>/run=<name>``, and an empty marker file when
all of them are there. Readers see only runs that have a marker. So the rows of a run appear together, a run that stopped
half way changes nothing, and starting it again replaces what it left.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.sources.tables import file_system


@dataclass(frozen=True)
class Ledger:
    """The runs below one folder, in the order of their names. A name starts with a letter."""

    spark: SparkSession
    folder: str

    @property
    def _markers(self) -> str:
        return os.path.join(self.folder, "_finished")

    def runs(self, before: str | None = None) -> list[str]:
        """The finished runs, or those before one."""
        path, fs = file_system(self.spark, self._markers)
        names = sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []
        return [name for name in names if before is None or name < before]

    def write(self, run: str, tables: dict[str, DataFrame]) -> None:
        """Write the rows that a run adds to each table, then let readers see them."""
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(os.path.join(self.folder, name, f"run={run}"))
        path, fs = file_system(self.spark, os.path.join(self._markers, run))
        fs.create(path, True).close()

    def read(self, name: str, runs: list[str] | None = None) -> DataFrame:
        """The rows of a table, with their ``run``, from all finished runs or some of them. Every run writes every table."""
        paths = [os.path.join(self.folder, name, f"run={run}") for run in (self.runs() if runs is None else runs)]
        return self.spark.read.option("basePath", os.path.join(self.folder, name)).parquet(*paths)

    def latest(self, name: str, keys: list[str], runs: list[str] | None = None) -> DataFrame:
        """The table with only the latest run's row of each key."""
        rows = self.read(name, runs)
        others = [column for column in rows.columns if column not in (*keys, "run")]
        newest = F.max_by(F.struct(*others), "run").alias("newest")
        return rows.groupBy(*keys).agg(newest).select(*keys, "newest.*")
