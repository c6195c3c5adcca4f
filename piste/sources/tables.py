"""The table bundle: the nine raw tables read with their declared schemas.

Tables are read from a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``, a file or a directory of files). The declared
schema is imposed at read time, so column pruning and filter pushdown reach
the Parquet scan and no schema inference runs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.schema import DEFAULTS, NOW, PAYMENT, SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The nine raw tables of one rental business."""

    shop: DataFrame
    staff: DataFrame
    gear: DataFrame
    gear_price_change: DataFrame
    renter: DataFrame
    rental: DataFrame
    rental_line: DataFrame
    rating: DataFrame
    return_log: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        """A bundle with some tables swapped for other DataFrames."""
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(changes)
        return Tables(**current)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    @property
    def spark(self) -> SparkSession:
        return self.rental.sparkSession


def file_system(spark: SparkSession, path: str):
    """A path and the Hadoop file system it lies on."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read all nine tables from ``folder``."""
    return Tables(**{name: read_table(spark, folder, name) for name in SCHEMAS})


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a table as Parquet; the default replaces what the folder held."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def apply_defaults(rows: DataFrame, name: str) -> DataFrame:
    """Rows of table ``name`` (or ``payment``) with every omitted column filled by its default.

    Columns may come in any order; omitted ones take the declared default (the
    current time, a value, or NULL), while a NULL given explicitly stays NULL.
    The result has the declared column order and types.
    """
    present, columns = set(rows.columns), []
    for field in (PAYMENT if name == "payment" else SCHEMAS[name]).fields:
        default = DEFAULTS.get((name, field.name))
        omitted = F.localtimestamp() if default is NOW else F.lit(default)
        columns.append((F.col(field.name) if field.name in present else omitted).cast(field.dataType).alias(field.name))
    return rows.select(*columns)


def append_rows(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """The table with ``rows`` added; ``rows`` may list its columns in any order or omit some."""
    return table.unionByName(apply_defaults(rows, name))


def register_views(t: Tables, prefix: str = "") -> None:
    """Name each table as a temporary view, ``<prefix><table>``, for Spark SQL."""
    for name, df in t.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
