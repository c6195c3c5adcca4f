"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.session import checkpoint_dir

BATCH_BYTES = 8 << 20


def texts(docs: DataFrame) -> DataFrame:
    """The columns doc_id (bigint) and text of documents; a null text becomes the empty text."""
    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))


def quoted(name: str) -> Column:
    """The column of that very name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_key() -> Column:
    """A hash of the text that tells rows with the same doc_id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def with_row(docs: DataFrame) -> DataFrame:
    """``texts`` with all columns but the text in a struct named row, where no name can clash."""
    row = F.struct(*[quoted(name) for name in docs.columns if name != "text"]).alias("row")
    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), row)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about BATCH_BYTES of one column (one row at least)."""
    for batch in batches:
        start, held = 0, 0
        for i, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if held and held + (size or 0) > BATCH_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame once as Parquet below the shared checkpoint folder and read it back.

    This cuts lineage: later jobs read the files even if the executors that made them are lost.
    The files stay until the checkpoint folder is cleaned.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
