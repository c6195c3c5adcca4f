"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and judges all that the one before it kept. All but the last return the
columns of the documents; the last returns where each piece of each document lies in the packed sequences. ``run``
writes every stage as Parquet and reads it again, so a failed run can be taken up at a stage and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.llm import lines, packing, repeats, rules, simhash
from piste.llm.batches import materialize, quoted, text_key
from piste.llm.queries import vocabulary


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as row (a struct of all columns), with what tells them apart: key_id and key_text.

    Rows that share a doc_id are different documents, unless their texts are equal as well.
    """
    row = F.struct(*map(quoted, docs.columns)).alias("row")
    return docs.select(row, F.col("doc_id").alias("key_id"), text_key().alias("key_text"))


def _same(rows: DataFrame) -> Column:
    return F.col("key_id").eqNullSafe(rows.doc_id) & (F.col("key_text") == rows.text_key)


def _with_text(changed: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents' columns with a new text, and with n_chars to match."""
    own = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*[own.get(name, F.col("row")[name]).alias(name) for name in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    judged = rules.judge(docs, spark.read.parquet(f"{folder}/labels.parquet")).filter("NOT kept")
    rejected = judged.select("doc_id", "text_key", "lang").distinct()
    same = _same(rejected) & (F.coalesce("row.lang", F.lit("")) == rejected.lang)
    return _keyed(docs).join(rejected, same, "left_anti").select("row.*")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that several documents share, but for one document."""
    return _with_text(lines.drop_repeated_lines(docs), F.col("text"), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = simhash.near_duplicates(docs).groupBy("root").agg(first).select("first.doc_id", "first.text_key")
    return _keyed(docs).join(kept, _same(kept), "left_semi").dropDuplicates(["key_id", "key_text"]).select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus. What a cut leaves of a character goes, too."""
    return _with_text(repeats.drop_repeats(docs, whole_characters=True), F.col("kept").cast("string"), docs.columns)


def packing_plan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing_plan),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents table of a folder; their output goes below the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
