"""Exact duplicates of texts, white space aside, by merging runs of digests level by level.

Every row falls into one of RUNS runs. Each run is first reduced by itself to one entry for each text, with the best
row so far and the number of rows. Then FAN_IN runs at a time exchange their entries and are merged, until one run is
left. A text that a third of all rows share so never has more than RUNS entries to merge in one place. The answer
goes back the same way: to the entries of the first level, and from there to the rows of each run.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.llm.batches import materialize

RUNS = 512
FAN_IN = 8


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row stays for each text: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical without ASCII white space, which is verified by their SHA-256 and length.
    The row with the most code points stays, of those the one with the smallest doc_id. A null text is empty; a null
    doc_id stays only if its group has no other. Rows that are repeated whole are all counted, and all marked alike.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, "[ \\t-\\r]+", "")
    rows = materialize(
        docs.select("doc_id", F.length(text).alias("chars"), bare.alias("bare")).select(
            "doc_id",
            "chars",
            F.sha2("bare", 256).alias("digest"),
            F.octet_length("bare").alias("size"),
            F.pmod(F.xxhash64("doc_id", "chars"), F.lit(RUNS)).alias("run"),
        )
    )
    # The greatest of these is the row that stays: most code points, then smallest doc_id.
    rank = F.struct("chars", F.bitwise_not("doc_id").alias("inverse_id"))
    runs = materialize(rows.groupBy("digest", "size", "run").agg(F.max(rank).alias("best"), F.count("*").alias("n")))
    merged, left = runs, RUNS
    while left > 1:
        left //= FAN_IN
        merged = merged.groupBy("digest", "size", F.floor(F.col("run") / FAN_IN).alias("run"))
        merged = merged.agg(F.max("best").alias("best"), F.sum("n").alias("n"))
    answer = merged.select(
        "digest", "size", F.bitwise_not("best.inverse_id").alias("keep_id"), F.col("n").alias("group_size")
    )
    by_run = runs.select("digest", "size", "run").join(answer, ["digest", "size"])
    return rows.join(by_run, ["digest", "size", "run"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
