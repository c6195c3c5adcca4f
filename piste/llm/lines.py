"""Removal of lines that repeat across documents, by sorted runs of line digests.

Line digests are range-partitioned and sorted by digest, then by document and position. One pass over a partition
meets the document that keeps a line first and counts the others. A digest whose run may cross a partition
boundary is left open, and the few open runs are settled from their sums. Documents get back a compressed bitmap of
the lines to keep; no text is shuffled to find them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piste.llm.batches import materialize, slices, texts, with_row

MIN_CHARS = 20
MIN_DOCUMENTS = 3
KEYS_SCHEMA = "high bigint, low bigint, doc_id bigint, text_key bigint, line int"
BLANKS = b" \t\n\x0b\x0c\r"


def _keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line long enough: its digest, document and position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            digests, rows, places = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for place, line in enumerate(text.split(b"\n")):
                    key = line.strip(BLANKS).lower()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        places.append(place)
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            of = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(halves[:, 0]),
                    pa.array(halves[:, 1]),
                    batch.column("doc_id").take(of),
                    batch.column("text_key").take(of),
                    pa.array(places, pa.int32()),
                ],
                ["high", "low", "doc_id", "text_key", "line"],
            )

    return _keyed(docs).mapInArrow(run, KEYS_SCHEMA)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a hash of the text, which tells apart rows that share a doc_id."""
    return texts(docs).withColumn("text_key", F.xxhash64("text"))


def _settle(min_documents: int):
    """One pass over a sorted partition: lines to drop, and the first and last run with what they hold so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        high, low = (table.column(name).to_numpy() for name in ("high", "low"))
        doc = table.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        new_run = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        new_doc = new_run | np.append(True, doc[1:] != doc[:-1])
        run_of = np.cumsum(new_run) - 1
        documents = np.bincount(run_of, weights=new_doc).astype(np.int64)[run_of]
        keeper = doc[new_run][run_of]
        is_open = (run_of == 0) | (run_of == run_of[-1])
        wanted = is_open | (documents >= min_documents) & (doc != keeper)
        table = table.append_column("keeper", pa.array(keeper)).append_column("documents", pa.array(documents))
        table = table.append_column("is_open", pa.array(is_open))
        table = table.append_column("is_first", pa.array(new_run))
        yield from table.filter(pa.array(wanted)).to_batches()

    return run


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines to drop: doc_id, text_key, line (from 0).

    Lines are compared without blanks at their ends and with A-Z in lower case. Those of ``min_chars`` code points
    or more that occur in ``min_documents`` documents or more lose every occurrence except those in the largest
    doc_id. Rows that share a doc_id count as one document, and a null doc_id as the smallest.
    """
    order = [F.col("high"), F.col("low"), F.col("doc_id").desc()]
    sorted_keys = materialize(_keys(docs, min_chars)).repartitionByRange(*order).sortWithinPartitions(*order, "line")
    schema = f"{KEYS_SCHEMA}, keeper bigint, documents bigint, is_open boolean, is_first boolean"
    found = materialize(sorted_keys.mapInArrow(_settle(min_documents), schema))
    sums = (
        found.filter("is_open AND is_first")
        .groupBy("high", "low")
        .agg(F.max("keeper").alias("last_doc"), F.sum("documents").alias("in_documents"))
        .filter(F.col("in_documents") >= min_documents)
    )
    open_lines = found.filter("is_open").join(sums, ["high", "low"])
    open_lines = open_lines.filter(F.coalesce("doc_id", F.lit(int(np.iinfo(np.int64).min))) != F.col("last_doc"))
    return found.filter("NOT is_open").select("doc_id", "text_key", "line").union(
        open_lines.select("doc_id", "text_key", "line")
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each document that loses lines: doc_id, text_key and keep (zlib-compressed bits, 0 for a dropped line).

    Lines beyond the last bit stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = []
            for lines in batch.column("lines"):
                lines = lines.values.to_numpy()
                bits = np.ones(lines.max() // 8 * 8 + 8, np.uint8)
                bits[lines] = 0
                bitmaps.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(bitmaps, pa.binary())],
                ["doc_id", "text_key", "keep"],
            )

    lines = repeated_lines(docs, min_chars, min_documents).groupBy("doc_id", "text_key")
    grouped = lines.agg(F.collect_list("line").alias("lines"))
    return grouped.mapInArrow(run, "doc_id bigint, text_key bigint, keep binary")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Every document with its remaining lines: doc_id, text, n_lines (before), n_dropped, row.

    A null or empty text is one empty line. ``row`` is a struct of the document's columns other than its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, before, dropped = [], [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
                lines = text.split("\n") if keep else ()
                before.append(len(lines) or text.count("\n") + 1)
                if keep:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
                    gone = set(np.flatnonzero(bits[: len(lines)] == 0).tolist())
                    text = "\n".join([line for i, line in enumerate(lines) if i not in gone])
                dropped.append(len(gone) if keep else 0)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id"]), pa.array(kept, pa.string()), pa.array(before), pa.array(dropped), batch["row"]],
                ["doc_id", "text", "n_lines", "n_dropped", "row"],
            )

    rows = with_row(docs).withColumn("text_key", F.xxhash64("text")).alias("d")
    bitmaps = keep_bitmaps(docs, min_chars, min_documents).alias("b")
    same = F.expr("d.doc_id <=> b.doc_id AND d.text_key = b.text_key")
    joined = rows.join(bitmaps.hint("shuffle_hash"), same, "left").select("d.doc_id", "text", "keep", "row")
    schema = T.StructType().add("doc_id", "long").add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    return joined.mapInArrow(run, schema.add(joined.schema["row"]))
