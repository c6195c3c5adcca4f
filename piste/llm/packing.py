"""Best-two-fit packing of tokenised documents into training sequences of fixed capacity.

A bin takes the longest unpacked piece and then, again and again, the longest that still fits. If a gap is left,
the bin's smallest piece is weighed against two unpacked pieces that together fill the expanded gap more tightly;
the pair replaces it and the small piece goes back to the unpacked ones.

Pieces are dealt to tasks by hash and packed in blocks, so memory is bounded, and each block leaves at most about
one sequence partly filled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piste.llm.batches import materialize, slices, texts
from piste.llm.bpe import codec

CAPACITY = 4096
END_OF_DOCUMENT = 1
BLOCK_PIECES = 250_000
TASK_SEQUENCES = 2_000
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and cut those that exceed a sequence.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids (binary: little-endian
    unsigned 32-bit). Every document ends with the id END_OF_DOCUMENT, so a null or empty text gives one piece of
    length 1. Only documents longer than ``capacity`` are cut, into pieces of that length and a last shorter one.
    """
    width = 4 * capacity
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer_path, backtracking=False).encode
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(text) + end
                for i, at in enumerate(range(0, len(ids), width)):
                    rows.append((doc_id, i, at // 4, min(width, len(ids) - at) // 4, ids[at : at + width]))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return texts(docs).mapInArrow(run, PIECES_SCHEMA)


def pack_block(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every piece; no length may exceed the capacity."""
    order = np.argsort(lengths, kind="stable")
    first = np.searchsorted(lengths[order], np.arange(capacity + 2))
    left = np.diff(first)  # unpacked pieces by length
    present = sum(1 << int(n) for n in np.flatnonzero(left))  # bit n: a piece of length n is unpacked
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(length: int) -> None:
        nonlocal present
        left[length] -= 1
        if not left[length]:
            present ^= 1 << length

    def best_pair(gap: int, more_than: int) -> tuple[int, int] | None:
        """Two unpacked lengths with the largest sum in (more_than, gap]."""
        some = np.flatnonzero(left[: gap + 1])
        if not len(some):
            return None
        at = np.searchsorted(some, gap - some, side="right") - 1
        partner = some[np.maximum(at, 0)]
        alone = (partner == some) & (left[some] < 2)  # a length cannot pair with itself unless two are left
        at = np.where(alone, at - 1, at)
        total = np.where(at >= 0, some + some[np.maximum(at, 0)], -1)
        i = int(np.argmax(total))
        return (int(some[i]), int(some[at[i]])) if total[i] > more_than else None

    number = 0
    while present:
        held, gap = [], capacity
        while fits := present & ((1 << (gap + 1)) - 1):
            length = fits.bit_length() - 1
            take(length)
            held.append(length)
            gap -= length
        if gap and present and len(held) > 1 and (pair := best_pair(gap + held[-1], held[-1])):
            small = held.pop()
            for length in pair:
                take(length)
                held.append(length)
            present |= 1 << small
            left[small] += 1
        at = 0
        for length in held:
            row = order[first[length]]
            first[length] += 1
            bins[row], offsets[row] = number, at
            at += length
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that carry a length from 1 to ``capacity``; other columns stay.

    Sequence ids are unique but not consecutive, and offsets within a sequence have no gaps. Equal pieces are
    packed as often as they occur. The pieces are read twice, first to count their tokens.
    """
    names = pieces.columns
    schema = T.StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for block in _blocks(batches):
            bins, offsets = pack_block(block.column("length").to_numpy(), capacity)
            block = block.append_column("sequence_id", pa.array(bins + number))
            yield from block.append_column("offset", pa.array(offsets)).to_batches()
            number += int(bins.max()) + 1

    # As few tasks as there is work for, since each may leave a sequence partly filled.
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = math.ceil((tokens + 1) / (capacity * TASK_SEQUENCES))
    # Sorted, so that a task that runs again packs the same way.
    return pieces.repartition(tasks, *names).sortWithinPartitions(*names).mapInArrow(run, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= BLOCK_PIECES:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a CRC-32 of its ids.

    The ids themselves stay out of the shuffle; ``token_pieces`` gives them again in the same pieces.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(materialize(pieces), capacity)


def fewest_sequences(tokens: int, capacity: int = CAPACITY) -> int:
    """No packing of so many tokens needs fewer sequences."""
    return math.ceil(tokens / capacity)
