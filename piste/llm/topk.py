"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and stored in blocks as bitmaps: one for each component and binary digit, with a bit
for each row. A query's scores against a whole block are the sum of those bitmaps, each weighted by a power of two, so
they are added with full adders made of AND, OR and XOR over 64 rows at a time. The sums are bitmaps again. Walking them
from the most significant digit down splits the rows into surely best, surely not, and still tied; rows tied to the last
digit have equal scores and are taken by id.

Queries are read back from the index. Every pair of a block of queries and a block of the index is one row of work; a
task holds both blocks and the best rows so far, and returns ``k`` rows for a query and group of blocks, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piste.llm.batches import materialize
from piste.operators.ids import assign_ids

SCALE = 64
BLOCK_ROWS = 1 << 14
LAST_ID = np.iinfo(np.int64).max  # stands for a null id, which ranks last
INDEX_SCHEMA = "ids binary, chosen binary, low binary, slices binary"


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, vector (array of floor(scale * component)) and is_query; vectors that are null or hold a null or
    non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    levels = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(finite).select(F.col("vec_id").cast("bigint"), levels.alias("vector"), "is_query")


def slice_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest value of each column, and bitmaps (digit, column, 64 rows) of what the rows' values exceed it by."""
    low = rows.min(axis=0)
    above = (rows - low).view(np.uint64)
    digits = max(1, int(above.max(initial=0)).bit_length())
    bits = np.zeros((digits, rows.shape[1], -(-len(rows) // 64) * 8), np.uint8)
    for digit in range(digits):
        packed = np.packbits((above >> np.uint64(digit)).astype(np.uint8) & 1, axis=0, bitorder="little")
        bits[digit, :, : len(packed)] = packed.T
    return low, bits.view(np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, block_rows - rows)
            held.append(part)
            rows += part.num_rows
            batch = batch.slice(part.num_rows)
            if rows == block_rows:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), max(1, sizes.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def _index(block_rows: int):
    """Turn vectors into blocks of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_rows):
            ids = block.column("vec_id").fill_null(LAST_ID).to_numpy()
            order = np.argsort(ids, kind="stable")
            chosen = np.flatnonzero(block.column("is_query").to_numpy()[order])
            low, bits = slice_rows(_matrix(block.column("vector").combine_chunks())[order])
            row = [pa.array([x.tobytes()], pa.binary()) for x in (ids[order], chosen, low, bits)]
            yield pa.RecordBatch.from_arrays(row, ["ids", "chosen", "low", "slices"])

    return run


def build_index(vectors: DataFrame, is_query: Column, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The index of vec_id and embedding (array of numbers): a row for each block of up to ``block_rows`` vectors, which are
    numbered from 1. It is kept below the shared checkpoint folder."""
    marked = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = quantised(marked, scale)
    # Small files are read together, so that blocks are full; large tables keep their partitions.
    blocks = rows.coalesce(math.ceil((vectors.count() + 1) / block_rows)).mapInArrow(_index(block_rows), INDEX_SCHEMA)
    return assign_ids(materialize(blocks), [F.xxhash64("ids")], "block")


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, ids: bytes, low: bytes, slices: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.low = np.frombuffer(low, np.int64)
        bits = np.frombuffer(slices, np.uint64).reshape(-1, len(self.low), -(-len(self.ids) // 64))
        self.digits = len(bits)
        self.slices = np.stack([bits, ~bits])  # a negative weight adds the complement
        rows = np.packbits(np.ones(len(self.ids), np.uint8), bitorder="little")
        self.rows = np.zeros(bits.shape[2], np.uint64)
        self.rows.view(np.uint8)[: len(rows)] = rows

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Quantised vectors of some rows, put together from their bits."""
        found = (self.slices[0][:, :, rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)
        weights = np.uint64(1) << np.arange(self.digits, dtype=np.uint64)
        return (found * weights[:, None, None]).sum(axis=0, dtype=np.uint64).view(np.int64).T + self.low

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of every row's score less a constant, from the least significant digit up, and that constant."""
        low = np.zeros(len(query), np.int64)
        low[: len(self.low)] = self.low[: len(query)]
        query = query[: len(self.low)]
        negative, size = (query < 0).astype(np.int8), np.abs(query).view(np.uint64)
        pending: dict[int, list[np.ndarray]] = {}
        for bit in range(int(size.max(initial=0)).bit_length()):
            at = np.flatnonzero(size >> np.uint64(bit) & np.uint64(1))
            for digit in range(self.digits):
                pending.setdefault(bit + digit, []).append(self.slices[negative[at], digit, at])
        sums, digit = [], 0
        while digit <= max(pending, default=-1):
            total, carries = _add(pending.pop(digit, []))
            sums.append(np.zeros_like(self.rows) if total is None else total)
            if carries:
                pending.setdefault(digit + 1, []).extend(carries)
            digit += 1
        most = (1 << self.digits) - 1
        constant = sum(q * (b + (most if q < 0 else 0)) for q, b in zip(query.tolist(), low.tolist(), strict=False))
        return sums, constant

    def best(self, query: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, in no order; one row can be left out."""
        sums, constant = self.scores(query)
        tied, sure = self.rows.copy(), np.zeros_like(self.rows)
        if without is not None:
            tied[without >> 6] &= ~(np.uint64(1) << np.uint64(without & 63))
        need = k
        for bits in reversed(sums):
            above = tied & bits
            count = int(np.bitwise_count(above).sum())
            if count >= need:
                tied = above
            else:
                sure |= above
                tied &= ~bits
                need -= count
        rows = np.concatenate([_positions(sure), _positions(tied)[:need]])  # rows lie in the order of their ids
        digits = np.array(sums[:64], np.uint64).reshape(-1, len(self.rows))
        found = (digits[:, rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)
        weights = np.uint64(1) << np.arange(len(found), dtype=np.uint64)
        scores = (found * weights[:, None]).sum(axis=0, dtype=np.uint64) + np.uint64(constant % (1 << 64))
        return self.ids[rows], scores.view(np.int64)


def _add(stacks: list[np.ndarray]) -> tuple[np.ndarray | None, list[np.ndarray]]:
    """Add bitmaps of equal weight: their sum modulo two, and the bitmaps that carry over to the next weight."""
    if not stacks:
        return None, []
    stack, carries = np.concatenate(stacks), []
    while len(stack) > 1:
        third = max(1, len(stack) // 3)
        a, b = stack[:third], stack[third : 2 * third]
        odd, carry = a ^ b, a & b
        if len(stack) > 2:
            c = stack[2 * third : 3 * third]
            carry |= odd & c
            odd ^= c
        carries.append(carry)
        stack = np.concatenate([odd, stack[3 * third :]]) if len(stack) > 3 * third else odd
    return (stack[0] if len(stack) else None), carries


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            chosen = np.frombuffer(row["chosen"], np.int64)
            if len(chosen):
                vectors = Block(row["ids"], row["low"], row["slices"]).vectors(chosen)
                parts = [pa.array([x], kind) for x, kind in ((row["block"], pa.int64()), (vectors.tobytes(), pa.binary()))]
                own = np.frombuffer(row["ids"], np.int64)[chosen].tobytes()
                names = ["query_block", "vectors", "query_ids", "query_rows"]
                yield pa.RecordBatch.from_arrays([*parts, *[pa.array([x], pa.binary()) for x in (own, row["chosen"])]], names)


def _search(k: int):
    """Search every block of the index for every query that it meets, keeping ``k`` rows for a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray, list]] = {}
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                block = Block(row["ids"], row["low"], row["slices"])
                ids, rows = (np.frombuffer(row[name], np.int64) for name in ("query_ids", "query_rows"))
                found = best.setdefault(row["query_block"], (ids, rows, [None] * len(ids)))[2]
                own = row["query_block"] == row["block"]
                for i, query in enumerate(np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)):
                    new = block.best(query, k, int(rows[i]) if own else None)
                    if found[i] is not None:
                        new = tuple(map(np.concatenate, zip(found[i], new, strict=True)))
                        order = np.lexsort((new[0], ~new[1]))[:k]
                        new = new[0][order], new[1][order]
                    found[i] = new
        for query_block, (ids, rows, found) in best.items():
            sizes = [len(x[0]) for x in found]
            near, scores = (np.concatenate([x[i] for x in found]) for i in (0, 1))
            columns = [np.full(len(near), query_block), np.repeat(rows, sizes), np.repeat(ids, sizes), near, scores]
            names = ["query_block", "query_row", "query_id", "vec_id", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the largest inner product, found exactly.

    Takes vec_id and embedding; components count as floor(scale * component). Returns query_id, rank (from 1), vec_id and
    score (bigint), ties by smaller vec_id and null ones last; queries get all other rows if there are fewer than ``k``.
    Rows are told apart even if they are repeated or share an id, so a copy of a query's row is among its answers.
    Vectors that are null or hold a null or non-finite component take no part, shorter vectors end in zeros, and scores
    must fit a bigint. An empty table gives no rows.
    """
    index = build_index(vectors, is_query, scale, block_rows)
    n_blocks = index.count()
    if not n_blocks:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    queries = index.mapInArrow(_queries, "query_block bigint, vectors binary, query_ids binary, query_rows binary")
    # The index is searched in groups of blocks. With many blocks of queries, one group keeps all cores busy.
    groups = min(n_blocks, math.ceil(4 * vectors.sparkSession.sparkContext.defaultParallelism / n_blocks))
    wanted = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    searched = index.drop("chosen").select(
        "*",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n_blocks).cast("bigint"))).alias("query_block"),
        (F.col("block") % groups).cast("int").alias("part"),
    )
    cells, key = n_blocks * groups, ["query_block", "part"]
    pairs = wanted.repartition(cells, *key).join(searched.repartition(cells, *key), key).drop("part")
    found = pairs.mapInArrow(_search(k), "query_block bigint, query_row bigint, query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_block", "query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("vec_id", F.lit(LAST_ID)).alias("vec_id"), "score")
