"""Removal of byte strings that occurred earlier in the corpus, by a sparse suffix array in sorted buckets.

Suffixes are taken only at places that the text itself picks: in every string of ``length`` bytes, the place whose
next SEED_BYTES bytes (its *seed*) have the smallest hash. Equal strings pick the same seed, so the suffixes at
picked places, about one in 35 bytes, are enough to find every repeated string.

1. A suffix carries its leading bytes, the hash of its seed and a digest of all strings that picked it together (its
   *context*). Copies are merged before the shuffle. Sampled splitters range-partition the suffixes by these keys;
   buckets sort locally one key after the other, looking at the next key only among ties, and return the first
   document of each context. A context that came first in another document is repeated as a whole.
2. Where one seed has several contexts, texts agree only in part. The bytes around those few places are sorted a
   second time, string by string, which gives the runs of repeated strings.

A seed so frequent that several splitters fall on it is spread over their buckets by the next key, and counts as
having several contexts, so that no answer depends on what lies across a bucket's boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piste.llm.batches import materialize, slices, texts, with_row

LENGTH = 100
SEED_BYTES = 32
SAMPLED_DOCUMENTS = 2_000
SAMPLED_SUFFIXES = 200_000
BUCKET_SUFFIXES = 1_000_000
MERGED_SUFFIXES = 1_000_000
BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
HIGH = np.uint64(0xFFFFFFFF00000000)
NO_DOCUMENT = int(np.iinfo(np.int64).min)  # stands for a null doc_id, which counts as the smallest


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


@lru_cache(maxsize=4)
def _table(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


def _powers(size: int, base: int = MULTIPLIER) -> np.ndarray:
    """Powers of an odd number modulo 2 ** 64."""
    return _table(base, 1 << max(17, size.bit_length()))[:size]


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SEED_BYTES bytes from each place on, built by doubling."""
    hashes, size = _powers(256)[data], 1
    while size < SEED_BYTES:
        hashes = _mix(hashes[:-size] * np.uint64(MULTIPLIER + 2 * size) + hashes[size:])
        size *= 2
    return hashes


def _digests(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A digest of each range of seed hashes that does not depend on where the range lies."""
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(len(hashes))))
    return _mix((sums[end] - sums[first]) * _powers(len(hashes), pow(MULTIPLIER, -1, 1 << 64))[first])


def _sliding(pick: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    size = 1
    while size < window:
        step = min(size, window - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


@dataclass
class Suffixes:
    """The picked suffixes of one text: strings that begin at ``first`` to ``last`` picked the seed.

    Contexts are even numbers. ``periodic`` tells that a context holds its seed twice, so that its own strings may
    repeat each other.
    """

    first: np.ndarray
    last: np.ndarray
    seed: np.ndarray
    context: np.ndarray
    periodic: np.ndarray


def suffixes(text: bytes, length: int) -> Suffixes:
    """Pick the suffixes of a text of at least ``length`` bytes."""
    data = np.frombuffer(text, np.uint8)
    hashes = _seed_hashes(data)
    window = length - SEED_BYTES + 1
    # Ordered by the upper half of the hash; the lower half holds the leading four bytes.
    lead = data[: len(hashes)].astype(np.uint32)
    for i in (1, 2, 3):
        lead = lead << np.uint32(8) | data[i : i + len(hashes)]
    ranked = hashes & HIGH | lead
    least = _sliding(np.minimum, ranked, window)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) - 1
    seed = least[first]
    context = _digests(hashes, first, last + window) + (last - first).astype(np.uint64) * np.uint64(MULTIPLIER)
    # A place is picked if its rank is the least of some window around it.
    edge = np.zeros(window - 1, np.uint64)
    picked = np.flatnonzero(_sliding(np.maximum, np.concatenate((edge, least, edge)), window) == ranked)
    again = picked[1:][(ranked[picked[1:]] == ranked[picked[:-1]]) & (np.diff(picked) <= window)]
    periodic = np.zeros(len(first), bool)
    periodic[np.searchsorted(first, np.maximum(again - window + 1, 0), side="right") - 1] = True
    seed = (seed << np.uint64(32) | seed >> np.uint64(32)).view(np.int64)
    return Suffixes(first, last, seed, (context & ~np.uint64(1)).view(np.int64), periodic)


def multikey_sort(keys: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the rows by several keys; later keys are compared only among rows tied so far.

    Also returns, for each key, which rows in that order differ from the one before in it or an earlier key.
    """
    order = np.argsort(keys[0])
    new = [np.append(True, np.diff(keys[0][order]) != 0)] if len(order) else [np.zeros(0, bool)]
    for key in keys[1:]:
        ahead = np.append(new[-1][1:], True)[: len(order)]
        tied = np.flatnonzero(~(new[-1] & ahead))
        group = np.cumsum(new[-1])[tied]
        rows = order[tied]
        order[tied] = rows[np.lexsort((key[rows], group))]
        differs = new[-1].copy()
        sorted_key = key[order[tied]]
        differs[tied[1:]] |= sorted_key[1:] != sorted_key[:-1]
        new.append(differs)
    return order, new


class Buckets:
    """Range partitioning of suffixes by seed, given sampled splitters."""

    def __init__(self, sample: np.ndarray, count: int):
        sample = np.sort(sample)
        self.count = count
        self.splitters = sample[np.arange(1, count) * len(sample) // count] if len(sample) else sample

    def width(self, seed: np.ndarray) -> np.ndarray:
        """Over how many buckets a seed is spread."""
        return np.maximum(
            np.searchsorted(self.splitters, seed, side="right") - np.searchsorted(self.splitters, seed), 1
        )

    def of(self, seed: np.ndarray, key: np.ndarray) -> np.ndarray:
        return (np.searchsorted(self.splitters, seed) + (key >> 1) % self.width(seed)).astype(np.int32)


def _merged_suffixes(length: int, buckets: Buckets | None):
    """Suffixes of the documents in a task, each context once with its smallest doc_id."""

    def merged(parts: list) -> pa.RecordBatch:
        seed, context, doc = (np.concatenate([part[i] for part in parts]) for i in range(3))
        order, new = multikey_sort([seed, context, doc])
        keep = order[new[1]]
        bucket = buckets.of(seed[keep], context[keep]) if buckets else np.zeros(len(keep), np.int32)
        columns = [bucket, seed[keep], context[keep], doc[keep]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["bucket", "seed", "context", "doc"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in slices(batches):
            docs = batch.column("doc_id").fill_null(NO_DOCUMENT).to_pylist()
            for doc, text in zip(docs, batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                if len(text) >= length:
                    found = suffixes(text, length)
                    parts.append((found.seed, found.context, np.full(len(found.seed), doc, np.int64)))
                    held += len(found.seed)
            if held >= MERGED_SUFFIXES:
                yield merged(parts)
                parts, held = [], 0
        if parts:
            yield merged(parts)

    return run


def _first_contexts(buckets: Buckets):
    """The first document of each context in a bucket; an odd context marks a seed with several contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, _SUFFIX_TYPE)
        if not table.num_rows:
            return
        seed, context, doc = (table.column(name).to_numpy() for name in ("seed", "context", "doc"))
        order, (new_seed, new_context, _) = multikey_sort([seed, context, doc])
        group = np.cumsum(new_seed) - 1
        several = (np.bincount(group, weights=new_context) > 1) | (buckets.width(seed[order[new_seed]]) > 1)
        context = context[order] | several[group]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[order[new_context]]), pa.array(context[new_context])], ["doc", "context"]
        )

    return run


_SUFFIX_TYPE = pa.schema(
    [("bucket", pa.int32()), ("seed", pa.int64()), ("context", pa.int64()), ("doc", pa.int64())]
)


def _own_first(found: Suffixes, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of a document's suffixes hold a context for the first time, and which of those must be compared."""
    firsts = np.sort(firsts)
    at = np.minimum(np.searchsorted(firsts, found.context), max(len(firsts) - 1, 0))
    known = (firsts[at] | 1) == (found.context | 1) if len(firsts) else np.zeros(len(at), bool)
    order, (_, new) = multikey_sort([found.seed, found.context])
    # Of equal contexts in the document the one that begins first counts.
    earliest = np.minimum.reduceat(order, np.flatnonzero(new)) if len(order) else order
    is_first = np.zeros(len(at), bool)
    is_first[earliest] = True
    is_first &= known
    compared = is_first & (found.periodic | ((firsts[at] & 1) == 1 if len(firsts) else False))
    return is_first, compared


def _contested(length: int, buckets: Buckets):
    """The bytes of contexts that share a seed with others: start, number of strings and the bytes of all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, text, firsts in _texts_with(batch, "contexts", np.int64):
                if len(text) < length:
                    continue
                found = suffixes(text, length)
                at = np.flatnonzero(_own_first(found, firsts)[1])
                for seed, first, last, width in zip(
                    *(x[at].tolist() for x in (found.seed, found.first, found.last)),
                    buckets.width(found.seed[at]).tolist(),
                    strict=True,
                ):
                    if width == 1:
                        rows.append((seed, doc, first, last - first + 1, text[first : last + length], 0))
                    else:  # a very frequent seed: its strings are dealt out one by one
                        for start in range(first, last + 1):
                            string = text[start : start + length]
                            rows.append((seed, doc, start, 1, string, hash_bytes(string)))
            if rows:
                seed, doc, start, strings, data, key = zip(*rows, strict=True)
                seed = np.array(seed, np.int64)
                bucket = buckets.of(seed, np.array(key, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket), pa.array(seed), pa.array(doc, pa.int64()), pa.array(start, pa.int64())]
                    + [pa.array(strings, pa.int64()), pa.array(data, pa.binary())],
                    ["bucket", "seed", "doc", "start", "strings", "bytes"],
                )

    return run


def hash_bytes(string: bytes) -> int:
    """A non-negative 63-bit hash that is the same in every process."""
    hashes = _seed_hashes(np.frombuffer(string, np.uint8))
    return int(_digests(hashes, np.array([0]), np.array([len(hashes)]))[0] >> np.uint64(1))


def _texts_with(batch: pa.RecordBatch, column: str, kind: type) -> Iterator[tuple[int, bytes, np.ndarray]]:
    docs = batch.column("doc_id").fill_null(NO_DOCUMENT).to_pylist()
    for doc, text, values in zip(docs, batch.column("text").cast(pa.binary()), batch.column(column), strict=True):
        yield doc, text.as_py(), values.values.to_numpy() if values.is_valid else np.zeros(0, kind)


def _repeated_runs(length: int):
    """Compare the strings of a bucket; runs of starts whose string came earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for table in _blocks(batches):
            data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
            seed, doc, start, strings = (table.column(x).to_numpy() for x in ("seed", "doc", "start", "strings"))
            begins = np.cumsum(strings + length - 1) - (strings + length - 1)
            row = np.repeat(np.arange(len(strings)), strings)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            at = begins[row] + nth
            digest = _digests(_seed_hashes(data), at, at + length - SEED_BYTES + 1)
            parts.append((seed[row], digest.view(np.int64), doc[row], start[row] + nth))
        if not parts:
            return
        keys = [np.concatenate(x) for x in zip(*parts, strict=True)]
        order, new = multikey_sort(keys)
        repeated = order[~new[1]]
        doc, start = keys[2][repeated], keys[3][repeated]
        order, _ = multikey_sort([doc, start])
        doc, start = doc[order], start[order]
        begin = np.append(True, (np.diff(doc) != 0) | (np.diff(start) > 1))[: len(doc)]
        first, last = start[begin], start[np.append(begin[1:], True)[: len(doc)]]
        runs = pa.FixedSizeListArray.from_arrays(pa.array(np.stack((first, last), 1).ravel()), 2)
        yield pa.RecordBatch.from_arrays([pa.array(doc[begin]), runs.cast(pa.list_(pa.int64()))], ["doc", "run"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        step = max(1, BLOCK_BYTES * batch.num_rows // max(1, batch.column("bytes").nbytes))
        for at in range(0, batch.num_rows, step):
            held.append(batch.slice(at, step))
            size += held[-1].column("bytes").nbytes
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _cut(length: int, whole_characters: bool):
    """Remove from each text what repeated strings cover."""

    def left(part: bytes) -> bytes:
        return part.decode("utf-8", "ignore").encode() if whole_characters else part

    def spans(text: bytes, firsts: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Begin and end of each maximal removed run of bytes."""
        if len(text) < length:
            return np.zeros((0, 2), np.int64)
        found = suffixes(text, length)
        whole = ~_own_first(found, firsts)[0]
        runs = np.concatenate((np.stack((found.first[whole], found.last[whole]), 1), runs.reshape(-1, 2)))
        runs = runs[np.argsort(runs[:, 0])]
        ends = np.maximum.accumulate(runs[:, 1] + length)
        opens = np.append(True, runs[1:, 0] > ends[:-1])[: len(runs)]
        return np.stack((runs[opens, 0], ends[np.append(opens[1:], True)[: len(runs)]]), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, removed = [], []
            runs = (x.values.to_numpy() if x.is_valid else np.zeros(0, np.int64) for x in batch["runs"])
            for (_, text, firsts), own in zip(_texts_with(batch, "contexts", np.int64), runs, strict=True):
                found = spans(text, firsts, own).tolist()
                ends = [0, *(end for _, end in found)]
                begins = [*(begin for begin, _ in found), len(text)]
                kept.append(b"".join(left(text[a:b]) for a, b in zip(ends, begins, strict=True)) if found else text)
                removed.append([{"begin": begin, "end": end} for begin, end in found])
            columns = [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, _SPANS), batch["row"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "removed", "row"])

    return run


_SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def sampled_buckets(docs: DataFrame, length: int) -> Buckets:
    """Splitters from SAMPLED_SUFFIXES suffixes of about SAMPLED_DOCUMENTS documents, with as many buckets as all need."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count()))
    sample = texts(docs.sample(share, seed=0)).mapInArrow(_merged_suffixes(length, None), SUFFIX_SCHEMA)
    sample = materialize(sample.select("seed"))
    seeds = sample.orderBy(F.rand(0)).limit(SAMPLED_SUFFIXES).toArrow().column("seed").to_numpy()
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Buckets(seeds, max(least, int(sample.count() / share) // BUCKET_SUFFIXES))


SUFFIX_SCHEMA = "bucket int, seed bigint, context bigint, doc bigint"


def drop_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that is covered by a string of ``length`` bytes which also begins earlier in the corpus.

    Earlier is a smaller doc_id, or an earlier start in the same document. Overlapping strings count, and strings
    are judged on the input, not on what is left. Returns for every row: doc_id, kept (binary: the remaining UTF-8
    bytes, which may begin or end inside a character), removed (begin and end of each maximal removed run) and row
    (a struct of the document's other columns).

    A null text is empty and a null doc_id comes first. Rows with the same doc_id are not compared with each other.
    ``length`` must exceed 32. With ``whole_characters``, bytes of characters that a removed run cut in two go, too.
    """
    buckets = sampled_buckets(docs, length)
    count = buckets.count
    merged = texts(docs).mapInArrow(_merged_suffixes(length, buckets), SUFFIX_SCHEMA).repartitionById(count, "bucket")
    firsts = merged.mapInArrow(_first_contexts(buckets), "doc bigint, context bigint")
    firsts = materialize(firsts.groupBy("doc").agg(F.collect_list("context").alias("contexts")))

    rows = with_row(docs).withColumn("doc", F.coalesce("doc_id", F.lit(NO_DOCUMENT))).repartition("doc")
    known = rows.join(firsts.hint("shuffle_hash"), "doc", "left")
    contested = known.select("doc_id", "text", "contexts").mapInArrow(
        _contested(length, buckets), "bucket int, seed bigint, doc bigint, start bigint, strings bigint, bytes binary"
    )
    runs = contested.repartitionById(count, "bucket").mapInArrow(_repeated_runs(length), "doc bigint, run array<bigint>")
    runs = runs.groupBy("doc").agg(F.flatten(F.collect_list("run")).alias("runs"))
    schema = T.StructType.fromDDL("doc_id bigint, kept binary, removed array<struct<begin:bigint,end:bigint>>")
    schema.add(rows.schema["row"])
    known = known.join(runs.hint("shuffle_hash"), "doc", "left")
    return known.select("doc_id", "text", "contexts", "runs", "row").mapInArrow(_cut(length, whole_characters), schema)
