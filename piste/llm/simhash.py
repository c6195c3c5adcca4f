"""SimHash fingerprints and exact near-duplicate groups by covering locality-sensitive hashing.

Every bit position gets a random code of radius + 1 bits; mask v holds the positions whose code has an odd overlap
with v. For any ``radius`` differing positions some non-zero v is orthogonal to all their codes, so that mask hides
every difference. Two fingerprints within the radius therefore always share a masked value in one of the
2 ** (radius + 1) - 1 tables: nothing is missed, whatever the random codes.

Only distinct fingerprints are compared, buckets that grow too large are cut by further covering masks, and each
task returns links of a spanning forest rather than pairs. Stars of links are then contracted until every
fingerprint points to the smallest of its group.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.llm.batches import materialize, slices, text_key, texts

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BUCKET_LIMIT = 8192


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: bit i is set if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space, with A-Z in lower case. Repeated shingles count as often as they occur; a
    text with fewer words than a shingle is one shingle, and a text without words has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key and fingerprint (bigint, the 64 bits in two's complement) of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [fingerprint(text, words) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "text_key"]), bits], ["doc_id", "text_key", "fingerprint"])

    keyed = texts(docs).withColumn("text_key", text_key())
    return keyed.mapInArrow(run, "doc_id bigint, text_key bigint, fingerprint bigint")


def covering_masks(radius: int, seed: int) -> list[int]:
    """Masks (as signed 64-bit integers), one of which hides any ``radius`` bit positions."""
    rng = random.Random(seed)
    codes = [rng.randrange(1, 1 << (radius + 1)) for _ in range(64)]
    masks = []
    for v in range(1, 1 << (radius + 1)):
        bits = sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def _forest(radius: int):
    """Link the fingerprints of each bucket that lie within the radius, as stars around one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        bits = table.column("fingerprint").to_numpy().view(np.uint64)
        keys = [table.column(name).to_numpy() for name in ("tables", "masked")]
        order = np.lexsort((bits, *keys))
        bits, keys = bits[order], [key[order] for key in keys]
        bucket = np.cumsum(np.append(True, (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])))
        root = np.arange(len(bits))
        left, step = np.arange(len(bits)), 0
        while len(left):
            step += 1
            left = left[left < len(bits) - step]
            left = left[bucket[left] == bucket[left + step]]
            apart = left[root[left] != root[left + step]]
            near = apart[np.bitwise_count(bits[apart] ^ bits[apart + step]) <= radius]
            _unite(root, near, near + step)
        linked = np.flatnonzero(root != np.arange(len(bits)))
        ends = [pa.array(bits[x].view(np.int64)) for x in (linked, root[linked])]
        yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return run


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each a and b; afterwards every row of ``root`` holds its group's smallest row."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def links(distinct: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links a, b that connect all distinct fingerprints within the radius of each other, directly or over others."""
    at, found = distinct.select("fingerprint", F.lit(0).cast("bigint").alias("tables"), F.lit(0).alias("mask")), None
    for level in range(3):  # after three levels about 8 free bits are left, so buckets are small by construction
        masks = F.array(*[F.lit(m).cast("bigint") for m in covering_masks(radius, SEED + level)])
        at = at.select("fingerprint", "tables", "mask", F.posexplode(masks).alias("table", "more")).select(
            "fingerprint",
            (F.col("tables") * 1000 + F.col("table") + 1).alias("tables"),
            F.col("mask").bitwiseOR(F.col("more")).alias("mask"),
        )
        at = at.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))
        large = at.groupBy("tables", "masked").count().filter(F.col("count") > bucket_limit).drop("count")
        large = materialize(large) if level < 2 else None
        more = large is not None and not large.isEmpty()
        small = at.join(large, ["tables", "masked"], "left_anti") if more else at
        small = small.select("tables", "masked", "fingerprint").repartition("tables", "masked")
        forest = small.mapInArrow(_forest(radius), "a bigint, b bigint")
        found = forest if found is None else found.union(forest)
        if not more:
            break
        at = at.join(large, ["tables", "masked"], "left_semi").drop("masked")
    return found.distinct()


def contract(edges: DataFrame) -> DataFrame:
    """Turn links into stars: node, root, where root is the smallest node connected to the node.

    Alternates between pointing larger and smaller neighbours to the smallest neighbour (large-star, small-star),
    so that the number of passes grows with the logarithm of the longest chain. Roots themselves have no row.
    """
    edges = materialize(_downward(edges.toDF("u", "v")))
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = _downward(both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        after = materialize(_downward(small))
        # Stars are stable: every node has one link, and no root has a link of its own.
        unsettled = after.groupBy("u").count().filter("count > 1").select("u")
        chained = after.select(F.col("v").alias("u")).join(after.select("u"), "u", "left_semi")
        edges = after
        if unsettled.union(chained).isEmpty():
            return edges.toDF("node", "root")


def _downward(edges: DataFrame) -> DataFrame:
    larger, smaller = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    return edges.filter("u <> v").select(larger, smaller).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or over others.

    Returns doc_id, text_key (a hash of the text), fingerprint (bigint), root (the same within a group and no other) and
    component_id, the smallest doc_id of the group, for every row. Null
    and empty texts share fingerprint 0; null doc_ids are grouped but name no group unless all in it are null.
    """
    marked = materialize(fingerprints(docs, words))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    stars = contract(links(distinct, radius))
    rooted = distinct.join(stars, distinct.fingerprint == stars.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    of = rooted.join(groups, "root").select("fingerprint", "root", "component_id")
    return marked.join(of, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")
