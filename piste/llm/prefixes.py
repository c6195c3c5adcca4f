"""The trie of conversation prefixes, built by van Emde Boas recursion.

A sequence of turns is cut at half of its depth. The cut prefix has a name, and two sequences that share it go on below
the same node; so the upper parts, merged by name, form the upper trie, and the lower parts form a forest below each cut
prefix. All parts of one size are cut in the same pass until single nodes are left, which takes one pass for each
doubling of the depth. Copies are merged in every pass and are never expanded.

Totals over subtrees go the other way. Once the forests below the cut prefixes of a size have their totals, each is
grafted on all nodes of the upper part that leads to it, from the smallest parts to the largest.

Names are chained digests of the turns before them, so that equal prefixes have equal names wherever they are met.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.llm.batches import materialize

ROOT = b""
NAME_BYTES = 16
NODES = "array<struct<name:binary,size:bigint>>"


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every prefix of each sequence its name."""
    for batch in batches:
        turns, names, ends = batch.column("turns"), [], [0]
        digests = iter(turns.flatten().field("digest").to_pylist())
        for length in turns.value_lengths().to_pylist():
            name = b""
            for _ in range(length):
                name = hashlib.sha256(name + next(digests)).digest()[:NAME_BYTES]
                names.append(name)
            ends.append(len(names))
        nodes = pa.StructArray.from_arrays([pa.array(names, pa.binary()), turns.flatten().field("size")], ["name", "size"])
        nodes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), nodes)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), nodes], ["conv_id", "nodes"])


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The named prefixes of every conversation: conv_id, nodes (array of name and size, from the first turn on), length.

    ``turns`` has conv_id, turn, role and text, and ``conversations`` the conv_id of every conversation, also of those
    without turns. Turns are ordered by turn, null first, and equal ones by a digest of their content. A null role or
    text counts as empty; rows with a null conv_id are left out. Size is the text's length in UTF-8. Only digests of
    the turns are brought together, 24 bytes each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)
    digest = F.substring(F.unhex(F.sha2(whole, 256)), 1, NAME_BYTES)
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
    grouped = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    every = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(grouped, "conv_id", "left")
    every = every.select(F.col("conv_id").cast("bigint"), F.coalesce("turns", F.array()).alias("turns"))
    return materialize(every.mapInArrow(_name, f"conv_id bigint, nodes {NODES}").withColumn("length", F.size("nodes")))


def _parts(rows: DataFrame) -> DataFrame:
    """Add length and name, that of the last node, to parts of sequences."""
    return rows.withColumns({"length": F.size("nodes"), "name": F.element_at("nodes", -1)["name"]})


def _cut(parts: DataFrame, half: int) -> DataFrame:
    """Upper and lower parts of the parts that are longer than ``half``."""
    upper = F.struct("above", "begin", F.slice("nodes", 1, half).alias("nodes"))
    lower = F.struct(
        (F.col("above") + half).alias("above"),
        F.element_at("nodes", half)["name"].alias("begin"),
        F.slice("nodes", F.lit(half + 1), F.col("length") - half).alias("nodes"),
    )
    both = parts.select("n_convs", "conv_id", F.explode(F.array(upper, lower)).alias("part"))
    return _parts(both.select("part.*", "n_convs", "conv_id"))


def _merged_parts(named: DataFrame, passes: int) -> list[DataFrame]:
    """Merge and cut parts from the longest to single nodes; item i has the parts of more than 2**i / 2 and up to 2**i nodes.

    A part has above (turns before it), begin (the prefix it follows), nodes, n_convs and conv_id (how many conversations
    pass through it, and the smallest of them).
    """
    whole = named.withColumns({"above": F.lit(0), "begin": F.lit(ROOT), "n_convs": F.lit(1).cast("bigint")})
    whole = whole.select("above", "begin", "nodes", "n_convs", "conv_id")
    waiting, merged = [_parts(whole.filter(F.size("nodes") > 0))], []
    for size in (1 << i for i in range(passes, -1, -1)):
        parts = reduce(DataFrame.unionByName, waiting).filter((F.col("length") > size // 2) & (F.col("length") <= size))
        same = [F.first(name).alias(name) for name in ("above", "begin", "nodes", "length")]
        parts = parts.groupBy("name").agg(*same, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
        parts = materialize(parts)
        merged.append(parts)
        if size > 1:
            waiting.append(_cut(parts, size // 2))
    return merged[::-1]


def _grafts(own: DataFrame, merged: list[DataFrame]) -> DataFrame:
    """name, leaves and saved (bigint) whose sums by name are each node's totals over its subtree."""
    found = [own]
    for i, parts in enumerate(merged[:-1]):
        # Nodes just below a cut prefix that ends a part of 2**i nodes: their forests are complete.
        tops = reduce(DataFrame.unionByName, found).filter((F.col("depth") - 1) % (2 << i) == 1 << i)
        forests = tops.groupBy("begin").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        names = F.col("nodes.name")
        path = F.arrays_zip(names.alias("name"), F.concat(F.array("begin"), F.slice(names, 1, (1 << i) - 1)).alias("begin"))
        upper = parts.filter(F.col("length") == 1 << i).select(F.col("name").alias("cut"), "above", path.alias("path"))
        reached = forests.join(upper, forests.begin == upper.cut)
        reached = reached.select("above", "leaves", "saved", F.posexplode("path").alias("at", "node"))
        reached = reached.select("node.*", (F.col("above") + F.col("at") + 1).alias("depth"), "leaves", "saved")
        reached = reached.groupBy("name", "begin", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        found.append(materialize(reached))
    return reduce(DataFrame.unionByName, found)


def prefix_trie(named: DataFrame) -> DataFrame:
    """Every distinct prefix of the conversations that ``sequences`` named, from the empty one (the root) on.

    Returns name (binary, empty for the root), conv_id (the smallest conversation that starts with the prefix), depth,
    parent_conv_id (null for the root), n_convs (conversations that start with it), n_children, and over its subtree with
    itself n_leaves and saved: the size of each node's last text times the conversations beyond the first that share it.
    conv_id and depth tell nodes apart. No conversations give no rows.
    """
    total = named.agg(F.count("conv_id").alias("n"), F.min("conv_id").alias("first"), F.max("length").alias("longest")).first()
    merged = _merged_parts(named, max(0, (total.longest or 1) - 1).bit_length())
    children = merged[0].groupBy(F.col("begin").alias("parent")).agg(F.count("*").alias("n_children"))
    nodes = merged[0].withColumns({"depth": F.col("above") + 1, "size": F.col("nodes")[0]["size"]})
    nodes = nodes.join(children, nodes.name == children.parent, "left").select(
        *("name", "begin", "depth", "conv_id", "n_convs", "size"),
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
    )
    nodes = materialize(nodes)
    leaf, saved = (F.col("n_children") == 0).cast("bigint"), (F.col("n_convs") - 1) * F.col("size")
    own = nodes.select("name", "begin", "depth", leaf.alias("leaves"), saved.alias("saved"))
    totals = _grafts(own, merged).groupBy("name").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    parents = nodes.select(F.col("name").alias("begin"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["name", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    below = nodes.join(totals, "name").join(parents, "begin", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(total.first)))
    n_children = F.coalesce(F.sum((F.col("depth") == 1).cast("bigint")), F.lit(0).cast("bigint"))
    n_leaves, saved = F.greatest(F.sum("leaves"), F.lit(1)), F.coalesce(F.sum("saved"), F.lit(0))
    root = own.agg(n_children.alias("n_children"), n_leaves.alias("n_leaves"), saved.alias("saved"))
    root = root.filter(F.lit(total.n > 0)).withColumns(
        {
            "name": F.lit(ROOT),
            "conv_id": F.lit(total.first).cast("bigint"),
            "depth": F.lit(0),
            "parent_conv_id": F.lit(None).cast("bigint"),
            "n_convs": F.lit(total.n).cast("bigint"),
        }
    )
    return below.select(columns).union(root.select(columns))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the sorted ids of each name into text, one piece for a name and batch."""
    for batch in batches:
        names, ids = batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(names)) if not i or names[i] != names[i - 1]]
        pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        columns = [names[i] for i in starts], [ids[i] for i in starts], pieces
        arrays = [pa.array(x, kind) for x, kind in zip(columns, (pa.binary(), pa.int64(), pa.string()), strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["name", "first", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each name, which come in order."""
    name, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], ["name", "ids_sha256"])

    for batch in batches:
        for own, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if own == name:
                digest.update(b",")
            else:
                if digest:
                    yield result()
                name, digest = own, hashlib.sha256()
            digest.update(ids.encode())
    if digest:
        yield result()


def endings(named: DataFrame) -> DataFrame:
    """name and ids_sha256 of every prefix that is a whole conversation: SHA-256 (lowercase hex) of those conversations'
    ids in decimal, in ascending order with commas between. Ids are sorted over many tasks and reach the one that digests
    them as a few long pieces."""
    last = F.coalesce(F.try_element_at("nodes", F.lit(-1))["name"], F.lit(ROOT))
    whole = named.select(last.alias("name"), "conv_id")
    pieces = whole.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    pieces = pieces.mapInArrow(_join_ids, "name binary, first bigint, ids string")
    pieces = pieces.repartition("name").sortWithinPartitions("name", "first")
    return pieces.mapInArrow(_digest_ids, "name binary, ids_sha256 string")
