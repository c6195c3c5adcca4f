"""Top-k search against a plain sort of all inner products, on vectors that the tests make up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from piste.llm import topk

SCHEMA = "vec_id long, embedding array<float>, is_query string, block long"


def plain(rows, k, scale):
    """Every query's k best (id, score) by definition, for rows of id and vector."""
    usable = [(i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    levels = [(i, [int(np.floor(float(np.float32(x)) * scale)) for x in v]) for i, v in usable]
    found = []
    for at, (query, q) in enumerate(levels):
        if query is not None and query % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), i is None, i or 0) for n, (i, v) in enumerate(levels) if n != at]
            best = sorted(scores)[:k]
            found += [(query, rank, None if no_id else i, -score) for rank, (score, no_id, i) in enumerate(best, 1)]
    return sorted(found, key=str)


def odd_vectors():
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(9)]) for i in range(230)]
    rows += [(i, list(rows[i % 7][1])) for i in range(230, 300)]  # many ties
    rows += [rows[0], rows[0], (5, [0.0] * 9), (None, [1.0] * 9), (10, [1e6] * 9), (15, [-0.5]), (20, [])]
    rows += [(25, None), (30, [None] + [0.1] * 8), (35, [float("nan")] * 9), (40, [float("inf")] * 9)]
    return rows


@pytest.mark.parametrize(("block_rows", "k"), [(1 << 14, 20), (64, 3), (64, 500)])
def test_best_rows_are_found_exactly(spark, block_rows, k):
    rows = odd_vectors()
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    found = topk.top_k(vectors, F.col("vec_id") % 5 == 0, k, block_rows=block_rows).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows, k, 64)


def test_no_vectors_and_no_queries(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert topk.top_k(none, F.col("vec_id") % 5 == 0, 3).collect() == []
    one = spark.createDataFrame([(1, [1.0], None, None)], SCHEMA)
    assert topk.top_k(one, F.col("vec_id") % 5 == 0, 3).collect() == []
    assert topk.top_k(one, F.col("vec_id") == 1, 3).collect() == []
