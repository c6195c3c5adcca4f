"""Cutoffs, site priors and the archive on planted rows, and every operator on empty and repeated rows."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from piste.llm import archive, bpe, copies, licenses, lines, packing, quality, repeats, rules, simhash


def test_binomial_tail_is_exact(spark):
    rows = [(k, n, p) for n in (1, 30, 700) for k in (0, 1, 3, 9) if k <= n for p in (0.01, 0.2)]
    tail = rules.binomial_tail(F.col("k"), F.col("n"), F.col("p"))
    for row in spark.createDataFrame(rows, "k long, n long, p double").withColumn("tail", tail).collect():
        exact = sum(math.comb(row.n, i) * row.p**i * (1 - row.p) ** (row.n - i) for i in range(row.k + 1))
        assert row.tail == pytest.approx(exact if row.k < row.n * row.p else 1.0, rel=1e-7)


def planted(spark, count):
    """Made-up documents: every tenth is full of symbols and labelled bad."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeilnorst") for _ in range(5)) for _ in range(900)]
    rows = []
    for i in range(count):
        text = " ".join(rng.choice(words) for _ in range(30))
        rows.append((i, text.replace(" ", " ### ") if i % 10 == 0 else text, "en", f"site{i % 7}", int(i % 10 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int").cache()


def test_cutoffs_need_enough_labels(spark):
    docs = planted(spark, 4000)
    rejected = {r.doc_id for r in rules.judge(docs, docs.select("doc_id", "quality")).filter("NOT kept").collect()}
    assert rejected == set(range(0, 4000, 10))
    few = docs.filter("doc_id < 200")
    assert rules.judge(few, few.select("doc_id", "quality")).filter("NOT kept").isEmpty()


def test_languages_with_few_labels_are_tested_together(spark):
    """Made-up junk goes in every language, also in those with few labels or none."""
    lang = F.when(F.col("doc_id") < 900, "en").when(F.col("doc_id") < 1300, "de").when(F.col("doc_id") < 1580, "fr").otherwise("es")
    docs = planted(spark, 1600).withColumn("lang", lang)
    labels = docs.filter("lang <> 'es'").select("doc_id", "quality")
    rejected = {r.doc_id for r in rules.judge(docs, labels).filter("NOT kept").collect()}
    assert rejected == set(range(0, 1600, 10))


def test_classifier_finds_planted_documents_it_was_not_shown(spark):
    docs = planted(spark, 2000)
    result = quality.classify(docs, docs.filter("doc_id % 4 < 2").select("doc_id", "quality"))
    wrong = result.join(docs, "doc_id").filter("doc_id % 4 >= 2 AND kept <> (quality = 1)").count()
    assert wrong <= 10


def test_sparse_paths_shrink_to_their_host(spark):
    rows = [("good", "a", 1)] * 95 + [("good", "a", 0)] * 5 + [("bad", "b", 0)] * 90 + [("bad", "b", 1)] * 10 + [("bad", "new", 1)]
    _, hosts, paths = quality.site_priors(spark.createDataFrame(rows, "host string, path string, quality int"))
    host = {r.host: r.host_rate for r in hosts.collect()}
    path = {r.path: r.path_rate for r in paths.collect()}
    assert host["good"] > 0.9 and host["bad"] < 0.15
    assert host["bad"] < path["new"] < 0.6


def test_archive_gives_back_every_record(spark, scratch_dir):
    page = "<html>" + "é" * 600
    rows = [(1, "http://a", page), (2, None, page), (3, "http://b\r\nx", page), (4, "c", "short"), (5, "c", "short"), (6, "d", None)]
    rows += [(6, "d", None), (None, "e", page)]
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/new")
    found = archive.read_records(spark, f"{scratch_dir}/new").collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in found) == sorted(
        [("1", "revisit", 3), ("2", "revisit", 3), ("None", "revisit", 3), ("3", "response", None)]
        + [(str(i), "response", None) for i in (4, 5, 6, 6)]
    )
    texts = {i: (html or "").encode() for i, _, html in rows}
    assert all(bytes(r.payload) == texts[r.page_id] for r in found)
    assert all(re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r.record) for r in found)
    response = next(r for r in found if r.page_id == 3)
    assert bytes(response.record).endswith(b"Content-Length: 1206\r\n\r\n" + page.encode() + b"\r\n\r\n")
    assert spark.read.parquet(f"{scratch_dir}/new/payload").count() == 3


OPERATORS = {
    "tokens": lambda docs, path: bpe.encode_documents(docs, path),
    "packing": lambda docs, path: packing.pack_documents(docs, path),
    "repeats": lambda docs, path: repeats.drop_repeats(docs),
    "lines": lambda docs, path: lines.drop_repeated_lines(docs),
    "near": lambda docs, path: simhash.near_duplicates(docs),
    "copies": lambda docs, path: copies.exact_duplicates(docs),
    "licenses": lambda docs, path: licenses.license_notices(docs),
    "rules": lambda docs, path: rules.judge(docs, docs.select("doc_id", F.col("keep").alias("quality"))),
    "quality": lambda docs, path: quality.classify(docs, docs.select("doc_id", F.col("keep").alias("quality"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_repeated_rows(name, no_docs, repeated_rows, vocabulary):
    assert OPERATORS[name](no_docs, vocabulary).collect() == []
    assert len(OPERATORS[name](repeated_rows, vocabulary).collect()) == repeated_rows.count()


def test_rows_that_share_an_id_are_not_compared_with_each_other(repeated_rows):
    kept = {(r.doc_id, len(r.removed)) for r in repeats.drop_repeats(repeated_rows).collect()}
    assert kept == {(None, 0), (1, 1), (2, 1), (3, 0)}
