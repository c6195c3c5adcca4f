"""The columns that the corpus jobs make for their reports, against plain versions, over a folder of made-up tables."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from piste.llm import queries
from test_texts import BLANKS, LOWER, removed_by_definition, texts_of

sha256 = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.withColumnRenamed("row", "a.b").write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 AS int) AS quality").write.parquet(f"{path}/labels.parquet")
    docs.selectExpr("doc_id AS page_id", "lang AS url", "text AS html").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def texts(docs):
    return texts_of(docs)


def rows(job, spark, folder, columns):
    found = job(spark, folder).select(*columns).collect()
    assert len(found) == len({row[0] for row in found})
    return {tuple(row) for row in found}


def test_tokens(spark, folder, texts, vocabulary):
    library, expected = Tokenizer.from_file(vocabulary), set()
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.add((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded)))
    assert rows(queries.token_round_trip, spark, folder, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]) == expected


def test_passages(spark, folder, texts):
    expected = {(i, len(texts[i].encode()), gone, sha256(kept)) for i, (kept, gone) in removed_by_definition(texts, 100).items()}
    assert rows(queries.repeated_passages, spark, folder, ["doc_id", "n_bytes", "n_removed", "kept_sha256"]) == expected


def test_lines(spark, folder, texts):
    key, holders, expected = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER), defaultdict(set), set()
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    for doc_id, text in texts.items():
        lines = text.split("\n")
        gone = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != doc_id
        kept = [line for line in lines if not gone(key(line))]
        expected.add((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert rows(queries.repeated_lines, spark, folder, ["doc_id", "n_lines", "n_dropped", "kept_sha256"]) == expected


def test_fingerprints(spark, folder, texts):
    expected = set()
    for doc_id, text in texts.items():
        words = [w for w in re.split(BLANKS, text.translate(LOWER)) if w]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        expected.add((doc_id, f"{bits:016x}"))
    assert rows(queries.near_duplicates, spark, folder, ["doc_id", "fingerprint"]) == expected


def test_rules(spark, folder, texts):
    found = {r.doc_id: r for r in queries.quality_rules(spark, folder).collect()}
    for doc_id, text in texts.items():
        row, words = found[doc_id], [w for w in re.split(BLANKS, text) if w]
        failed = len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words)
        assert (row.n_symbols, row.base_failed) == (len(re.findall(r"[#*$%&|<>]", text)), failed)
        assert not (row.kept and failed)


def test_licenses(spark, folder, texts):
    for row in queries.license_scan(spark, folder).collect():
        words = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].translate(LOWER)))
        phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
        base = sorted(label for label, phrase in phrases.items() if f" {phrase} " in f" {words} ")
        assert row.base_labels == ",".join(base)
        assert set(base) <= set(row.labels.split(",")) and row.labels == ",".join(sorted(set(row.labels.split(","))))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_archive(spark, folder, texts):
    payloads = {i: text.encode() for i, text in texts.items()}
    last = {payload: i for i, payload in sorted(payloads.items()) if len(payload) >= 1000}
    expected = set()
    for i, payload in payloads.items():
        refers_to = None if last.get(payload, i) == i else last[payload]
        kind = "response" if refers_to is None else "revisit"
        expected.add((i, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers_to))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert rows(queries.page_archive, spark, folder, columns) == expected
