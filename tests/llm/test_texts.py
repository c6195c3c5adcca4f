"""Each operator against a plain version of the same rule, on rows that the tests make up."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from piste.llm import bpe, copies, licenses, lines, packing, repeats, rules, simhash

BLANKS = r"[\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts_of(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_tokens_equal_the_library(spark, docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rows = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect()
    texts = texts_of(docs)
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert bytes(row.decoded).decode() == library.decode(ids, skip_special_tokens=False)


def test_any_characters_encode_like_the_library(vocabulary):
    library, codec, rng = Tokenizer.from_file(vocabulary), bpe.Codec(vocabulary), random.Random(1)
    letters = "aeinthrsoxq'!.1 \n#İßéΣ́-\x1c\t한😀<|endoftext|>"
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) + rng.choice(["", "<|endoftext|>x"])
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def removed_by_definition(texts, length):
    seen, kept = set(), {}
    for doc_id, text in sorted(texts.items()):
        data, gone = text.encode(), bytearray(len(text.encode()))
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            if string in seen:
                gone[start : start + length] = b"\1" * length
            seen.add(string)
        kept[doc_id] = bytes(b for b, x in zip(data, gone, strict=True) if not x), sum(gone)
    return kept


def test_repeated_passages(docs):
    rows = repeats.drop_repeats(docs, 100).collect()
    found = {r.doc_id: (bytes(r.kept), sum(x.end - x.begin for x in r.removed)) for r in rows}
    assert found == removed_by_definition(texts_of(docs), 100)


def test_a_seed_in_every_document_is_spread_over_buckets(spark):
    header = "the very same header, long enough to be a seed by itself "
    rows = [(i, f"{i:07d}{header}{i % 40:03d}" * 2 + f"{i % 40:03d}" * 30) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    seeds = np.concatenate([repeats.suffixes(text.encode(), 100).seed for _, text in rows])
    assert (repeats.Buckets(seeds, 64).width(seeds) > 1).any()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        found = {r.doc_id: bytes(r.kept) for r in repeats.drop_repeats(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert found == {i: kept for i, (kept, _) in removed_by_definition(dict(rows), 100).items()}


def test_repeated_lines(docs):
    texts, holders = texts_of(docs), defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    for row in lines.drop_repeated_lines(docs).collect():
        own = texts[row.doc_id].split("\n")
        drop = lambda line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != row.doc_id
        kept = [line for line in own if not drop(line)]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))


def test_near_duplicates(docs):
    prints = {}
    for doc_id, text in texts_of(docs).items():
        words = [w for w in re.split(BLANKS, text.translate(LOWER)) if w]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
        if all(group[a] == group[b] for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4):
            break
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}


def test_large_buckets_are_cut_without_losing_links(spark):
    rng = random.Random(2)
    near = [rng.getrandbits(64)]
    for _ in range(150):
        near.append(near[-1] ^ sum(1 << b for b in rng.sample(range(64), 4)))
    rows = [(x - 2**64 if x >> 63 else x,) for x in {*near, *(rng.getrandbits(64) for _ in range(50))}]
    links = simhash.links(spark.createDataFrame(rows, "fingerprint long"), bucket_limit=3)
    stars = simhash.contract(links).collect()
    signed = {x - 2**64 if x >> 63 else x for x in near}
    assert {s.node for s in stars} | {s.root for s in stars} == signed
    assert {s.root for s in stars} == {min(signed)}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for doc_id, text in texts_of(docs).items():
        groups[hashlib.sha256(re.sub(BLANKS, "", text).encode()).hexdigest()].append((-len(text), doc_id))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], k) for k, g in groups.items() for _, i in g}
    assert {tuple(row) for row in copies.exact_duplicates(docs).collect()} == expected


def test_quality_measures(docs):
    texts = texts_of(docs)
    for row in rules.measure(docs).collect():
        text = texts[row.doc_id]
        words = [w for w in re.split(BLANKS, text) if w]
        counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) if counts[tuple(words[i : i + 5])] > 1 for j in range(5)}
        full = [line for line in text.split("\n") if re.sub(BLANKS, "", line)]
        expected = len(words), sum(map(len, words)), len(full) - len(set(full)), len(covered)
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected


def test_license_phrases_and_suppression(spark, docs):
    phrases = {tuple(k.split()): label for k, label in licenses.PHRASES.items()}
    extra = [(1000, "cc by-sa 4.0; SPDX-License-Identifier: GPL-3.0-or-later. MIT License mit license")]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    texts, found = texts_of(both), {r.doc_id: r for r in licenses.license_notices(both).collect()}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        at = [i for i in range(len(words)) for p in phrases if tuple(words[i : i + len(p)]) == p]
        row = found[doc_id]
        expected = (len(words), len(at), at[0] if at else None, at[-1] if at else None)
        assert (row.n_words, row.n_phrases, row.first_word, row.last_word) == expected
    assert [d.label for d in found[1000].detections] == ["cc-by-sa", "gpl-3.0", "mit", "mit"]
    apache = next(i for i, text in texts.items() if "Apache" in text)
    assert [d.label for d in found[apache].detections] == ["apache-2.0"]


def example(pattern, choice):
    """A text that a signature matches: optional parts left out, and the first or the last of its choices."""
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: "" if m[2] else m[1].split("|")[choice], pattern)
    return re.sub(r"\[(.)[^]]*\]|\\S\+|.\?", lambda m: m[1] or ("x" if m[0] == "\\S+" else ""), pattern)


def test_every_license_signature_is_looked_for(spark):
    """Notices are made up for the test. None needs the word license elsewhere in the text."""
    notices = {
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages": "zlib-text",
        "Released under BSD-3-Clause": "bsd-3-clause",
        "MPL 1.1": "mpl-1.1",
        "https://mozilla.org/MPL/2.0": "mpl-2.0",
        "same terms as Ruby": "ruby",
        "ASL 2.0": "apache-2.0",
        "gnu.org/licenses/fdl": "gfdl",
        "opendatacommons.org/licenses/by": "odc-by-1.0",
    }
    patterns = [pattern for _, _, pattern, _, _ in licenses.signatures()]
    made = [(example(pattern, choice), pattern) for pattern in patterns for choice in (0, -1)]
    assert all(re.fullmatch(pattern, text) for text, pattern in made)
    texts = [*notices, *[text for text, _ in made]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [d.label for d in r.detections] for r in licenses.license_notices(docs).collect()}
    assert [found[i] for i in range(len(notices))] == [[label] for label in notices.values()]
    assert [text for i, text in enumerate(texts) if not found[i]] == []
    assert all(keyword in example(pattern, choice) for _, keyword, pattern, _, _ in licenses.signatures() for choice in (0, -1))


def test_packing_fills_sequences_without_gaps(spark, docs, vocabulary):
    long_text = docs.limit(1).withColumns({"doc_id": F.lit(10_000).cast("long"), "text": F.repeat(F.lit("Ein sehr langer Text. "), 90_000)})
    docs = docs.union(long_text)
    rows = packing.pack_documents(docs, vocabulary, 256).toPandas().sort_values(["sequence_id", "offset"])
    for _, sequence in rows.groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]]
        assert ends[-1] <= 256
    library, expected = Tokenizer.from_file(vocabulary), set()
    for doc_id, text in texts_of(docs).items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT], "<u4")
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            expected.add((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    found = rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)
    assert len(rows) == len(expected)
    assert {tuple(map(int, row)) for row in found} == expected


def test_small_tables_fill_few_sequences_however_many_partitions(spark, vocabulary):
    docs = spark.createDataFrame([(i, "a few words") for i in range(300)], "doc_id long, text string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "200"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert packing.pack_documents(docs, vocabulary).select("sequence_id").distinct().count() == 1
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def test_two_pieces_replace_the_smallest_if_they_fill_the_gap():
    bins, _ = packing.pack_block(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_blocks_need_few_sequences():
    lengths = np.random.default_rng(0).integers(1, 4097, 5000)
    bins, _ = packing.pack_block(lengths, 4096)
    assert np.bincount(bins, weights=lengths).max() <= 4096
    longer_than_half = int((lengths > 2048).sum())
    assert bins.max() + 1 <= 1.02 * max(packing.fewest_sequences(int(lengths.sum())), longer_than_half)
