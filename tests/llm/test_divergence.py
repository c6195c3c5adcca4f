"""Divergence of sources against the plain sum over all terms, on documents that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from piste.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, places string, slice int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_documents, top):
    texts = defaultdict(list)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        texts[lang or ""].append((source or "", [t.translate(LOWER) for t in terms]))
    apart, found = lambda p, q: (p - q) ** 2 // (p + q), []
    for lang, docs in texts.items():
        kept = [t for t, n in Counter(t for _, terms in docs for t in set(terms)).items() if n >= min_documents]
        counts = defaultdict(Counter)
        for source, terms in docs:
            counts[source].update(terms)
            counts[None].update(terms)
        share = {}
        for source, of in counts.items():
            total = sum(of[t] for t in kept) + 2 * len(kept)
            share[source] = {t: 1 + 10**9 * (of[t] + 2) // total for t in kept}
        usual = share.pop(None)
        for source, p in share.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other) for other, q in share.items() if other != source]
            terms = [(-apart(p[t], usual[t]), t) for t in kept if counts[source][t] and p[t] > usual[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items = sorted(items, key=lambda x: (x[0], x[1].encode()))[:limit]
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("slice_postings", [200_000, 20])
def test_divergence_is_the_sum_over_all_terms(spark, slice_postings):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcDEé한") for _ in range(rng.randint(1, 3))) for _ in range(150)]
    rows = []
    for i in range(400):
        source = rng.choice(["hub", "hub", "hub", "a", "b", "Ä", None, ""])
        text = rng.choice([" ", "-", "1\n"]).join(rng.choice(words[: 40 + 10 * len(source or "")]) for _ in range(rng.randint(0, 40)))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), source))
    rows += [(400, None, "en", "silent"), (401, "", "xx", "a"), (402, "rare words", "xx", "b"), (402, "rare words", "xx", "b")]
    rows += [(403, "long " * 300_000, "en", "a"), (403, "x" * 3_000_000, "de", "a")]
    docs = spark.createDataFrame([(*row, "x", None, 1) for row in rows], SCHEMA)
    found = divergence.audit(docs, slice_postings=slice_postings)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 10, 10)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).collect() == []
