"""How far the sources of a language diverge in the terms they use.

Every source has a smoothed share of each term of its language, and the divergence of two sources is summed over all
terms. Most terms are missing from most sources, and there all shares of a source are equal (its baseline). So the sum
over all terms is taken for the baselines first. Then each source's terms are looked up in an index from terms to the
sources that use them, and what each lookup changes is added to one accumulator with a place for every other source.
No pair of a term's sources is ever a row.

Terms are dealt to tasks by hash, each with all sources that use them, and the tasks' sums are added up.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piste.llm.batches import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARES = 1_000_000_000
SMOOTHING = 2
SLICE_POSTINGS = 200_000
HELD_TERMS = 600_000
PIECE_BYTES = 4 << 20

# Upper-case ASCII letters become lower-case ones, and all other ASCII characters but letters separate terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, piece by piece."""
    at, text = 0, text.translate(LETTERS)
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms and the documents that hold them for each language and source, as far as memory allows."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (places, docs) in held.items():
            terms = list(places)
            columns = [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
            columns.append(pa.array(terms, pa.binary()).cast(pa.string()))
            columns += [pa.array([of[term] for term in terms], pa.int64()) for of in (places, docs)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "places", "docs"])
        held.clear()

    fresh = 0
    for batch in batches:
        for lang, source, text in zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True):
            places, docs = held[lang, source]
            before, distinct = len(places), set()
            for terms in _terms(text):
                places.update(terms)
                distinct.update(terms)
            docs.update(distinct)
            fresh += len(places) - before + (len(text) >> 10)  # long terms take memory, too
            if fresh >= HELD_TERMS:
                yield from flush()
                fresh = 0
    yield from flush()


def common_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """How often each source uses each term that occurs in at least ``min_documents`` documents of its language.

    Returns lang, source, term, places, lang_places (those of all sources) and is_first, true for one source of each term.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    counted = docs.select(_named("lang"), _named("source"), text).mapInArrow(
        _count, "lang string, source string, term string, places bigint, docs bigint"
    )
    # Dealt by term alone, so that all that follows finds a term's sources in one place.
    counts = counted.repartition("lang", "term").groupBy("lang", "term", "source")
    counts = counts.agg(F.sum("places").alias("places"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    known = counts.select(
        *("lang", "source", "term", "places"),
        F.sum("docs").over(of_term).alias("docs"),
        F.sum("places").over(of_term).alias("lang_places"),
        (F.col("source") == F.min("source").over(of_term)).alias("is_first"),
    )
    return known.filter(F.col("docs") >= min_documents).drop("docs")


def _named(column: str) -> Column:
    return F.coalesce(column, F.lit("")).alias(column)


def _share(places: str, total: str) -> Column:
    """Smoothed share of a term in billionths, from 1 up. Decimals keep it exact for counts of any size."""
    part = f"cast({places} + {SMOOTHING} as decimal(20)) * {SHARES}bd"
    return F.expr(f"1 + {part} div cast(nullif({total} + {SMOOTHING} * n_terms, 0) as decimal(20))")


def _apart(p, q):
    return (p - q) * (p - q) // (p + q)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the divergence of all sources of a language over one slice of its terms.

    Rows without a term give each source's baseline; the others are the slice of the index.
    """
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    is_baseline = pc.is_null(table["term"])
    sources, postings = table.filter(is_baseline), table.filter(pc.invert(is_baseline))
    names, base = sources["source"].combine_chunks(), sources["base"].to_numpy()
    peer = pc.index_in(postings["source"], names).to_numpy()
    term = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((peer, term))
    peer, term, share = peer[order], term[order], postings["share"].to_numpy()[order]
    n_terms = int(term.max(initial=-1)) + 1
    first = np.searchsorted(term, np.arange(n_terms + 1))
    by_source = np.argsort(peer, kind="stable")
    starts = np.searchsorted(peer[by_source], np.arange(len(base) + 1))
    for row in range(len(base)):
        own = by_source[starts[row] : starts[row + 1]]
        total = n_terms * _apart(base[row], base)
        # Where only this source has a term, its share stands against the others' baselines.
        alone = np.zeros(len(base), np.int64)
        for value, times in zip(*np.unique(share[own], return_counts=True), strict=True):
            alone += times * (_apart(value, base) - _apart(base[row], base))
        # Where another one has it, too, both baselines are replaced.
        for part in np.array_split(own, 1 + len(own) * len(base) // SLICE_POSTINGS):
            begin, sizes = first[term[part]], first[term[part] + 1] - first[term[part]]
            at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            p, q, other = np.repeat(share[part], sizes), share[at], peer[at]
            change = _apart(p, q) - _apart(p, base[other]) - _apart(base[row], q) + _apart(base[row], base[other])
            np.add.at(total, other, change)
        others = np.flatnonzero(np.arange(len(base)) != row)
        here, there = pa.array(np.full(len(others), row)), pa.array(others)
        lang = pa.array([table["lang"][0].as_py()] * len(others), pa.string())
        for a, b, value in ((here, there, total + alone), (there, here, alone)):
            columns = [lang, names.take(a), names.take(b), pa.array(value[others], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])


def audit(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    slice_postings: int = SLICE_POSTINGS,
) -> DataFrame:
    """Divergence of every two sources of a language, and the terms that set each source apart from its language.

    Takes text, lang and source; null ones count as empty. Terms are runs of letters and non-ASCII characters with A-Z
    in lower case; those in at least ``min_documents`` documents of a language count there. Returns lang, source, part,
    item, value and rank (from 1, by falling value and then by item): part ``pair`` has a row for each other source of
    the language, part ``term`` the ``top_terms`` terms that the source uses more than its language does. Sources
    without terms are compared, too. Repeated rows count as often as they occur, other columns are ignored, and an empty
    table gives no rows.
    """
    postings = materialize(common_terms(docs, min_documents))
    langs = postings.filter("is_first").groupBy("lang")
    langs = langs.agg(F.count("term").alias("n_terms"), F.sum("lang_places").alias("lang_total"))
    totals = postings.groupBy("lang", "source").agg(F.sum("places").alias("total"))
    groups = docs.select(_named("lang"), _named("source")).distinct()
    groups = groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.fillna(0, ["n_terms", "lang_total", "total"])
    groups = materialize(groups.withColumn("base", F.coalesce(_share("0", "total"), F.lit(1))))

    shares = postings.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("places", "total").alias("share"), _share("lang_places", "lang_total").alias("usual")
    )
    value = F.expr("(share - usual) * (share - usual) div (share + usual)")
    apart = shares.filter("share > usual").withColumns({"part": F.lit("term"), "item": F.col("term"), "value": value})
    apart = apart.select("lang", "source", "part", "item", "value")

    slices = math.ceil((postings.count() + 1) / slice_postings)
    slice_of_term, none = F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"), F.lit(None).cast("bigint")
    index = shares.select("lang", slice_of_term, "source", "term", "share", none.alias("base"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))).alias("slice")
    baselines = groups.select("lang", every, "source", F.lit(None).cast("string"), none, "base")
    sums = index.union(baselines).groupBy("lang", "slice")
    sums = sums.applyInArrow(_compare, "lang string, source string, item string, value bigint")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(best)).union(
        apart.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms)
    )
