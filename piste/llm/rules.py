"""Quality rules whose cutoffs are chosen so that few good documents are rejected.

A document is measured by counts of words, symbols, repeated lines and repeated word sequences. Its shares of symbols,
repeated words and capitals are brought to one scale, and the largest of them says how far it stands out from prose. On
labelled documents, cutoffs of that number are tested from the one that rejects least to the first that fails: the exact
binomial probability of seeing so few good documents beyond the cutoff, if its rate of false rejections were the permitted
one, must stay below the significance level divided by the number of languages tested. As each cutoff rejects all that the
ones before it do, the tests of a language need no further division. Of the cutoffs that pass, the one that catches most
bad documents is used, and among equals the one that rejects least. Languages with too few labels for a test are tested
together. If all labels together are too few, no cutoff passes and only the fixed rules reject.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piste.llm.batches import materialize, text_key

BLANKS = "[ \\t-\\r]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
FALSE_REJECTIONS = 0.01
SIGNIFICANCE = 0.05
#: How many times the share of symbols a share of repeated words or capitals must be to stand out as much.
COMMONER = 5
#: Cutoffs of the share of symbols, and of the other shares on its scale.
CUTOFFS = [round(0.01 * i, 2) for i in (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50, 60, 70, 80, 90)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and use it several times in an expression."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, window: int) -> Column:
    """Number of words inside word windows that occur at least twice, first occurrences included."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.coalesce(F.least(F.get(starts, i + 1) - at, F.lit(window)), F.lit(window)))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        def has_twin(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            return before.eqNullSafe(x["hash"]) | after.eqNullSafe(x["hash"])

        return F.array_sort(F.transform(F.filter(ordered, has_twin), lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        found = _let(_let(F.array_sort(pairs), repeated), covered)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(F.lit(0))

    def windows(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(found) - window + 1)
        return _let(F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, window))), count)

    return _let(words, lambda found: F.when(F.size(found) > window, windows(found)).otherwise(F.lit(0))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts over every whole text: doc_id, text_key, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals.

    Words are what ASCII white space separates. A null or empty text has none, and all its counts are 0. A null
    language is a language of its own. Every row is measured, repeated ones too.
    """
    text = F.coalesce("text", F.lit(""))
    only = lambda characters: F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    words = docs.select("doc_id", "lang", text.alias("text"), F.array_remove(F.split(text, BLANKS), "").alias("words"))
    return words.select(
        "doc_id",
        text_key().alias("text_key"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", BLANKS, "")).cast("long").alias("word_chars"),
        only("#*$%&|<>").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), WINDOW_WORDS).alias("n_repeat_words"),
        only("A-Z").alias("n_capitals"),
    )


def _base_failed() -> Column:
    """Whether the fixed rules reject a document: too few words, or too many repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _oddity() -> Column:
    """How far a document stands out from prose: its largest share, on the scale of symbols."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return F.greatest(
        F.col("n_symbols") / chars, F.col("n_repeat_words") / (words * COMMONER), F.col("n_capitals") / (chars * COMMONER)
    )


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series ten steps higher up."""
    x = n + 10.0
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - sum((F.log(n + float(i)) for i in range(2, 11)), F.log(n + 1.0))


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """Probability of at most k successes in n trials of probability p; 1 where k is at or above the mean."""
    k, n = k.cast("double"), n.cast("double")
    highest = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(p) + (n - k) * F.log(1 - p)
    # Terms shrink from k downwards and are nothing twenty standard deviations further down.
    steps = F.sequence(F.lit(0), F.least(k, 20 * F.sqrt(n) + 100).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    step = lambda s, j: F.struct(
        (s["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"), (s["total"] + s["term"]).alias("total")
    )
    tail = F.exp(highest) * F.aggregate(steps, start, step, lambda s: s["total"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(tail)


def _strata(languages: DataFrame, false_rejections: float, significance: float) -> DataFrame:
    """What is tested together: lang, stratum (null for the languages that share one) and n_strata.

    ``languages`` holds lang and good, its number of good labels. Languages with too few for a test of their own share a
    stratum. While it has too few as well, the next larger language joins it.
    """
    everywhere = Window.partitionBy(F.lit(0))  # one row for each language
    ordered = everywhere.orderBy("good", "lang")
    enough = F.log(significance / F.count("*").over(everywhere)) / math.log(1 - false_rejections)
    smaller = F.sum("good").over(ordered.rowsBetween(Window.unboundedPreceding, -1))  # null for the smallest
    shared = (F.col("good") < enough) | F.coalesce(smaller < enough, F.lit(False))
    # The smallest language has company only if it needs it.
    alone = F.min("good").over(everywhere) >= enough
    strata = languages.select("lang", F.when(alone | ~shared, F.col("lang")).alias("stratum"))
    return strata.withColumn("n_strata", F.size(F.collect_set(F.struct("stratum")).over(everywhere)))


def choose_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    false_rejections: float = FALSE_REJECTIONS,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """The cutoff that may be used in each language: lang, cutoff.

    ``labels`` holds doc_id and quality (1 good, 0 bad); of several labels of a document the lowest counts, and null
    ones do not. Only documents that pass the fixed rules are counted. The cutoff of a language rejects more than
    ``false_rejections`` of its good documents with a probability of ``significance`` at most, over all languages. For
    languages that are tested together, this holds for their documents taken together.
    """
    judged = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    level = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda cutoff: cutoff < F.col("oddity")))
    shown = measured.select("doc_id", "lang", _oddity().alias("oddity"), _base_failed().alias("failed"))
    counts = materialize(
        shown.join(judged, "doc_id", "left")
        .groupBy("lang", level.alias("level"))
        .agg(
            F.count_if(~F.col("failed") & (F.col("quality") == 1)).alias("good"),
            F.count_if(~F.col("failed") & (F.col("quality") == 0)).alias("bad"),
        )
    )
    strata = _strata(counts.groupBy("lang").agg(F.sum("good").alias("good")), false_rejections, significance)
    # A document of level i lies beyond the first i cutoffs.
    passed = F.explode(F.sequence(F.lit(0), F.col("level")))
    beyond = counts.join(strata, "lang").select("stratum", "n_strata", "good", "bad", passed.alias("level"))
    beyond = beyond.groupBy("stratum", "n_strata", "level").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    tested = beyond.withColumn("all_good", F.max("good").over(Window.partitionBy("stratum")))
    tail = binomial_tail(F.col("good"), F.col("all_good"), F.lit(false_rejections))
    # The probability grows with each lower cutoff, so none passes after the first that fails.
    tested = tested.filter((F.col("level") > 0) & (tail <= significance / F.col("n_strata")))
    best = tested.groupBy(F.col("stratum").alias("of")).agg(F.max(F.struct("bad", "level")).alias("best")).filter("best.bad > 0")
    cutoff = F.array(*map(F.lit, CUTOFFS))[F.col("best.level") - 1]
    return strata.join(best, F.col("stratum").eqNullSafe(F.col("of"))).select("lang", cutoff.alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts with base_failed (too few words, or too many repeated) and kept (no rule rejects it)."""
    measured = materialize(measure(docs))
    cutoffs = materialize(choose_cutoffs(measured, labels)).withColumnRenamed("lang", "of_lang")
    judged = measured.join(cutoffs, measured.lang == cutoffs.of_lang, "left").withColumn("base_failed", _base_failed())
    rejected = F.coalesce(_oddity() > F.col("cutoff"), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("of_lang", "cutoff")
