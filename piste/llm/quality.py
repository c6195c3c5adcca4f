"""Document quality from the text and from where it was found, by hierarchical empirical Bayes.

The text gives evidence: log likelihood ratios, learned from labelled documents, of its byte trigrams on average and of
how much it repeats itself. The place gives a prior: the rate of good documents of its path is shrunk towards that of
its host, and the host's towards that of all, each the more the fewer labelled documents it has. How strongly to
shrink follows from how much the rates really differ between places (method of moments). Prior and evidence add up to
the probability that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piste.llm.batches import materialize, slices

TRIGRAM_SLOTS = 1 << 16
LEVELS = 24
KEPT_PROBABILITY = 0.5
TRAINING_LABELS = 10_000
MAX_SHRINKAGE = 1000.0


def _trigrams(text: bytes) -> np.ndarray:
    """How often each slot of hashed byte trigrams occurs."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    mixed = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
    return np.bincount(mixed >> np.uint32(16), minlength=TRIGRAM_SLOTS)


def _repetition(text: bytes) -> float:
    """Share of word triples that occurred before in the text."""
    words = text.split()
    triples = len(words) - 2
    return 1 - len(set(zip(words, words[1:], words[2:], strict=False))) / triples if triples > 0 else 0.0


def trigram_weights(labelled: DataFrame) -> np.ndarray:
    """Log likelihood ratio (good to bad) of each trigram slot, from texts with their quality.

    The counts are summed by slot before they are collected: TRIGRAM_SLOTS rows, whatever the input.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, TRIGRAM_SLOTS), np.int64)
        for batch in slices(batches):
            for text, quality in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["quality"].to_pylist(), strict=True):
                if len(text) > 2:
                    counts[quality] += _trigrams(text)
        slots = np.flatnonzero(counts.sum(axis=0))
        columns = [pa.array(x) for x in (slots, counts[0][slots], counts[1][slots])]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "bad", "good"])

    counted = labelled.select("text", "quality").mapInArrow(run, "slot bigint, bad bigint, good bigint")
    sums = counted.groupBy("slot").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    counts = np.ones((2, TRIGRAM_SLOTS))
    for i, name in enumerate(("bad", "good")):
        counts[i][sums["slot"].to_numpy()] += sums[name].to_numpy()
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def _scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, host, path, and the text's two scores cut into levels (null for texts too short to judge)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in slices(batches):
            wording, repeating = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                if len(text) > 2:
                    mean = float(_trigrams(text) @ weights) / (len(text) - 2)
                    wording.append(int(np.clip(np.floor((mean + 1.2) * 10), 0, LEVELS - 1)))
                    repeating.append(int(_repetition(text) * (LEVELS - 1)))
                else:
                    wording.append(None)
                    repeating.append(None)
            columns = [*batch.select(["doc_id", "host", "path"]), pa.array(wording, pa.int32()), pa.array(repeating, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "host", "path", "wording", "repeating"])

    return docs.mapInArrow(run, "doc_id bigint, host string, path string, wording int, repeating int")


def _evidence(judged: DataFrame, level: str) -> DataFrame:
    """Log likelihood ratio of each level of a score, every level starting with one document spread by class size."""
    counts = judged.filter(F.col(level).isNotNull()).groupBy(level)
    counts = counts.agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    total = counts.agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    ratio = F.log((F.col("good") + 0.5) / (F.col("all_good") + 1)) - F.log((F.col("bad") + 0.5) / (F.col("all_bad") + 1))
    return counts.join(F.broadcast(total)).select(level, ratio.alias(f"{level}_evidence"))


def _shrinkage(groups: DataFrame, parent_rate: Column) -> Column:
    """Number of documents that a parent's rate is worth: the beta prior's size, by the method of moments."""
    expected = parent_rate * (1 - parent_rate)
    excess = F.sum(F.pow(F.col("good") - F.col("n") * parent_rate, 2) - F.col("n") * expected)
    between = excess / F.sum(F.col("n") * (F.col("n") - 1) * expected)
    return F.when(between > 1 / MAX_SHRINKAGE, F.greatest(1 / between - 1, F.lit(1.0))).otherwise(MAX_SHRINKAGE)


def site_priors(judged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Posterior rates of good documents: of all (one row), by host, and by host and path."""
    count = [F.sum("quality").cast("double").alias("good"), F.count("*").cast("double").alias("n")]
    paths = materialize(judged.groupBy("host", "path").agg(*count))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    overall = hosts.agg(((F.coalesce(F.sum("good"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("rate"))
    posterior = lambda parent: (F.col("good") + F.col("size") * parent) / (F.col("n") + F.col("size"))
    hosts = hosts.join(F.broadcast(overall))
    hosts = hosts.join(F.broadcast(hosts.agg(_shrinkage(hosts, F.col("rate")).alias("size"))))
    hosts = materialize(hosts.select("host", posterior(F.col("rate")).alias("host_rate")))
    paths = paths.join(hosts, "host")
    paths = paths.join(F.broadcast(paths.agg(_shrinkage(paths, F.col("host_rate")).alias("size"))))
    return overall, hosts, materialize(paths.select("host", "path", posterior(F.col("host_rate")).alias("path_rate")))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Probability that each document is good.

    ``labels`` holds doc_id and quality (1 good, 0 bad); the lowest of several labels counts, null ones do not.
    ``host`` and ``path`` name the columns that say where a document comes from; nulls form a place of their own. A
    place without labels takes the rate of the next wider one, and a text under three bytes has no evidence. The
    trigram weights are learned from half of the labelled documents, TRAINING_LABELS at most, and weighed on the other half.
    Returns doc_id, text_evidence, host_rate, path_rate, probability and kept for every row.
    """
    place = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias
    docs = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), place(host)("host"), place(path)("path")
    )
    labels = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Half of the labels teach what wording is good, the others how far to trust that; for places all of them count.
    teaches = F.xxhash64("doc_id") % 2 == 0
    # A sample of bounded size, so that texts need no shuffle.
    sample = F.broadcast(labels.filter(teaches).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_LABELS))
    scored = materialize(_scored(docs, trigram_weights(docs.join(sample, "doc_id"))))
    judged = materialize(scored.join(labels, "doc_id"))
    overall, hosts, paths = site_priors(judged)
    for level in ("wording", "repeating"):
        scored = scored.join(F.broadcast(_evidence(judged.filter(~teaches), level)), level, "left")  # LEVELS rows at most
    scored = scored.join(hosts, "host", "left").join(paths, ["host", "path"], "left").join(F.broadcast(overall))
    evidence = F.coalesce("wording_evidence", F.lit(0.0)) + F.coalesce("repeating_evidence", F.lit(0.0))
    host_rate = F.coalesce("host_rate", "rate")
    path_rate = F.coalesce("path_rate", host_rate)
    odds = evidence + F.log(path_rate / (1 - path_rate))
    result = scored.select(
        "doc_id",
        evidence.alias("text_evidence"),
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        (1 / (1 + F.exp(-odds))).alias("probability"),
    )
    return result.withColumn("kept", F.col("probability") >= KEPT_PROBABILITY)
