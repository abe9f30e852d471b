"""Toxicity scores from how much more often toxic texts use an expression than ordinary ones.

An expression is a word or a pair of neighbouring words. Each has its own counts of
the toxic, ordinary and all documents that hold it, in a table that grows with the
corpus. A class keeps only the part of its count that differs from its share of the
common count by more than ``DISCOUNT`` standard deviations, which is what sampling
noise does not explain. All other expressions tell the classes apart by nothing, so
only the few that do are sent to where the texts are. A pair counts in place of its last
word if it points the same way and more strongly.

A text's evidence is the difference of its two log-likelihoods per word. A logistic
curve fitted to labelled texts turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.words import folded_words
from airlake.sources.tables import stored

DISCOUNT = 3.0
#: At most about this many labelled rows are used; they are chosen by hash.
LABELLED_ROWS = 500_000
#: Expressions of this many are counted together before they are sent on.
COUNTED_AT_ONCE = 1 << 21


def expressions(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a text, and of the pairs that end with each word."""
    words = folded_words(text)
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    before = np.concatenate([np.zeros(min(1, len(word)), np.uint64), word[:-1]])
    pair = (before ^ before >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + word * np.uint64(0xC2B2AE3D27D4EB4F)
    return word.view(np.int64), pair.view(np.int64)


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each expression by label; the row without expression counts their words."""
    words, held, marks, size = [0, 0], [], [], 0

    def counted() -> pa.RecordBatch:
        found, at = np.unique(np.concatenate(held), return_inverse=True)
        every = np.bincount(at)
        toxic = np.bincount(at, np.repeat(marks, [len(h) for h in held])).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(every - toxic), pa.array(toxic)], names=names)

    names = ["expression", "ordinary", "toxic"]
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            word, pair = map(np.unique, expressions(text.as_py() or b""))
            words[int(toxic)] += len(word)
            held += [word, pair]
            marks += [int(toxic)] * 2
            size += len(word) + len(pair)
            if size >= COUNTED_AT_ONCE:
                yield counted()
                held, marks, size = [], [], 0
    if size:
        yield counted()
    yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), *(pa.array([n], pa.int64()) for n in words)], names=names)


def _count_every(known):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All documents with each known expression; the row without expression counts their words."""
        words, counts = 0, np.zeros(len(known.value) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                word, pair = map(np.unique, expressions(text.as_py() or b""))
                words += len(word)
                counts[_places(known.value, np.concatenate([word, pair]))] += 1
        some = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *some.tolist()], pa.int64()), pa.array([words, *counts[some].tolist()], pa.int64())], names=["place", "every"]
        )

    return count


def _places(known: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where each of ``found`` stands in the sorted array ``known``; its length if nowhere."""
    if not len(known):
        return np.zeros(len(found), np.int64)
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return np.where(known[at] == found, at, len(known))


def telling_expressions(docs: DataFrame, labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted expressions that tell the classes apart, and the log-ratio of each.

    The log-ratio is the toxic minus the ordinary log-probability. It has one more
    value, 0, for all other expressions. ``labelled`` has ``text`` and ``toxic``,
    ``docs`` the ``text`` of all documents.
    """
    # An expression in so few documents cannot exceed the discount.
    table = stored(
        labelled.select("text", "toxic")
        .mapInArrow(_count_labelled, "expression long, ordinary long, toxic long")
        .groupBy("expression")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .where(F.col("expression").isNull() | (F.col("ordinary") + F.col("toxic") > DISCOUNT)),
        "expression-counts",
    )
    words = table.where("expression is null").first()
    if not words or not words["ordinary"] or not words["toxic"]:
        return np.zeros(0, np.int64), np.zeros(1)
    all_labelled = words["ordinary"] + words["toxic"]
    share = words["toxic"] / all_labelled
    both = F.col("ordinary") + F.col("toxic")
    # Counts of all documents only raise the noise, so nothing else can remain.
    differs = F.abs(F.col("toxic") - share * both) > DISCOUNT * F.sqrt(share * both + 1)
    found = table.where(F.col("expression").isNotNull() & differs).orderBy("expression").toArrow()
    known, ordinary, toxic = (found[c].to_numpy() for c in ("expression", "ordinary", "toxic"))
    counted = (
        docs.select("text")
        .mapInArrow(_count_every(docs.sparkSession.sparkContext.broadcast(known)), "place long, every long")
        .groupBy("place")
        .agg(F.sum("every").alias("every"))
        .toArrow()
    )
    every = dict(zip(counted["place"].to_pylist(), counted["every"].to_pylist(), strict=True))
    scale = all_labelled / every[None]
    shared = np.maximum(np.array([every.get(i, 0) for i in range(len(known))]) * scale, ordinary + toxic)
    expected = share * shared
    beyond = toxic - share * (ordinary + toxic)
    kept = np.sign(beyond) * np.maximum(np.abs(beyond) - DISCOUNT * np.sqrt(expected + 1), 0)
    p_toxic = np.maximum(expected + kept + share, 0.01) / share
    p_ordinary = np.maximum(shared - expected - kept + 1 - share, 0.01) / (1 - share)
    some = kept != 0
    return known[some], np.append((np.log(p_toxic) - np.log(p_ordinary))[some], 0.0)


def evidence(text: bytes, known: np.ndarray, ratios: np.ndarray) -> tuple[float, float]:
    """Log-likelihood difference of a text per word, and per square root of its words."""
    word, pair = expressions(text)
    if not word.size:
        return 0.0, 0.0
    last, own = ratios[_places(known, word)], ratios[_places(known, pair)]
    total = float(np.where((own * last > 0) & (np.abs(own) > np.abs(last)), own, last).sum())
    return total / word.size, total / word.size**0.5


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 1e-3 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1]), slope)
    return weights


def toxicity_score(docs: DataFrame, labels: DataFrame, text: Column) -> Column:
    """Fit both models and return the score (0 to 1) of ``text`` as a column.

    ``docs`` (``doc_id``, ``text``) gives the shared counts, all of it; ``labels``
    (``doc_id``, ``toxic`` 0 or 1) marks the rows to learn from. Of more than
    ``LABELLED_ROWS`` labels a share chosen by hash is used, so their table stays
    small enough to broadcast. Rows with a null id or label teach nothing. Without
    any label every score is 0. A null text counts as empty.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    part = min(1.0, LABELLED_ROWS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(part * (1 << 30))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "doc_id", "left")
    model = spark.sparkContext.broadcast(telling_expressions(marked, marked.where("toxic is not null")))

    @F.arrow_udf("struct<mean: double, scaled: double>")
    def measure(texts: pa.Array) -> pa.Array:
        found = np.array([evidence(t.as_py() or b"", *model.value) for t in texts]).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["mean", "scaled"])

    sample = marked.where("toxic is not null").select("toxic", measure("text").alias("e")).select("toxic", "e.*").toArrow()
    if not sample.num_rows:
        return F.lit(0.0)
    x = np.column_stack([np.ones(sample.num_rows), sample["mean"].to_numpy(), sample["scaled"].to_numpy()])
    base, mean, scaled = map(float, _fit_logistic(x, sample["toxic"].to_numpy().astype(float)))
    found = measure(text.cast("binary"))
    return 1 / (1 + F.exp(-(F.lit(base) + mean * found["mean"] + scaled * found["scaled"])))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every row of ``docs``: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    A quarter of the ids, chosen by checksum, is held out: their labels are never
    learnt from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    score = toxicity_score(docs, labels.where(~held_out), F.col("text"))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Keep the rows of ``docs`` that score under ``threshold``, columns unchanged."""
    return docs.where(toxicity_score(docs, labels, F.col("text")) < threshold)
