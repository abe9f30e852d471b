"""Drawing documents that look like a target set, by importance weights over hashed n-grams.

An n-gram's bucket is a checksum of its text. Each bucket has a gain: how much more
often the target uses it than the documents do. A document's weight is the sum of its
gains, and noise fixed by its id turns the highest weights into a draw without
replacement in proportion to them.

Texts are taken apart by Arrow kernels. Words become numbers in a dictionary of their
batch, neighbouring numbers form n-grams, and only distinct n-grams are hashed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.arrow_words import batch_words, raw_words
from airlake.sources.tables import stored

#: Everything but digits, lower-case letters and characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every n-gram of 1 to ``longest`` words, and the words of each text."""
    words, index, lengths = batch_words(texts, BETWEEN)
    raw = raw_words(words)
    text = np.repeat(np.arange(len(lengths)), lengths)
    hashed = np.fromiter((crc32(w) % buckets for w in raw), np.int64, len(raw))
    texts_of, found = [text], [hashed[index]]
    place, grams = index.astype(np.int64), raw
    for width in range(2, longest + 1):
        # A longer n-gram is one that is a word shorter, and the word after it.
        same = text[: len(text) - width + 1] == text[width - 1 :]
        pairs, place_of = np.unique(place[: len(same)] << 32 | index[width - 1 :], return_inverse=True)
        grams = [grams[p >> 32] + b" " + raw[p & 0xFFFFFFFF] for p in pairs.tolist()]
        hashed = np.fromiter((crc32(g) % buckets for g in grams), np.int64, len(grams))
        place = place_of.astype(np.int64)
        texts_of.append(text[: len(same)][same])
        found.append(hashed[place][same])
    return np.concatenate(texts_of), np.concatenate(found), lengths


def bucket_counts(texts: Column, table: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(feature_buckets(batch.column(0), longest, buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counted = table.select(texts.alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's add-one shares, rounded down."""
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    ratios = ((t + 1) * (all_source + n) / ((s + 1) * (all_target + n)) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1, least_words: int = 20, buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` of the rows of ``docs`` with at least ``least_words`` words.

    Both tables have a ``text``, ``docs`` also a ``doc_id``. Returns for every row
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1 by falling
    score, then by rising doc_id; null if not drawn). A null text has no words. A row
    without doc_id takes part with an empty id and comes after equal scores.
    """
    gains = bucket_gains(*(bucket_counts(F.col("text").cast("string"), t, longest, buckets) for t in (docs, target)))
    sent = docs.sparkSession.sparkContext.broadcast(gains)
    result = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        text, found, lengths = feature_buckets(texts, longest, buckets)
        size = len(lengths)
        order = np.argsort(text, kind="stable") if longest > 1 else slice(None)
        features = np.bincount(text, minlength=size)
        sums = np.concatenate(([0], np.cumsum(sent.value[found[order]])))
        ends = np.cumsum(features)
        parts = [lengths, features, sums[ends] - sums[ends - features]]
        return pa.StructArray.from_arrays([pa.array(p.astype(np.int64)) for p in parts], fields=list(result))

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = docs.select("doc_id", weigh(F.col("text").cast("string")).alias("w"), drawn.alias("u")).select(
        "doc_id", "w.*", (F.col("w.weight") + F.floor(-1000 * F.log(-F.log("u")))).alias("score")
    )
    # The rows are sorted once over all tasks; a row's rank is its place in its task after those of earlier tasks.
    able = F.col("n_words") >= least_words
    placed = stored(
        weighed.withColumn("able", able)
        .repartitionByRange(F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id"))
        .sortWithinPartitions(F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id"))
        .withColumn("place", F.monotonically_increasing_id()),
        "weighed-documents",
    )
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("able").alias("able_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("able_rows").over(Window.partitionBy()).alias("all_able")
    )
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    chosen = F.col("able") & (rank <= F.floor(F.col("all_able") * percent / 100))
    # One row for each task of the sort.
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(chosen, rank).alias("rank")
    )
