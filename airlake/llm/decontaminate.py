"""Finding copies of benchmark items in training documents, edited ones included.

A document is aligned with an item by Smith-Waterman: a common word scores 1, a
changed, added or missing word costs 1. A copy that keeps four words in five scores
about 0.6 per word of the item, the least that counts.

Only places that can reach that score are aligned. Each edit breaks few of the item's
runs of ``SEED_WORDS`` words, so a copy of n words that scores at least ``least`` per
word keeps ``(2 * least - 1) * n - 2`` of them or more, all shifted by nearly the same
distance. That bound depends on the item and the document alone, so it holds however
often a passage occurs in the corpus. Copies of items of up to ten words can score 0.6
without an intact run; these are found only if one is left.

Items are handled in blocks of bounded size. A block's seeds are broadcast, and each
document is searched and aligned where it is, so no text is moved.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.words import folded_words

SEED_WORDS = 3
LEAST_SCORE = 0.6
ITEMS_AT_ONCE = 20_000


class Seeds:
    """Seeds of a block of items: numbered words, sorted seed codes and where each seed occurs."""

    def __init__(self, items: list[tuple[int, bytes]]):
        texts = [(i, folded_words(t)) for i, t in items]
        self.numbers = {w: n for n, w in enumerate(sorted({w for _, t in texts for w in t}), 1)}
        self.items = [(i, np.array([self.numbers[w] for w in t], np.int64)) for i, t in texts]
        codes = [self.codes(words)[1] for _, words in self.items]
        self.known = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]))
        # Places of seed s are first[s] to first[s + 1] of the arrays ``item`` and ``offset``.
        seed = np.searchsorted(self.known, np.concatenate([np.zeros(0, np.int64), *codes]))
        order = np.argsort(seed, kind="stable")
        self.first = np.searchsorted(seed[order], np.arange(len(self.known) + 1))
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(c)) for c in codes)])[order]
        self.sizes = np.array([len(words) for _, words in self.items], np.int64)

    @staticmethod
    def codes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of runs of known words, and the runs as numbers."""
        n = len(words) - SEED_WORDS + 1
        if n < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        parts = [words[k : k + n] for k in range(SEED_WORDS)]
        at = np.flatnonzero(np.minimum.reduce(parts) > 0)
        code = np.zeros(len(at), np.int64)
        for part in parts:
            code = code << 21 | part[at]
        return at, code

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The numbered words of a text, and place and index of each seed in it."""
        found = folded_words(text)
        words = np.fromiter(map(self.numbers.get, found, repeat(0)), np.int64, len(found))
        at, code = self.codes(words)
        if not len(self.known) or not len(at):
            return words, at[:0], at[:0]
        seed = np.minimum(np.searchsorted(self.known, code), len(self.known) - 1)
        hit = self.known[seed] == code
        return words, at[hit], seed[hit]

    def likely(self, at: np.ndarray, seed: np.ndarray, least: float) -> list[tuple[int, int]]:
        """(item, shift) of all places where enough seeds of an item have nearly the same shift.

        The shift is the place where the item would begin. It is the lowest of the
        seeds counted, and the list is sorted.
        """
        each = self.first[seed + 1] - self.first[seed]
        places = np.arange(each.sum()) + np.repeat(self.first[seed] - np.cumsum(each) + each, each)
        item, shift = self.item[places], np.repeat(at, each) - self.offset[places]
        if not item.size:
            return []
        low = int(shift.min())
        width = int(shift.max()) - low + int(self.sizes.max()) + 1
        key = np.sort(item * width + shift - low)
        item, size = key // width, self.sizes[key // width]
        needed = np.maximum(1, np.ceil((2 * least - 1) * size - 2 - 1e-9))
        found = np.searchsorted(key, key + room(size, least), "right") - np.arange(len(key)) >= needed
        return list(zip(item[found].tolist(), (key[found] % width + low).tolist(), strict=True))


def room(size, least: float):
    """By how many words a copy of ``size`` words can be longer, shorter or shifted within."""
    return np.int64(np.floor((1 - least) * size + 1e-9))


def align(item: np.ndarray, words: np.ndarray) -> int:
    """Smith-Waterman score of the best local alignment (match 1, mismatch and gap -1)."""
    columns = np.arange(len(words) + 1)
    row, best = np.zeros(len(words) + 1, np.int64), 0
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(words == word, 1, -1))
        row = np.maximum.accumulate(step + columns) - columns
        best = max(best, int(row.max()))
    return best


def matches(text: bytes, seeds: Seeds, least: float) -> list[tuple[int, float]]:
    """(item_id, score per word of the item) of every item with a copy in ``text``."""
    words, at, seed = seeds.find(text)
    windows: dict[int, list[list[int]]] = {}
    for k, shift in seeds.likely(at, seed, least):
        size = len(seeds.items[k][1])
        slack = int(room(size, least))
        low, high = max(0, shift - slack), shift + size + slack
        spans = windows.setdefault(k, [])
        if spans and low <= spans[-1][1] and high - spans[-1][0] <= 8 * size:
            spans[-1][1] = high
        else:
            spans.append([low, high])
    found = []
    for k, spans in windows.items():
        item_id, item = seeds.items[k]
        score = max(align(item, words[a:b]) for a, b in spans) / len(item)
        if score >= least:
            found.append((item_id, score))
    return found


def _blocks(docs: DataFrame, benchmark: DataFrame, least: float):
    """A column function for each block of items: text to its matching items."""
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    number = -(-items.count() // ITEMS_AT_ONCE)
    for block in range(number):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == block).toArrow()
        seeds = spark.sparkContext.broadcast(Seeds(list(zip(part["item_id"].to_pylist(), part["text"].to_pylist(), strict=True))))

        @F.arrow_udf("array<struct<item_id: bigint, score: double>>")
        def found(texts: pa.Array) -> pa.Array:
            rows = [[{"item_id": i, "score": s} for i, s in matches(t.as_py() or b"", seeds.value, least)] for t in texts]
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())])))

        yield found


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Pairs (``doc_id``, ``item_id``, ``score``) of documents and the items they copy.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. A
    score of 1 is a copy without changes. Texts without words, nulls and items of
    fewer than three words match nothing; repeated rows match each on their own.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    for copies in _blocks(docs, benchmark, least):
        pairs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(copies(F.col("text").cast("binary"))).alias("of"))
        found = found.union(pairs.select("doc_id", "of.item_id", "of.score"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Keep the rows of ``docs`` that copy no benchmark item, columns unchanged."""
    for copies in _blocks(docs, benchmark, least):
        docs = docs.where(F.size(copies(F.col("text").cast("binary"))) == 0)
    return docs
