"""Log-probability of texts under a class-based bigram model.

Every word belongs to a class, and P(word | previous word) is P(class | previous
class) times P(word | class). The most frequent words each have their own place in the
clustering; all others take the class of their ending, and share its probability by
their own counts. Exchange clustering moves units (words and endings) between classes
while that raises the likelihood of the training texts.

Counts of all words lie in a distributed table that grows with the corpus. Only its
most frequent words are sent to where the texts are; the rest of each text's words is
joined to the table.

The model shares out probability over the known words and one symbol for all unknown
ones, as an add-one unigram model does, so both can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.arrow_words import batch_words, raw_words
from airlake.sources.tables import stored

CLASSES = 128
#: Words beyond the most frequent ones are clustered by their last three bytes, in this many groups.
ENDINGS = 4096
#: At most this many words are clustered on their own.
OWN_PLACES = 1 << 15
#: Counts of at most this many words are broadcast (about 7 MB).
NEAR_WORDS = 1 << 18
ROUNDS = 6
#: Weight of the plain class probabilities in the transitions, in tokens.
PRIOR = 5.0
COUNTED_AT_ONCE = 1 << 21
#: The end of a text as a word, a unit and a class.
END = 0


def _hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and ending group of each word."""
    raw = raw_words(words)
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw)).view(np.int64)
    return found, np.fromiter((crc32(w[-3:]) % ENDINGS for w in raw), np.int32, len(raw))


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word, and of the end of a text."""
    for batch in batches:
        words, index, lengths = batch_words(batch.column(0))
        found, endings = _hashes(words)
        used = np.bincount(index, minlength=len(words))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(found, END)),
                pa.array(np.append(endings, -1).astype(np.int32)),
                pa.array(np.append(used, len(lengths)).astype(np.int64)),
            ],
            names=["word", "ending", "uses"],
        )


@dataclass
class Vocabulary:
    """What workers need to know of the words.

    ``words`` holds sorted hashes of the frequent ones, ``uses`` their counts and
    ``units`` their places in the clustering; unit ``1 + e`` stands for the other words
    with ending ``e``. ``tokens`` and ``distinct`` count the whole table.
    """

    words: np.ndarray
    uses: np.ndarray
    units: np.ndarray
    tokens: int
    distinct: int
    discount: float
    unit_uses: np.ndarray
    unit_endings: np.ndarray
    ending_words: np.ndarray

    def find(self, found: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not at hand) and unit of each word."""
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        near = self.words[at] == found
        return np.where(near, self.uses[at], 0), np.where(near, self.units[at], 1 + endings)


def _lowest_level(levels: pa.Table, limit: int) -> int:
    """Lowest level whose words, with those of all higher levels, number at most ``limit``."""
    fits = levels["level"].to_numpy()[np.cumsum(levels["words"].to_numpy()) <= limit]
    return int(fits[-1]) if len(fits) else 1 << 30


def read_vocabulary(counts: DataFrame, near_words: int = NEAR_WORDS, own_places: int = OWN_PLACES) -> Vocabulary:
    """Totals of a stored table of word counts, and its most frequent words.

    Which words are frequent is decided by whole levels of counts, of which there are
    about 16 for each doubling, so words with equal counts are treated alike.
    """
    is_word, level = F.col("word") != END, F.floor(F.log2("uses") * 16).cast("int")
    levels = (
        counts.where(is_word)
        .groupBy(level.alias("level"))
        .agg(F.count("*").alias("words"), F.sum("uses").alias("tokens"), F.count_if(F.col("uses") == 1).alias("once"), F.count_if(F.col("uses") == 2).alias("twice"))
        .orderBy(F.desc("level"))
        .toArrow()
    )
    own_level, near_level = _lowest_level(levels, own_places), _lowest_level(levels, near_words)
    table = counts.where((level >= near_level) | ~is_word).withColumn("own", is_word & (level >= own_level)).orderBy("word").toArrow()
    words, uses, endings, own = (table[c].to_numpy() for c in ("word", "uses", "ending", "own"))
    shared = counts.where(is_word & (level < own_level)).groupBy("ending").agg(F.sum("uses").alias("uses"), F.count("*").alias("words")).toArrow()
    ending_uses, ending_words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    ending_uses[shared["ending"].to_numpy()] = shared["uses"].to_numpy()
    ending_words[shared["ending"].to_numpy()] = shared["words"].to_numpy()
    units = np.where(words == END, END, 1 + endings)
    units[own] = 1 + ENDINGS + np.arange(own.sum())
    once, twice = (int(np.sum(levels[c].to_numpy())) for c in ("once", "twice"))
    texts = int(uses[words == END][0])
    return Vocabulary(
        words=words,
        uses=uses,
        units=units,
        tokens=texts + int(np.sum(levels["tokens"].to_numpy())),
        distinct=(texts > 0) + int(np.sum(levels["words"].to_numpy())),
        discount=once / (once + 2 * twice) if once and twice else 0.5,
        unit_uses=np.concatenate(([texts], ending_uses, uses[own])),
        unit_endings=np.concatenate(([0], np.arange(ENDINGS), endings[own])),
        ending_words=ending_words,
    )


def _unit_sequence(index: np.ndarray, lengths: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Units of the texts of a batch one after the other, each closed by the end."""
    return np.insert(units[index], np.cumsum(lengths), END)


def _count_pairs(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each unit follows another; a text begins after an end."""
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            keys, n = _summed(held)
            pairs = [pa.array((keys >> 32).astype(np.int32)), pa.array((keys & 0xFFFFFFFF).astype(np.int32)), pa.array(n)]
            return pa.RecordBatch.from_arrays(pairs, names=["unit", "next", "n"])

        for batch in batches:
            words, index, lengths = batch_words(batch.column(0))
            after = _unit_sequence(index, lengths, vocabulary.value.find(*_hashes(words))[1]).astype(np.int64)
            keys, n = np.unique(np.concatenate(([END], after[:-1])) << 32 | after, return_counts=True)
            held.append((keys, n))
            size += len(keys)
            if size >= COUNTED_AT_ONCE:
                yield rows()
                held, size = [], 0
        if size:
            yield rows()

    return count


def neighbour_table(pairs: DataFrame) -> DataFrame:
    """One row for each unit with all units before and after it, and how often.

    Pairs are summed first, so a row has at most one entry for each unit and side.
    """
    summed = pairs.groupBy("unit", "next").agg(F.sum("n").alias("n"))
    sides = summed.select(
        F.explode(
            F.array(
                F.struct(F.col("unit").alias("unit"), F.col("next").alias("other"), F.lit(False).alias("before"), "n"),
                F.struct(F.col("next").alias("unit"), F.col("unit").alias("other"), F.lit(True).alias("before"), "n"),
            )
        ).alias("p")
    ).select("p.*")
    return sides.groupBy("unit").agg(F.collect_list(F.struct("other", "before", "n")).alias("near"))


def _by_class(batch: pa.RecordBatch, classes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Units of a batch, and how often each class stands after (first half) and before them."""
    near = batch.column("near")
    row, entry = near.value_parent_indices().to_numpy(), near.flatten()
    other, before, n = (entry.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    key = row.astype(np.int64) * 2 * count + before * count + classes[other]
    return batch.column("unit").to_numpy(), np.bincount(key, n, minlength=len(near) * 2 * count).reshape(-1, 2 * count)


def class_pairs(near: DataFrame, classes: np.ndarray, count: int) -> np.ndarray:
    """How often each class follows each other class."""
    sent = near.sparkSession.sparkContext.broadcast(classes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            units, found = _by_class(batch, sent.value, count)
            np.add.at(total, sent.value[units], found[:, :count])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total.ravel()[some])], names=["pair", "n"])

    rows = near.mapInArrow(add, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(count * count)
    total[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return total.reshape(count, count)


def likelihood(pairs: np.ndarray) -> float:
    """What the classes add to the log-likelihood of the training texts."""

    def entropy(n: np.ndarray) -> float:
        return float((n * np.log(np.maximum(n, 1))).sum())

    return entropy(pairs) - entropy(pairs.sum(axis=0)) - entropy(pairs.sum(axis=1))


def exchange_classes(near: DataFrame, first: np.ndarray, count: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Move units to the class that suits their neighbours best, and return the classes with their pairs.

    A round moves either the even or the odd units, all at once, each as if the others
    stayed. The best classes of all rounds are kept. The end has class 0 to itself.
    """
    spark, classes = near.sparkSession, first
    pairs = class_pairs(near, classes, count)
    best = (likelihood(pairs), classes, pairs)
    for turn in range(rounds):
        sent = spark.sparkContext.broadcast((classes, pairs))

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, together = sent.value
            links = np.log(together + 0.1)
            sizes = np.log(together.sum(axis=1) + 1) + np.log(together.sum(axis=0) + 1)
            for batch in batches:
                units, found = _by_class(batch, known, count)
                gain = found[:, :count] @ links.T + found[:, count:] @ links - found[:, :count].sum(axis=1)[:, None] * sizes
                gain[:, 0] = -np.inf
                target = np.where((units % 2 == turn % 2) & (units != END), gain.argmax(axis=1), known[units])
                yield pa.RecordBatch.from_arrays([pa.array(units), pa.array(target.astype(np.int32))], names=["unit", "target"])

        moved = near.mapInArrow(move, "unit int, target int").toArrow()
        classes = classes.copy()
        classes[moved["unit"].to_numpy()] = moved["target"].to_numpy()
        pairs = class_pairs(near, classes, count)
        if (reached := likelihood(pairs)) > best[0]:
            best = (reached, classes, pairs)
    return best[1], best[2]


@dataclass
class ClassModel:
    """Log10 probabilities of class transitions, and of words in their classes.

    ``emissions`` of an ending is what its words have in common; each adds the
    logarithm of its own discounted count.
    """

    vocabulary: Vocabulary
    classes: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def class_model(vocabulary: Vocabulary, classes: np.ndarray, pairs: np.ndarray) -> ClassModel:
    """Smoothed probabilities from the classes of all units and the pairs of classes."""
    count = len(pairs)
    uses = vocabulary.unit_uses.copy()
    uses[1 : 1 + ENDINGS] += 1  # for words that no text has yet
    in_class = np.maximum(np.bincount(classes, uses, minlength=count), 1)
    plain = (pairs.sum(axis=0) + 1) / (pairs.sum() + count)
    transitions = np.log10((pairs + PRIOR * plain) / (pairs.sum(axis=1, keepdims=True) + PRIOR))
    emissions = np.log10(np.maximum(uses, 1)) - np.log10(in_class[classes])
    emissions[1 : 1 + ENDINGS] = -np.log10(in_class[classes[1 : 1 + ENDINGS]])
    return ClassModel(vocabulary, classes, transitions, emissions)


def train(texts: DataFrame, counts: DataFrame) -> ClassModel:
    """Cluster the words of ``texts`` (one column), whose counts are given, and fit the model."""
    vocabulary = read_vocabulary(counts)
    first = (1 + vocabulary.unit_endings % (CLASSES - 1)).astype(np.int32)
    first[END] = 0
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary)
    near = stored(neighbour_table(texts.mapInArrow(_count_pairs(sent), "unit int, next int, n long")), "unit-neighbours")
    return class_model(vocabulary, *exchange_classes(near, first))


FAR = pa.struct([("word", pa.int64()), ("times", pa.int64()), ("unseen", pa.float64())])
SCORED = "doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double, far array<struct<word: long, times: long, unseen: double>>"


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the words at hand add to each text's sums, and the words whose count is not at hand."""
        m, v = model.value, model.value.vocabulary
        unseen = np.log10(v.discount * v.ending_words + 1)
        end_uses = v.unit_uses[END]
        for batch in batches:
            words, index, lengths = batch_words(batch.column("text"))
            found, endings = _hashes(words)
            uses, units = v.find(found, endings)
            near, size = uses > 0, len(lengths)
            of_text = np.repeat(np.arange(size), lengths)
            by_word = m.emissions[units] + np.where(near & (units <= ENDINGS), np.log10(np.maximum(uses - v.discount, 0.01)), 0)
            sequence = m.classes[_unit_sequence(index, lengths, units)]
            steps = m.transitions[np.append(END, sequence[:-1]), sequence]

            def total(values: np.ndarray) -> np.ndarray:
                return np.bincount(of_text, values[index], minlength=size)

            base = total(np.log10(uses + 1)) + np.log10(end_uses + 1) - (lengths + 1) * np.log10(v.tokens + v.distinct + 1)
            result = total(by_word) + m.emissions[END] + np.bincount(np.repeat(np.arange(size), lengths + 1), steps, minlength=size)
            known = total(near).astype(np.int64) + int(end_uses > 0)
            far = ~near[index]
            keys, times = np.unique(of_text[far] << 32 | index[far], return_counts=True)
            at = keys & 0xFFFFFFFF
            entries = pa.StructArray.from_arrays([pa.array(found[at]), pa.array(times), pa.array(unseen[endings[at]])], fields=list(FAR))
            offsets = pa.array(np.searchsorted(keys >> 32, np.arange(size + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("held_out"), pa.array(lengths + 1), pa.array(known),
                    pa.array(base), pa.array(result), pa.ListArray.from_arrays(offsets, entries),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "far"],
            )

    return score


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every row's ``text``, learnt from the rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (tokens that the training texts have), ``train_tokens``, ``base_score`` (an add-one
    unigram model) and ``score`` (the class model). A null text counts as empty: it
    has only its end. Repeated rows are scored, and learnt from, each on its own; a
    null ``held_out`` means false.
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    training = marked.where("not held_out").select("text")
    no_text = spark.range(1).select(F.lit(END).cast("long").alias("word"), F.lit(-1).alias("ending"), F.lit(0).cast("long").alias("uses"))
    counts = stored(
        training.mapInArrow(_count_words, "word long, ending int, uses long")
        .union(no_text)
        .groupBy("word")
        .agg(F.min("ending").alias("ending"), F.sum("uses").alias("uses")),
        "word-counts",
    )
    model = train(training, counts)
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = spark.sparkContext.broadcast(model)
    parts = stored(
        marked.mapInArrow(_score(sent), SCORED.replace("string", kind, 1)).withColumn("row", F.monotonically_increasing_id()), "text-scores"
    )
    discount = F.lit(model.vocabulary.discount)
    far = parts.select("row", F.inline("far")).join(counts.select("word", "uses"), "word", "left")
    sums = far.groupBy("row").agg(
        F.sum(F.when(F.col("uses").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("uses", F.lit(0)) + 1)).alias("base"),
        F.sum(F.col("times") * F.coalesce(F.log10(F.col("uses") - discount), "unseen")).alias("own"),
    )

    def plus(column: str, more: str) -> Column:
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    return parts.join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "known"), F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        plus("base_score", "base"), plus("score", "own"),
    )
