"""Packing tokenized documents into sequences of fixed length by best-fit decreasing.

Longest pieces come first, and each goes to the open sequence with the least room
that still holds it. Only lengths matter for that, and there are at most
``capacity`` different ones. So the plan is made from the number of pieces of each
length: a segment tree over the remaining room finds the tightest open sequences
in logarithmic time, and a run of equal pieces fills equal sequences in one step.
The plan's size depends on ``capacity`` and not on the number of documents, yet it
is the packing of all documents together. Each piece then finds its place in the
plan by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.llm.arrow_words import batch_words, raw_words
from airlake.llm.tokens import tokenizer_text, worker_tokenizer
from airlake.sources.tables import stored

CACHED_WORDS = 400_000
#: Texts are tokenized in groups of this size.
BYTES_AT_ONCE = 8_000_000
#: Words of these characters are split, lower-cased and normalised alike everywhere.
PLAIN = re.compile(r"[!-~\xa1-\xac\xae-\xff]+")
WORD_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9\xb2\xb3\xb9\xbc-\xbe]|(?:[^\w\s]|_)+")


def _parts(word: str) -> list[str]:
    """What the tokenizer encodes on its own, or the whole word if that is not certain."""
    if word.isascii() and word.isalpha():
        return [word.lower()]
    plain = PLAIN.fullmatch(word) and "<|" not in word and unicodedata.is_normalized("NFC", word)
    return WORD_PARTS.findall(word.lower()) if plain else [word]


class WordIds(dict):
    """Token ids (little-endian 32-bit) of each white-space separated word of a text."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.parts = tokenizer, {}

    def add(self, words: list[bytes]) -> None:
        """Encode the words that are missing; parts shared by words are encoded once."""
        if len(self) > CACHED_WORDS:
            self.clear()
        if len(self.parts) > CACHED_WORDS:
            self.parts.clear()
        split = {raw: _parts(raw.decode()) for raw in words if raw not in self}
        parts = list({p for found in split.values() for p in found}.difference(self.parts))
        encoded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        self.parts.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(parts, encoded, strict=True))
        known = self.parts
        self.update((raw, known[found[0]] if len(found) == 1 else b"".join([known[p] for p in found])) for raw, found in split.items())


@lru_cache(maxsize=2)
def _worker(source) -> WordIds:
    return WordIds(worker_tokenizer(source.value))


def text_ids(texts: pa.Array, ids: WordIds) -> Iterator[np.ndarray]:
    """Token ids of each text. Words are looked up once for all texts given."""
    words, index, lengths = batch_words(texts, fold=False)
    raw = raw_words(words)
    ids.add(raw)
    known = [ids[w] for w in raw]
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    every, starts = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes
    # Each token of the texts copies its word's run of ids to the next free places.
    run = sizes[index]
    ends = np.concatenate(([0], np.cumsum(run)))
    found = every[np.arange(ends[-1]) + np.repeat(starts[index] - ends[:-1], run)]
    bounds = ends[np.concatenate(([0], np.cumsum(lengths)))]
    return (found[a:b] for a, b in zip(bounds, bounds[1:], strict=False))


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Neighbouring texts of about ``BYTES_AT_ONCE`` together."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // BYTES_AT_ONCE, append=-1)) + 1
    for start, stop in zip([0, *cuts], cuts, strict=False):
        yield texts.slice(start, stop - start)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), add ``end_id`` and cut what is longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. The
    tokenizer must drop white space and split words at it.
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(tokenizer_text(spark, tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        ids, rows = _worker(source), []
        for found in (f for group in _groups(texts) for f in text_ids(group, ids)):
            data = found.tobytes() + end
            pieces = (data[i : i + step] for i in range(0, len(data), step))
            rows.append([{"start": i * capacity, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for i, p in enumerate(pieces)])
        return pa.array(rows, kind)

    pieces = docs.select("doc_id", F.posexplode(cut(F.col("text").cast("string"))).alias("piece", "of"))
    return pieces.select("doc_id", "piece", "of.*")


class RoomTree:
    """Segment tree over room 0 to ``capacity``: which amounts some open sequence has left."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)

    def mark(self, room: int, some: bool) -> None:
        i = room + self.size
        self.any[i] = some
        while i > 1:
            i //= 2
            self.any[i] = self.any[2 * i] or self.any[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """Least marked room of at least ``length``."""
        i = length + self.size
        if self.any[i]:
            return length
        while i > 1:
            if i % 2 == 0 and self.any[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.any[2 * i] else 2 * i + 1
                return i - self.size
            i //= 2
        return None


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Returns steps (length, first rank, first sequence, pieces per sequence,
    offset): pieces of that length from that rank on fill sequences in order.
    """
    tree, open_runs, steps, sequences = RoomTree(capacity), {}, [], 0

    def put(room: int, first: int, number: int) -> None:
        if room and number:
            open_runs.setdefault(room, []).append((first, number))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            else:
                first, number = open_runs[room].pop()
                if not open_runs[room]:
                    tree.mark(room, False)
            each = room // length
            placed = min(left, each * number)
            full, rest = divmod(placed, each)
            steps.append((length, rank, first, each, capacity - room))
            put(room - each * length, first, full)
            if rest:
                put(room - rest * length, first + full, 1)
            put(room, first + full + bool(rest), number - full - bool(rest))
            rank, left = rank + placed, left - placed
    return steps


def _placed(plan, schema: pa.Schema):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, first, each, offset = plan.value
        key = length << 48 | first_rank
        for batch in batches:
            size = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            step = np.searchsorted(key, size << 48 | rank, side="right") - 1
            nth = rank - first_rank[step]
            found = [pa.array(first[step] + nth // each[step]), pa.array(offset[step] + nth % each[step] * size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], schema=schema)

    return place


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    One row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. A null or empty text is its end
    token alone; equal documents are each packed; no documents give no rows.
    """
    spark = docs.sparkSession
    pieces = stored(
        token_pieces(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), tokenizer_path, capacity, end_id),
        "pieces",
    )
    # Ranks are counted within (length, share), so no length's rows meet in one task.
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))).alias("share")
    counts = stored(pieces.groupBy("length", share).count(), "piece-counts")
    starts = counts.selectExpr(
        "length", "share", "sum(count) over (partition by length order by share) - count as before"
    )
    steps = plan_best_fit(
        {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity
    )
    plan = spark.sparkContext.broadcast(np.array(sorted(steps), np.int64).reshape(-1, 5).T.copy())
    ranked = (
        pieces.withColumn("share", share)
        .withColumn("nth", F.expr("row_number() over (partition by length, share order by doc_id, piece, ids_crc32)"))
        .join(starts, ["length", "share"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth") - 1).alias("rank"))
    )
    names = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    kinds = [(n, pa.int32() if n == "piece" else pa.int64()) for n in
             ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")]
    return ranked.mapInArrow(_placed(plan, pa.schema(kinds)), names)
