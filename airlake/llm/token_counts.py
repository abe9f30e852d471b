"""Token counts of documents by a two-tier lookup of pre-token lengths.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each on its
own, so a text has as many tokens as its pre-tokens have together. The lengths of
frequent pre-tokens are broadcast as one table. They are the entries of the
vocabulary itself, which was made from frequent strings, so the table's size is
fixed. Each worker encodes every other pre-token once and keeps its length in a
bounded cache. Texts never leave their task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.llm.tokens import PIECES, PieceLengths, tokenizer_text, worker_tokenizer

CACHED_PIECES = 1_000_000
PIECES_AT_ONCE = 1_000_000


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token count of each vocabulary entry that is a pre-token."""
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=True)
    pieces = [t for t in set(texts) if t and "�" not in t and PIECES.fullmatch(t) and PIECES.findall(t) == [t]]
    encoded = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
    return dict(zip(pieces, map(len, encoded), strict=True))


@lru_cache(maxsize=2)
def _worker(tables) -> tuple[PieceLengths, re.Pattern | None]:
    """A worker's tokenizer, cache and pattern of special strings, kept from task to task."""
    text, frequent = tables.value
    tokenizer = worker_tokenizer(text)
    special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values() if t.special]
    return PieceLengths(tokenizer, frequent, CACHED_PIECES), re.compile("|".join(special)) if special else None


def _pieces(text: str) -> Iterator[list[str]]:
    if len(text) <= PIECES_AT_ONCE:
        yield PIECES.findall(text)
        return
    found = (m.group() for m in PIECES.finditer(text))
    while part := list(islice(found, PIECES_AT_ONCE)):
        yield part


def count_tokens(text: str, lengths: PieceLengths, special: re.Pattern | None) -> int:
    """Tokens of ``text``; a special token's string in it counts as that one token."""
    parts = [text]
    if special is not None and special.search(text):
        parts = special.split(text)
    total = len(parts) - 1
    for pieces in chain.from_iterable(map(_pieces, parts)):
        try:
            total += sum(map(lengths.__getitem__, pieces))
        except KeyError:
            lengths.add(pieces)
            total += sum(map(lengths.__getitem__, pieces))
    return total


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text, without begin, end or padding tokens; null counts as empty.

    ``tokenizer_path`` names a tokenizer file of the byte-level BPE kind without
    a normalizer.
    """
    source = tokenizer_text(spark, tokenizer_path)
    tokenizer = Tokenizer.from_str(source)
    if tokenizer.normalizer is not None or type(tokenizer.pre_tokenizer).__name__ != "ByteLevel":
        raise ValueError("token_count needs a byte-level tokenizer without a normalizer")
    tables = spark.sparkContext.broadcast((source, frequent_lengths(tokenizer)))

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        lengths, special = _worker(tables)
        return pa.array([count_tokens(t.as_py() or "", lengths, special) for t in texts], pa.int64())

    return of(text)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every row of ``docs`` (``doc_id``, ``text``), and whether it has over ``limit`` tokens."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
