"""Token lengths and ids of whole texts, by worker-side caches over a public tokenizer."""

from __future__ import annotations

import os
from collections.abc import Iterable

import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Pre-tokens of byte-level BPE vocabularies with this split rule.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def tokenizer_text(spark: SparkSession, path: str) -> str:
    """The tokenizer file's JSON, read where the job starts and sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def worker_tokenizer(text: str) -> Tokenizer:
    """The tokenizer for one worker process, which has one core and so needs one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(text)


class PieceLengths(dict):
    """Token count of each pre-token: a fixed tier of frequent ones and a bounded tier of others."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int], limit: int):
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.limit = tokenizer, frequent, limit

    def add(self, pieces: Iterable[str]) -> None:
        """Encode the pieces that are missing, all at once."""
        missing = [p for p in set(pieces) if p not in self]
        if len(self) + len(missing) > self.limit + len(self.frequent):
            self.clear()
            self.update(self.frequent)
            missing = [p for p in set(pieces) if p not in self]
        encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        self.update(zip(missing, map(len, encoded), strict=True))
