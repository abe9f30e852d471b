"""The operators applied to the raw tables of one folder, one function per question.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import class_model, decontaminate, importance, packing, quality_ledger, shard_table, simhash, suffix_dedup, token_counts, toxicity
from airlake.sources.tables import read_table

SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def quality_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements and verdict of every document."""
    return quality_ledger.quality_decisions(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, for writing a training set in 256 parts."""
    return shard_table.place_rows(read_table(spark, root, "documents"), ["doc_id"], SHARDS)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, marking those beyond a 1024-token context."""
    return token_counts.token_counts(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, exact or edited."""
    return decontaminate.benchmark_copies(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    return toxicity.toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again."""
    return suffix_dedup.repeat_report(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return class_model.text_scores(read_table(spark, root, "documents"), held_out)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like the benchmark's."""
    return importance.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
