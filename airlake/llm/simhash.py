"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Documents whose fingerprints differ in at most ``radius`` bits are linked, and
linked documents form groups.

Candidates come from covering masks: each of the 64 bits gets a non-zero vector
of ``radius + 1`` bits, and mask ``v`` keeps the bits whose vector has an odd
inner product with ``v``. Any ``radius`` vectors leave some ``v`` orthogonal to
all of them, so any two fingerprints within the radius agree under at least one
of the ``2 ** (radius + 1) - 1`` masks: no pair is missed. Each mask keeps
about 32 bits, so unrelated fingerprints rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.operators.components import connected_components
from airlake.sources.tables import stored

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of UTF-8 ``text``.

    A-Z count as a-z and words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        stop = min(n, start + SHINGLES_AT_ONCE)
        runs = zip(*(words[start + k : stop + k] for k in range(width)), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, runs)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of each text as a signed long; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return of(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks under one of which any two values within ``radius`` bits agree."""
    size = 1 << (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    masks = [sum(((v & m).bit_count() & 1) << i for i, m in enumerate(vectors)) for v in range(1, size)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _clusters(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Pairs (value, lowest of its cluster) of sorted distinct values.

    Each value is taken once and claims its unclaimed neighbours, so a dense
    cluster is used up by its first members and costs little more than a scan.
    """
    free = values
    while free.size:
        root, free = free[0], free[1:]
        queue = [root]
        while queue and free.size:
            near = np.bitwise_count((free ^ queue.pop()).view(np.uint64)) <= radius
            if near.any():
                claimed = free[near]
                free = free[~near]
                queue.extend(claimed)
                for value in claimed:
                    yield int(value), int(root)


def _bucket_links(radius: int, bucket_limit: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, count, wide = None, [], 0, False

        def closed() -> list[tuple[int, int | None]]:
            if wide or count < 2:
                return []
            return list(_clusters(np.concatenate(held), radius))

        for batch in batches:
            bucket = batch.column(0).to_numpy()
            value = batch.column(1).to_numpy()
            cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
            starts = np.concatenate(([0], cuts))
            ends = np.concatenate((cuts, [len(bucket)]))
            found: list[tuple[int, int | None]] = []
            # Buckets that begin and end inside the batch with one value link nothing.
            some = (ends - starts > 1) | (starts == 0) | (ends == len(bucket))
            for s, e in zip(starts[some], ends[some], strict=True):
                if bucket[s] != last:
                    found += closed()
                    last, held, count, wide = bucket[s], [], 0, False
                held.append(value[s:e].copy())
                count += e - s
                if wide or count > bucket_limit:
                    found += [(int(v), None) for part in held for v in part]
                    held, wide = [], True
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)
        if found := closed():
            a, b = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return links


def _midpoint_links(values: DataFrame, radius: int) -> DataFrame:
    """Links of ``values`` by the points half the radius away from them.

    Two values are within the radius exactly if some point lies within half of
    it from both, and a point has a fixed number of such neighbours. So groups
    stay small however many values lie close together.
    """
    flips = [sum(1 << b for b in bits) for k in range(radius // 2 + 1) for bits in combinations(range(BITS), k)]
    signed = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
    flip = F.explode(F.split(F.lit(",".join(map(str, signed))), ",").cast("array<bigint>"))
    return (
        values.select("a", flip.alias("flip"))
        .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("point"))
        .selectExpr("a", "min(a) over (partition by point) as b")
        .where("a <> b")
        .distinct()
    )


def fingerprint_links(values: DataFrame, radius: int, bucket_limit: int = 1_000_000) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    The pairs of a bucket form stars, not all pairs; buckets with more than
    ``bucket_limit`` values are linked by midpoints instead, with the same
    groups as the result. ``radius`` must be even.
    """
    if radius % 2 or radius < 2:
        raise ValueError("radius must be even and at least 2")
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")))
        for i, mask in enumerate(covering_masks(radius))
    ]
    buckets = (
        values.select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
    )
    found = stored(
        buckets.mapInArrow(_bucket_links(radius, bucket_limit), "a long, b long").distinct(), "fingerprint-links"
    )
    narrow, wide = found.where("b is not null"), found.where("b is null").select("a")
    return narrow if wide.isEmpty() else narrow.union(_midpoint_links(wide, radius))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) into near-duplicates.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id of the row's group, one row for each input row. A null
    text counts as empty, and all texts without words share one group. Rows
    without a doc_id get a group like others, but never name it.
    """
    marked = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    values = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    roots = connected_components(fingerprint_links(values, radius)).withColumnRenamed("node", "fingerprint")
    rooted = stored(
        values.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-roots"
    )
    firsts = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "fingerprint-firsts")
    groups = stored(rooted.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Keep exactly one row of each near-duplicate group, columns unchanged.

    That is the row with the smallest doc_id; rows without one come last, and ties
    are settled by a hash of the whole row. Repeated rows count as copies too.
    """
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    # The numbers of the rows are stored with them, as they could change if computed again.
    marked = stored(
        docs.select(
            F.struct("*").alias("doc"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
            F.struct(
                F.col("doc_id").isNull().alias("unnamed"),
                F.col("doc_id").alias("doc_id"),
                F.xxhash64(*hashed).alias("hash"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("rank"),
        ),
        "marked-documents",
    )
    values = stored(marked.groupBy("fingerprint").agg(F.min("rank").alias("first")), "fingerprint-values")
    roots = connected_components(fingerprint_links(values, radius)).withColumnRenamed("node", "fingerprint")
    firsts = stored(
        values.join(roots, "fingerprint", "left")
        .groupBy(F.coalesce("root", "fingerprint").alias("root"))
        .agg(F.min("first").alias("first"))
        .select("first.row"),
        "fingerprint-firsts",
    )
    copies = stored(marked.select("rank.row").join(firsts, "row", "left_anti"), "document-copies")
    return marked.withColumn("row", F.col("rank.row")).join(copies, "row", "left_anti").select("doc.*")
