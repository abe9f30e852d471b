"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts anywhere
else, in the same document or another. That is what a suffix array shows: equal
strings stand side by side once suffixes are sorted.

Sorting a suffix for every byte would move each text hundreds of times over, so the
array is sparse. It holds the suffixes that start at anchors: places whose ``LEAD``
leading bytes hash lowest among all places of some string of ``LENGTH`` bytes. Such
a string always holds an anchor, at the same offset in each of its copies, so no
copy is missed. Suffixes are range-partitioned by their leading bytes, then their
surroundings (both hashed, with splitters that Spark samples), and sorted within each
partition. However common a string is, its suffixes spread over as many partitions as
they need; the outermost suffixes of each partition are compared with those of the
next in a second, small step. Neighbours with equal surroundings are repeated as a
whole. Where only the leading bytes agree, the surroundings are fetched and compared
string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.sources.tables import stored

LENGTH = 200
LEAD = 50
BEFORE = LENGTH - LEAD
AT_ONCE = 1 << 20
#: Larger groups of suffixes with equal leading bytes are spread out and compared by joins.
GROUP_LIMIT = 20_000
#: Smaller groups are compared together up to about this many suffixes.
TOGETHER = 2_000
#: Strings that start side by side are joined as one block first.
BLOCK = 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP = _powers(_BASE, AT_ONCE + 2 * LENGTH)
_DOWN = _powers(_INVERSE, AT_ONCE + 2 * LENGTH)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which any substring's hash follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    return sums


def _sliding(pick, x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def find_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors of a text, hashes of their leading bytes and of their surroundings."""
    n, found = len(data), []
    for a in range(0, n - LEAD + 1 if n >= LENGTH else 0, AT_ONCE - LENGTH):
        b = min(a + AT_ONCE - LENGTH, n - LEAD + 1)
        low, high = max(0, a - BEFORE), min(n, b + LENGTH)
        if high - low < LENGTH:
            low = high - LENGTH
        sums = _sums(data[low:high])
        size = high - low
        leads = _mix((sums[LEAD:] - sums[:-LEAD]) * _DOWN[: size - LEAD + 1])
        least = np.zeros(size - LENGTH + 1 + 2 * BEFORE, np.uint64)
        least[BEFORE:-BEFORE] = _sliding(np.minimum, leads, BEFORE + 1)
        place = np.flatnonzero(_sliding(np.maximum, least, BEFORE + 1) == leads)
        place = place[(place + low >= a) & (place + low < b)]
        left, right = np.maximum(place - BEFORE, 0), np.minimum(place + LENGTH, size)
        around = (sums[right] - sums[left]) * _DOWN[left] + ((place - left) * 1009 + right - place).astype(np.uint64)
        found.append((place + low, leads[place], _mix(around)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("data"), strict=True):
            place, lead, around = find_anchors(np.frombuffer(text.as_py(), np.uint8))
            if place.size:
                yield _batch(lead=lead.view(np.int64), around=around.view(np.int64), row=np.full(len(place), row), place=place)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each sorted suffix with the ones beside it.

    ``repeated``: its surroundings occur again. ``compare``: a neighbour shares
    only its leading bytes, so its strings must be compared. ``edge``: the first or
    last suffix of the partition, with a neighbour that this task does not see.
    """
    names = ("lead", "around", "row", "place")
    held = None

    def judged(rows: list[np.ndarray], first: int, last: int) -> pa.RecordBatch:
        lead, around, row, place = rows
        same_lead = np.concatenate(([False], lead[1:] == lead[:-1], [False]))
        same = np.concatenate(([False], around[1:] == around[:-1], [False])) & same_lead
        repeated = same[:-1] | same[1:]
        compare = (same_lead & ~same)[:-1] | (same_lead & ~same)[1:]
        edge = np.zeros(len(lead), bool)
        edge[[0, -1]] = True
        use = repeated | compare | edge
        use[:first] = False
        use[last:] = False
        return _batch(
            lead=lead[use], around=around[use], row=row[use], place=place[use], repeated=repeated[use], compare=compare[use], edge=edge[use]
        )

    for batch in batches:
        rows = [batch.column(n).to_numpy() for n in names]
        first = 0
        if held is not None:
            first = len(held[0]) - 1
            rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
        if len(rows[0]) > 1:
            yield judged(rows, first, len(rows[0]) - 1)
        held = [x[-2:].copy() for x in rows]
    if held is not None:
        yield judged(held, len(held[0]) - 1, len(held[0]))


def _across_edges(judged: DataFrame) -> DataFrame:
    """Compare the outermost suffixes of neighbouring partitions, two for each partition."""
    order = Window.partitionBy("lead").orderBy("around", "row", "place")
    around, before, after = F.col("around"), F.lag("around").over(order), F.lead("around").over(order)
    same = around.eqNullSafe(before) | around.eqNullSafe(after)
    differs = F.coalesce(around != before, F.lit(False)) | F.coalesce(around != after, F.lit(False))
    edges = judged.where("edge").select(
        "lead", "row", "place", (F.col("repeated") | same).alias("repeated"), (F.col("compare") | differs).alias("compare")
    )
    return judged.where("not edge").select(*edges.columns).union(edges)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text, suffixes in zip(batch.column("row").to_pylist(), batch.column("data"), batch.column("suffixes"), strict=True):
            data = text.as_py()
            lead, place, wide = (suffixes.values.field(n).to_numpy(zero_copy_only=False) for n in ("lead", "place", "wide"))
            around = [data[max(p - BEFORE, 0) : p + LENGTH] for p in place.tolist()]
            yield _batch(lead=lead, row=np.full(len(place), row), place=place, bytes=around, wide=wide)


def _strings(rows: list[tuple]) -> tuple[np.ndarray, ...]:
    """Owner, start and hash of each string of LENGTH bytes around the suffixes."""
    owner, start, key = [], [], []
    for k, (lead, _, place, data, _) in enumerate(rows):
        sums, n = _sums(np.frombuffer(data, np.uint8)), len(data) - LENGTH + 1
        left = max(place - BEFORE, 0)
        hashes = _mix((sums[LENGTH:] - sums[:-LENGTH]) * _DOWN[:n])
        offset = (place - left - np.arange(n)).astype(np.uint64)
        owner.append(np.full(n, k))
        start.append(left + np.arange(n))
        key.append(_mix(hashes + _mix(offset + np.uint64(lead & (2**64 - 1)))))
    return np.concatenate(owner), np.concatenate(start), np.concatenate(key)


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    """The strings around each suffix in blocks, for joins.

    ``inner`` stands for the bytes that all strings of a block have in common,
    ``outer`` for all bytes that they cover.
    """
    owner, start, key = _strings(rows)
    place = np.array([r[2] for r in rows])
    block = (place[owner] - start) // BLOCK
    first = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(block) != 0))))
    stops = np.append(first[1:], len(key))
    edges = np.searchsorted(owner[first], np.arange(len(rows) + 1))
    inner, outer = np.zeros(len(first), np.uint64), np.zeros(len(first), np.uint64)
    for k, (lead, _, at, data, _) in enumerate(rows):
        mine = slice(edges[k], edges[k + 1])
        sums, number = _sums(np.frombuffer(data, np.uint8)), block[first[mine]]
        at = min(at, BEFORE)
        low, high = number * BLOCK, np.minimum(number * BLOCK + BLOCK - 1, BEFORE)
        for found, left, right in (
            (inner, at - low, at + LENGTH - high),
            (outer, np.maximum(at - high, 0), np.minimum(at + LENGTH - low, len(data))),
        ):
            extent = (number * 1_000_003 + (at - left) * 1009 + right - at).astype(np.uint64)
            found[mine] = _mix(_mix((sums[right] - sums[left]) * _DOWN[left]) + _mix(extent + np.uint64(lead & (2**64 - 1))))
    return _batch(
        row=np.array([r[1] for r in rows])[owner[first]], start=start[first], stop=start[stops - 1] + LENGTH,
        inner=inner.view(np.int64), outer=outer.view(np.int64),
        strings=pa.ListArray.from_arrays(np.append(first, len(key)).astype(np.int32), key.view(np.int64)),
    )


def _equal_strings(rows: list[tuple]) -> pa.RecordBatch:
    """Spans of the strings that occur more than once around whole groups of suffixes."""
    owner, start, key = _strings(rows)
    row = np.array([r[1] for r in rows])
    order = np.argsort(key, kind="stable")
    same = np.concatenate(([False], key[order][1:] == key[order][:-1], [False]))
    again = np.zeros(len(key), bool)
    again[order] = same[:-1] | same[1:]
    at = np.flatnonzero(again)
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(at) > 1) | (np.diff(owner[at]) != 0)
    first, last = at[new[:-1]], at[new[1:]]
    none = pa.nulls(len(first), pa.int64())
    return _batch(
        row=row[owner[first]], start=start[first], stop=start[last] + LENGTH,
        inner=none, outer=none, strings=pa.nulls(len(first), pa.list_(pa.int64())),
    )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare groups of suffixes with equal leading bytes; turn those of ``wide`` groups into blocks."""
    held: list[tuple] = []

    def compared() -> pa.RecordBatch:
        return _blocks(held) if held[0][-1] else _equal_strings(held)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            wide = row[-1]
            if held and (wide != held[0][-1] or len(held) >= TOGETHER and (wide or row[0] != held[-1][0])):
                yield compared()
                held = []
            held.append(row)
    if held:
        yield compared()


def _joined_spans(blocks: DataFrame) -> DataFrame:
    """Spans of the repeated strings in ``blocks``.

    A block whose common bytes occur once has no repeated string, and one whose
    bytes all occur again has only such strings. The strings of the others, which
    lie where a copy begins or ends, are joined one by one.
    """
    common = blocks.groupBy("inner").count().where("count > 1").select("inner")
    likely = stored(blocks.join(common, "inner"), "suffix-blocks")
    copies = likely.groupBy("outer").agg(F.count("*").alias("copies"), F.first("strings").alias("strings"))
    again = (
        copies.select("copies", F.explode("strings").alias("string"))
        .groupBy("string").agg(F.sum("copies").alias("copies")).where("copies > 1").select("string")
    )
    known = likely.join(copies.select("outer", "copies"), "outer")
    single = known.where("copies = 1").select("row", "start", F.posexplode("strings").alias("nth", "string")).join(again, "string")
    return known.where("copies > 1").select("row", "start", "stop").union(
        single.selectExpr("row", "start + nth as start", f"start + nth + {LENGTH} as stop")
    )


def repeated_spans(docs: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Byte spans (``row``, ``start``, ``stop``) of ``docs`` (``row``, ``data``) that repeated strings cover.

    Spans may overlap, and may end beyond the text.
    """
    suffixes = stored(docs.mapInArrow(_anchors, "lead long, around long, row long, place long"), "suffixes")
    order = ["lead", "around", "row", "place"]
    judged = _across_edges(
        stored(
            suffixes.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .mapInArrow(_neighbours, "lead long, around long, row long, place long, repeated boolean, compare boolean, edge boolean"),
            "suffix-neighbours",
        )
    )
    whole = judged.where("repeated").selectExpr("row", f"greatest(place - {BEFORE}, 0) as start", f"place + {LENGTH} as stop")
    unclear = judged.where("compare").select("lead", "row", "place")
    # At most one lead for each group_limit suffixes, so this stays small.
    wide = unclear.groupBy("lead").count().where(F.col("count") > group_limit).select("lead", F.lit(True).alias("wide"))
    suffix = F.struct("lead", "place", F.coalesce("wide", F.lit(False)).alias("wide"))
    asked = unclear.join(F.broadcast(wide), "lead", "left").groupBy("row").agg(F.collect_list(suffix).alias("suffixes"))
    parts = stored(
        docs.join(asked, "row")
        .mapInArrow(_surroundings, "lead long, row long, place long, bytes binary, wide boolean")
        .repartition("lead", F.when(F.col("wide"), F.col("row")))
        .sortWithinPartitions("wide", "lead")
        .mapInArrow(_repeats, "row long, start long, stop long, inner long, outer long, strings array<long>"),
        "suffix-repeats",
    )
    return whole.union(parts.where("inner is null").select("row", "start", "stop")).union(_joined_spans(parts.where("inner is not null")))


def _runs(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Maximal runs of the spans, clipped to ``size``."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], min(s["stop"], size)) for s in spans or ()):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    return runs


def _cut(data: Column, spans: Column) -> Column:
    kind = "struct<n_removed: bigint, n_spans: bigint, kept: binary>"

    @F.arrow_udf(kind)
    def of(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, some in zip(texts, found, strict=True):
            data, kept, at = text.as_py(), [], 0
            runs = _runs(some.as_py(), len(data))
            for start, stop in runs:
                kept.append(data[at:start])
                at = stop
            kept.append(data[at:])
            rows.append({"n_removed": sum(b - a for a, b in runs), "n_spans": len(runs), "kept": b"".join(kept)})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return of(data, spans)


def remove_repeats(docs: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Add ``cut`` (``n_removed``, ``n_spans``, ``kept``) to the rows of ``docs`` (with ``text``).

    Texts are taken as UTF-8 bytes, null as empty. ``kept`` joins the bytes that
    stay; a cut may fall inside a character. Equal rows are copies of each other.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    row = F.xxhash64("doc_id", "text")
    spans = repeated_spans(docs.select(row.alias("row"), text.alias("data")), group_limit)
    found = spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    inputs = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row.alias("row"))
    data = F.coalesce(F.col("doc.text"), F.lit("")).cast("binary")
    return inputs.join(found, "row", "left").select("doc", _cut(data, F.col("spans")).alias("cut"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """What removal leaves of every document: sizes, number of removed runs and checksum of the rest."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc.doc_id",
        F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; other columns stay, but ``n_chars`` is counted anew.

    Bytes of characters that a cut split are dropped. Untouched texts stay as they are.
    """
    done = remove_repeats(docs)
    text = F.when(F.col("cut.n_removed") == 0, F.col("doc.text")).otherwise(F.expr("make_valid_utf8(string(cut.kept))"))
    text = F.when(F.col("cut.n_removed") == 0, text).otherwise(F.regexp_replace(text, "�", ""))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return done.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])
